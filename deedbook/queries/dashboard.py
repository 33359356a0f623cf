"""Dashboard queries, for a single set of filters or a table of filter selections.

Given the `location` of a refreshed warehouse, a panel is served from its stored rollup without reading raw data.
Otherwise the rollup is computed on demand from the sales that match the filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.filters import Filters
from deedbook.operators import dashboard, selections, sketches
from deedbook.plans import load, refresh, serving
from deedbook.plans.steps import publish_table
from deedbook.queries import snapshot
from deedbook.queries.inputs import (
    RUN_DATE,
    SALES_CTE,
    is_loaded_by,
    open_warehouse,
    read_raw,
    read_rollup,
    read_sales,
    read_selections,
)
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Warehouse


def headline_stats(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    post_codes: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return total sales, average price and median price, with their display labels."""
    filters = Filters(years, post_codes, property_types)
    return dashboard.get_headline_stats(
        _load_rollup(spark, data_dir, run_date, location, tables.ROLLUP_STATS, filters),
        filters,
    )


_CELL = "count(*) AS n, sum(purchase_price) AS total, median(price) AS middle"
_HEADLINE = "sum(n)::BIGINT AS total_sales, sum(total)::DOUBLE / sum(n) AS average_price, median(middle) AS median_price"
_COMBINED = "sum(n)::BIGINT AS sales_count, median(middle) AS median_price"

HEADLINE_STATS_SQL = f"""{SALES_CTE}, headline AS (
    SELECT {_HEADLINE} FROM (SELECT {_CELL} FROM shown GROUP BY contract_year, post_code, property_type)
)
SELECT *, coalesce(format('{{:,}}', total_sales), 'N/A') AS total_label,
       coalesce(format('${{:,}}', round_even(nullif(average_price, 0), 0)::BIGINT), 'N/A') AS average_label,
       coalesce(format('${{:,}}', round_even(nullif(median_price, 0), 0)::BIGINT), 'N/A') AS median_label
FROM headline
"""


def top_suburbs(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    post_codes: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return the top ten suburbs by sales count, with volume and median price per property type."""
    filters = Filters(years, post_codes, property_types)
    suburb_rollup = _load_rollup(
        spark, data_dir, run_date, location, tables.ROLLUP_SUBURB, filters
    )
    return dashboard.get_top_suburbs(
        suburb_rollup if location else materialize(suburb_rollup), filters
    )


# Defines the `busiest` CTE. Requires a `matched` CTE of sales with a selection_id.
_BUSIEST = f"""cells AS (
    SELECT selection_id, suburb, property_type, {_CELL} FROM matched
    GROUP BY selection_id, suburb, property_type, contract_year, post_code
), by_type AS (
    SELECT selection_id, suburb, property_type, {_COMBINED},
           (sum(sum(n)) OVER (PARTITION BY selection_id, suburb))::BIGINT AS suburb_total
    FROM cells GROUP BY selection_id, suburb, property_type
), first_ten AS (
    SELECT * FROM by_type
    QUALIFY dense_rank() OVER (PARTITION BY selection_id ORDER BY suburb_total DESC, suburb NULLS LAST) <= 10
), busiest AS (
    SELECT *, (dense_rank() OVER (PARTITION BY selection_id ORDER BY suburb_total DESC, suburb))::INTEGER AS suburb_rank
    FROM first_ten WHERE suburb IS NOT NULL
)"""

TOP_SUBURBS_SQL = f"""{SALES_CTE}, matched AS (SELECT *, 0 AS selection_id FROM shown), {_BUSIEST}
SELECT * EXCLUDE (selection_id) FROM busiest
"""


def price_trends(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    post_codes: Sequence[str] | None = None,
    property_types: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return quarterly sales volume and median price per property type."""
    filters = Filters(years, post_codes, property_types)
    quarterly_rollup = _load_rollup(
        spark, data_dir, run_date, location, tables.ROLLUP_QUARTERLY, filters
    )
    return dashboard.price_trends(quarterly_rollup, filters)


PRICE_TRENDS_SQL = f"""{SALES_CTE}, cells AS (
    SELECT contract_year, contract_quarter, property_type, post_code, {_CELL} FROM shown GROUP BY ALL
)
SELECT contract_year, contract_quarter, property_type, {_COMBINED},
       'Q' || contract_quarter || ' ' || contract_year AS quarter_label,
       (dense_rank() OVER (ORDER BY contract_year, contract_quarter))::INTEGER AS period_position
FROM cells GROUP BY contract_year, contract_quarter, property_type
"""


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = date(2024, 3, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return the overview page twice: after loading new raw rows, and again after the refresh that includes them."""
    warehouse = open_warehouse(spark, location)
    raw = read_raw(spark, data_dir)

    def capture_page(visit_number: int) -> DataFrame:
        return materialize(
            serving.build_overview_page(warehouse).selectExpr(
                f"{visit_number} AS visit", "*"
            )
        )

    load.extend_raw(warehouse, raw.filter(is_loaded_by(earlier_date)))
    refresh.refresh_warehouse(
        warehouse,
        earlier_date,
        warehouse.read(tables.RAW_RECORDS).filter(is_loaded_by(earlier_date)),
    )
    load.extend_raw(warehouse, raw.filter(~is_loaded_by(earlier_date)))
    before_refresh = capture_page(1)
    refresh.refresh_warehouse(warehouse, run_date)
    return before_refresh.union(capture_page(2))


def recent_sales_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the front page's recent sales table. Apply `dashboard.with_display_headings` for display headings."""
    return dashboard.format_recent_sales_report(
        snapshot.recent_sales(spark, data_dir, run_date)
    )


RECENT_SALES_REPORT_SQL = f"""
SELECT list_position, settlement_date, contract_date, full_address AS address, suburb, post_code AS postcode,
       property_type, concat('$', rtrim(rtrim(purchase_price::VARCHAR, '0'), '.')) AS price,
       percent_interest_of_sale AS interest_sold, area, primary_purpose, zone_code
FROM ({snapshot.RECENT_SALES_SQL})
"""


# Defines the `matched` CTE: one row per sale and matching filter selection.
WITH_MATCHED = f"""{SALES_CTE}, chosen AS (
    SELECT DISTINCT selection_id,
           if(len(contract_years) > 0, contract_years, range(1990, 2027)) AS years,
           if(len(property_types) > 0, property_types, ['House', 'Unit']) AS types,
           unnest(if(len(post_codes) > 0, post_codes, range(2000, 3001)::VARCHAR[])) AS post_code
    FROM filter_selections
), matched AS (
    SELECT selection_id, contract_year, contract_quarter, post_code, property_type, suburb, property_id,
           purchase_price, price
    FROM sales JOIN chosen USING (post_code)
    WHERE list_contains(years, contract_year) AND list_contains(types, property_type)
)"""


def headline_by_selection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the headline metrics for each filter selection."""
    return selections.get_headline_metrics(
        snapshot.rollup_stats(spark, data_dir, run_date),
        read_selections(spark, data_dir),
    )


HEADLINE_BY_SELECTION_SQL = f"""{WITH_MATCHED}, cells AS (
    SELECT selection_id, {_CELL} FROM matched GROUP BY selection_id, contract_year, post_code, property_type
)
SELECT selection_id, {_HEADLINE} FROM filter_selections LEFT JOIN cells USING (selection_id) GROUP BY selection_id
"""


def top_suburbs_by_selection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top ten suburbs by sales count for each filter selection."""
    return selections.top_suburbs(
        snapshot.rollup_suburb(spark, data_dir, run_date),
        read_selections(spark, data_dir),
    )


TOP_SUBURBS_BY_SELECTION_SQL = (
    f"{WITH_MATCHED}, {_BUSIEST} SELECT * EXCLUDE (suburb_total) FROM busiest"
)


def suburb_chart_matrix(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot each selection's top suburbs into house and unit columns, with very high medians capped."""
    suburb_rollup = snapshot.rollup_suburb(spark, data_dir, run_date)
    return selections.build_suburb_matrices(
        suburb_rollup, read_selections(spark, data_dir)
    )


SUBURB_CHART_MATRIX_SQL = f"""{WITH_MATCHED}, {_BUSIEST}
SELECT selection_id, suburb, suburb_rank,
       coalesce(h.sales_count, 0) AS house_sales, coalesce(u.sales_count, 0) AS unit_sales,
       if(house_sales = 0, 0, h.median_price) AS house_median, if(unit_sales = 0, 0, u.median_price) AS unit_median,
       if(house_median > 3e6, 3e6, house_median) AS house_capped,
       if(unit_median > 3e6, 3e6, unit_median) AS unit_capped,
       house_median > 3e6 AS house_over_cap, unit_median > 3e6 AS unit_over_cap
FROM (FROM busiest WHERE property_type = 'House') h
FULL JOIN (FROM busiest WHERE property_type = 'Unit') u USING (selection_id, suburb, suburb_rank)
"""


def trends_by_selection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the quarterly trend for each filter selection."""
    return selections.get_quarterly_trends(
        snapshot.rollup_quarterly(spark, data_dir, run_date),
        read_selections(spark, data_dir),
    )


TRENDS_BY_SELECTION_SQL = f"""{WITH_MATCHED}, cells AS (
    SELECT selection_id, contract_year, contract_quarter, property_type, post_code, {_CELL} FROM matched GROUP BY ALL
)
SELECT selection_id, contract_year, contract_quarter, property_type, {_COMBINED} FROM cells GROUP BY ALL
"""


def trend_years(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the years covered by each selection's trend, ranked chronologically."""
    return selections.trend_years(
        read_sales(spark, data_dir, run_date), read_selections(spark, data_dir)
    )


TREND_YEARS_SQL = f"""{WITH_MATCHED}
SELECT selection_id, contract_year,
       (rank() OVER (PARTITION BY selection_id ORDER BY contract_year))::INTEGER AS year_position
FROM matched GROUP BY selection_id, contract_year
"""


def approx_distinct_properties(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct properties sold for each selection, using only stored sketches."""
    property_sketches = sketches.build_property_sketches(
        read_sales(spark, data_dir, run_date)
    )
    stored_sketches = publish_table(
        open_warehouse(spark, location), tables.PROPERTY_SKETCHES, property_sketches
    )
    return sketches.estimate_distinct_properties(
        stored_sketches, read_selections(spark, data_dir)
    )


def approx_median_by_selection(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Estimate the true median price for each selection, using only stored sketches."""
    price_sketches = sketches.build_price_sketches(
        read_sales(spark, data_dir, run_date)
    )
    stored_sketches = publish_table(
        open_warehouse(spark, location), tables.PRICE_SKETCHES, price_sketches
    )
    return sketches.estimate_median_prices(
        stored_sketches, read_selections(spark, data_dir)
    )


def _load_rollup(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    location: str | None,
    table: Table,
    filters: Filters,
) -> DataFrame:
    if location:
        return Warehouse(spark, location).current().require(table)
    return read_rollup(
        spark, data_dir, run_date, refresh.ROLLUP_KEYS[table], filters.matches()
    )
