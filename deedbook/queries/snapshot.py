"""Queries that build and refresh the sales snapshot and its derived tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.calendar import FULL
from deedbook.functions.filters import DEFAULT_FILTERS
from deedbook.operators import dashboard, records, rollups
from deedbook.plans import corrections, load, merge, refresh, weekly
from deedbook.plans.steps import publish_table
from deedbook.queries.inputs import (
    PRICE_MEASURES_SQL,
    RUN_DATE,
    SALES_CTE,
    is_loaded_by,
    open_warehouse,
    read_landed,
    read_raw,
    read_rollup,
)
from deedbook.sources import tables
from deedbook.sources.scratch import materialize

_SALE_COLUMNS = [column.split()[0] for column in tables.SALE_COLUMNS]

_log = logging.getLogger(__name__)


def sales_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Parse raw lines in both file formats into a typed snapshot table, then write and return it."""
    version = refresh.refresh_warehouse(
        open_warehouse(spark, location), run_date, read_raw(spark, data_dir), derived=()
    )
    return version.read(tables.SALES).select(*_SALE_COLUMNS)


SALES_SNAPSHOT_SQL = f"{SALES_CTE} SELECT {', '.join(_SALE_COLUMNS)} FROM sales"


def postcode_drilldown(
    spark: SparkSession,
    data_dir: str,
    post_code: str = "2000",
    year: int = 2023,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write the snapshot and return the sales for one postcode and year, latest settlement first."""
    version = refresh.refresh_warehouse(
        open_warehouse(spark, location), run_date, read_raw(spark, data_dir), derived=()
    )
    return dashboard.get_sales_drilldown(version.read(tables.SALES), post_code, year)


POSTCODE_DRILLDOWN_SQL = f"""{SALES_CTE}
SELECT source_file, line_number, settlement_date, settlement_year, purchase_price,
       (rank() OVER (ORDER BY settlement_date DESC NULLS LAST))::INTEGER AS recency_rank
FROM sales WHERE post_code = '2000' AND contract_year = 2023
"""


def rollup_stats(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write and return sales aggregated by year, postcode and property type, for the headline metrics."""
    rollup_df = read_rollup(spark, data_dir, run_date, rollups.STATS_KEYS)
    return publish_table(
        open_warehouse(spark, location), tables.ROLLUP_STATS, rollup_df
    )


STATS_GROUPS = f"SELECT contract_year, post_code, property_type, {PRICE_MEASURES_SQL} FROM sales GROUP BY ALL"
ROLLUP_STATS_SQL = f"{SALES_CTE} {STATS_GROUPS}"


def rollup_quarterly(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write and return sales aggregated by quarter, postcode and property type, for the trend charts."""
    rollup_df = read_rollup(spark, data_dir, run_date, rollups.QUARTERLY_KEYS)
    return publish_table(
        open_warehouse(spark, location), tables.ROLLUP_QUARTERLY, rollup_df
    )


QUARTERLY_GROUPS = f"""
SELECT contract_year, contract_quarter, post_code, property_type, {PRICE_MEASURES_SQL} FROM sales GROUP BY ALL
"""
ROLLUP_QUARTERLY_SQL = f"{SALES_CTE} {QUARTERLY_GROUPS}"


def rollup_suburb(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write and return sales aggregated by suburb, year, postcode and property type, for the suburb chart."""
    rollup_df = read_rollup(spark, data_dir, run_date, rollups.SUBURB_KEYS)
    return publish_table(
        open_warehouse(spark, location), tables.ROLLUP_SUBURB, rollup_df
    )


SUBURB_GROUPS = f"SELECT suburb, contract_year, post_code, property_type, {PRICE_MEASURES_SQL} FROM sales GROUP BY ALL"
ROLLUP_SUBURB_SQL = f"{SALES_CTE} {SUBURB_GROUPS}"


def recent_sales(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write and return the 50 most recently settled sales, for the front page."""
    recent_df = rollups.recent_sales(
        rollups.get_latest_settlement_candidates(read_raw(spark, data_dir), run_date),
        run_date,
    )
    return publish_table(
        open_warehouse(spark, location), tables.RECENT_SALES, recent_df
    )


WITH_LATEST = f"""{SALES_CTE}, latest AS (
    SELECT *, (row_number() OVER (
        ORDER BY settlement_date DESC, contract_date DESC, source_file, line_number, raw_line
    ))::INTEGER AS list_position
    FROM sales WHERE settlement_date <= DATE '2024-06-30' QUALIFY list_position <= 50
)"""
RECENT_SALES_SQL = f"""{WITH_LATEST}
SELECT list_position, settlement_date, contract_date, full_address, suburb, post_code, property_type, purchase_price,
       percent_interest_of_sale, concat(rtrim(rtrim(area::VARCHAR, '0'), '.'), ' ', area_type) AS area,
       ifnull(primary_purpose, '-') AS primary_purpose, ifnull(zone_code, '-') AS zone_code
FROM latest
"""


def rebuild_derived_tables(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Rebuild the snapshot, the three rollups and the recent sales, and return their control totals."""
    return refresh.compute_control_totals(
        refresh.refresh_warehouse(
            open_warehouse(spark, location), run_date, read_raw(spark, data_dir)
        )
    )


REBUILD_DERIVED_TABLES_SQL = f"""{WITH_LATEST}, totals(table_name, row_count, sales_count, price_sum) AS (
    SELECT 'sales_snapshot', count(*), count(*), sum(purchase_price) FROM sales
    UNION ALL SELECT 'rollup_stats', count(*), sum(sales_count), sum(price_sum) FROM ({STATS_GROUPS})
    UNION ALL SELECT 'rollup_quarterly', count(*), sum(sales_count), sum(price_sum) FROM ({QUARTERLY_GROUPS})
    UNION ALL SELECT 'rollup_suburb', count(*), sum(sales_count), sum(price_sum) FROM ({SUBURB_GROUPS})
    UNION ALL SELECT 'recent_sales', count(*), count(*), sum(purchase_price) FROM latest
)
SELECT table_name, row_count, coalesce(sales_count, 0)::BIGINT AS sales_count, price_sum::DECIMAL(30, 2) AS price_sum
FROM totals
"""


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = date(2024, 3, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Refresh as of two dates and count, per quarter, the sales newly loaded or no longer future-dated."""
    warehouse = open_warehouse(spark, location)
    raw_df = read_raw(spark, data_dir)
    old_version = refresh.refresh_warehouse(
        warehouse, earlier_date, raw_df.filter(is_loaded_by(earlier_date))
    )
    with warehouse.holding():
        return materialize(
            refresh.attribute_sales_growth(
                old_version, refresh.refresh_warehouse(warehouse, run_date, raw_df)
            )
        )


WEEKLY_REFRESH_SQL = f"""{SALES_CTE}
SELECT contract_year, contract_quarter,
       count(*) FILTER (first_loaded_at < '2024-04-01' AND contract_date <= '2024-03-31') AS sales_before,
       count(*) FILTER (first_loaded_at < '2024-04-01' AND contract_date > '2024-03-31') AS matured,
       count(*) FILTER (first_loaded_at >= '2024-04-01') AS newly_loaded, count(*) AS sales_after
FROM sales GROUP BY ALL
"""


def incremental_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = date(2024, 3, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Like `weekly_refresh`, but merge only new and previously future-dated rows instead of rebuilding again."""
    warehouse = open_warehouse(spark, location)
    raw_df = read_raw(spark, data_dir)
    old_version = refresh.refresh_warehouse(
        warehouse, earlier_date, raw_df.filter(is_loaded_by(earlier_date))
    )
    with warehouse.holding():
        new_version = merge.merge_records(
            warehouse, run_date, raw_df.filter(~is_loaded_by(earlier_date))
        )
        return materialize(refresh.attribute_sales_growth(old_version, new_version))


INCREMENTAL_WEEKLY_REFRESH_SQL = WEEKLY_REFRESH_SQL


def strict_refresh_gate(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = date(2023, 12, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Run a strict refresh on well-formed rows, then all rows, and report each status and visible sales count."""
    warehouse = open_warehouse(spark, location)
    raw_df = read_raw(spark, data_dir)

    def try_strict_refresh(
        attempt: int, records_df: DataFrame, as_of: date
    ) -> DataFrame:
        status, malformed_count = "published", 0
        try:
            refresh.refresh_warehouse(
                warehouse, as_of, records_df, derived=(), strict=True
            )
        except refresh.MalformedRecordsError as error:
            _log.warning("Refresh as of %s refused: %s", as_of, error)
            status, malformed_count = "refused", error.count
        return warehouse.read(tables.SALES).selectExpr(
            f"{attempt} AS attempt",
            f"'{status}' AS status",
            f"{malformed_count}L AS malformed_records",
            "count(*) AS visible_sales",
        )

    well_formed_df = (
        records.parse_records(raw_df, earlier_date)
        .filter("status != 'malformed'")
        .select(*raw_df.columns)
    )
    with warehouse.holding():
        return materialize(
            try_strict_refresh(1, well_formed_df, earlier_date).union(
                try_strict_refresh(2, raw_df, run_date)
            )
        )


STRICT_REFRESH_GATE_SQL = f"""{SALES_CTE}, counts AS (
    SELECT count(fault) AS malformed, count(*) FILTER (fault IS NULL AND contract_date <= '2023-12-31') AS earlier,
           count(*) FILTER (fault IS NULL AND contract_date <= '2024-06-30') AS later
    FROM records
)
SELECT 1 AS attempt, 'published' AS status, 0::BIGINT AS malformed_records, earlier AS visible_sales FROM counts
UNION ALL SELECT 2, if(malformed > 0, 'refused', 'published'), malformed, if(malformed > 0, earlier, later) FROM counts
"""


def incremental_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    stored_until: date = date(2024, 5, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the rollup from rows loaded by `stored_until`, merge later rows, and return the upserted groups."""
    warehouse = open_warehouse(spark, location)
    raw_df = read_raw(spark, data_dir)
    old_version = refresh.refresh_warehouse(
        warehouse,
        run_date,
        raw_df.filter(is_loaded_by(stored_until)),
        derived=[tables.ROLLUP_STATS],
    )
    with warehouse.holding():
        new_version = merge.merge_records(
            warehouse, run_date, raw_df.filter(~is_loaded_by(stored_until))
        )
        return materialize(merge.get_rollup_changes(old_version, new_version))


INCREMENTAL_ROLLUP_MERGE_SQL = f"""{SALES_CTE}
SELECT contract_year, post_code, property_type,
       if(min(first_loaded_at) < '2024-06-01', 'update', 'insert') AS merge_action,
       count(*) FILTER (first_loaded_at >= '2024-06-01') AS added_sales, {PRICE_MEASURES_SQL}
FROM sales GROUP BY contract_year, post_code, property_type HAVING added_sales > 0
"""


def monday_update(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Run the scheduled weekly load and refresh on a copy of the raw table, and return the stats rollup."""
    warehouse = open_warehouse(spark, location)
    load.import_raw(warehouse, read_raw(spark, data_dir))
    return weekly.load_and_refresh(
        warehouse, read_landed(spark, data_dir), run_date
    ).read(tables.ROLLUP_STATS)


def replace_corrected_files(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Replace outdated files in a copy of the raw table, and return the groups with added or removed sales."""
    warehouse = open_warehouse(spark, location)
    load.import_raw(warehouse, read_raw(spark, data_dir))
    if not all(map(warehouse.current().has, refresh.DERIVED_TABLES)):
        refresh.refresh_warehouse(warehouse, run_date)
    return corrections.replace_outdated_files(
        warehouse, read_landed(spark, data_dir), run_date
    )


def archives_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build every table from only the landed archives, and return the dashboard's quarterly trend."""
    version = weekly.load_and_refresh(
        open_warehouse(spark, location), read_landed(spark, data_dir), run_date, FULL
    )
    return dashboard.compute_quarterly_trend(
        version.read(tables.ROLLUP_QUARTERLY).filter(DEFAULT_FILTERS.matches())
    )
