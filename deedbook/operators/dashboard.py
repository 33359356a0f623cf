"""Dashboard metrics, computed from rollup rows that match the dashboard's filters.

Two metrics intentionally keep the dashboard's nonstandard definitions; `market.dashboard_bias`
measures their effect. The *average* divides by all sales, including those without a price. The *median*
is the unweighted median of the rollup rows' medians.

`group_keys` adds leading grouping columns, so that one pass can evaluate many filter selections. Spark's
built-in `median` is safe here: a group has at most one rollup row per selected year, postcode and type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.filters import DEFAULT_FILTERS, DEFAULT_PROPERTY_TYPES, Filters
from deedbook.functions.labels import (
    format_count,
    format_dollars,
    format_plain_number,
    format_quarter,
)

TOP_SUBURBS = 10
CHART_PRICE_CAP = 3_000_000

# Column headings shown on the dashboard's front page.
DISPLAY_HEADINGS = {
    "settlement_date": "Settlement Date",
    "contract_date": "Contract Date",
    "address": "Address",
    "suburb": "Suburb",
    "postcode": "Postcode",
    "property_type": "Type",
    "price": "Price",
    "interest_sold": "% Interest Sold",
    "area": "Area",
    "primary_purpose": "Primary Purpose",
    "zone_code": "Zone",
}

_QUARTER_KEYS = ("contract_year", "contract_quarter")


def compute_headline_metrics(
    stats: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute total sales, average price and median price."""
    return stats.groupBy(*group_keys).agg(
        F.expr("sum(sales_count) AS total_sales"),
        F.expr("try_divide(double(sum(price_sum)), sum(sales_count)) AS average_price"),
        F.expr("median(median_price) AS median_price"),
    )


def compute_quarterly_trend(
    quarterly_stats: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute sales count and median price per quarter and property type. Quarters without sales are omitted."""
    return _aggregate_rollup(
        quarterly_stats, [*group_keys, *_QUARTER_KEYS, "property_type"]
    )


def get_top_suburbs_by_volume(
    suburb_stats: DataFrame, group_keys: Sequence[str] = (), top_n: int = TOP_SUBURBS
) -> DataFrame:
    """Return sales count and median price per property type for the `top_n` suburbs by sales volume.

    Sales with a null suburb are ranked as one suburb and can take a top-N slot, but are excluded from the result.
    """
    volume_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            F.desc("suburb_total"), F.asc_nulls_last("suburb")
        )
    )
    top_suburbs = (
        suburb_stats.groupBy(*group_keys, "suburb")
        .agg(F.sum("sales_count").alias("suburb_total"))
        .withColumn("suburb_rank", volume_rank)
        .filter(F.col("suburb_rank") <= top_n)
        .filter("suburb IS NOT NULL")
        .withColumn("suburb_rank", volume_rank)
    )
    keys = [*group_keys, "suburb", "property_type"]
    top_suburb_stats = suburb_stats.join(
        top_suburbs if group_keys else F.broadcast(top_suburbs), [*group_keys, "suburb"]
    )
    metrics = _aggregate_rollup(
        top_suburb_stats, [*keys, "suburb_total", "suburb_rank"]
    )
    return metrics.select(
        *keys, "sales_count", "median_price", "suburb_total", "suburb_rank"
    )


def build_suburb_matrix(
    top_suburbs: DataFrame,
    group_keys: Sequence[str] = (),
    price_cap: float = CHART_PRICE_CAP,
) -> DataFrame:
    """Pivot house and unit metrics into columns, adding a capped median for the chart and an over-cap flag.

    A property type without sales shows 0, while one with only unpriced sales keeps its null median.
    """
    sales_exprs = []
    median_exprs = []
    capped_cols = {}
    flag_cols = {}
    for property_type in DEFAULT_PROPERTY_TYPES:
        prefix = property_type.lower()
        is_type = f"property_type = '{property_type}'"
        sales_exprs.append(f"sum(if({is_type}, sales_count, 0)) AS {prefix}_sales")
        median_exprs.append(
            f"if(bool_or({is_type}), max(median_price) FILTER (WHERE {is_type}), 0) AS {prefix}_median"
        )
        capped_cols[f"{prefix}_capped"] = F.expr(
            f"if({prefix}_median > {price_cap}, {price_cap}, {prefix}_median)"
        )
        flag_cols[f"{prefix}_over_cap"] = F.expr(f"{prefix}_median > {price_cap}")
    return (
        top_suburbs.groupBy(*group_keys, "suburb", "suburb_rank")
        .agg(*map(F.expr, sales_exprs + median_exprs))
        .withColumns(capped_cols | flag_cols)
    )


def get_contract_years(
    rollup_rows: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct contract years, numbered in ascending order for the trend charts' axis."""
    years = rollup_rows.select(*group_keys, "contract_year").distinct()
    return years.withColumn(
        "year_position",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("contract_year")),
    )


def get_headline_stats(
    stats: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return one row of headline metrics and their display labels, all null if nothing matches the filters."""
    labels = {
        "total_label": format_count("total_sales"),
        "average_label": format_dollars("average_price"),
        "median_label": format_dollars("median_price"),
    }
    return compute_headline_metrics(stats.filter(filters.matches())).withColumns(labels)


def get_top_suburbs(
    suburb_stats: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the suburb chart data, highest sales volume first."""
    return get_top_suburbs_by_volume(suburb_stats.filter(filters.matches())).orderBy(
        "suburb_rank", "property_type"
    )


def price_trends(
    quarterly_stats: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return labelled trend chart data in time order. The global window sees only eight rows per selected year."""
    axis_cols = {
        "quarter_label": format_quarter(*_QUARTER_KEYS),
        "period_position": F.dense_rank().over(Window.orderBy(*_QUARTER_KEYS)),
    }
    return (
        compute_quarterly_trend(quarterly_stats.filter(filters.matches()))
        .withColumns(axis_cols)
        .orderBy("period_position", "property_type")
    )


def format_recent_sales_report(recent_sales: DataFrame) -> DataFrame:
    """Format the stored recent sales for the front page. A null price is rendered as "$"."""
    column_mapping = {
        "full_address": "address",
        "post_code": "postcode",
        "percent_interest_of_sale": "interest_sold",
    }
    formatted = recent_sales.withColumnsRenamed(column_mapping).withColumn(
        "price", F.concat_ws("", F.lit("$"), format_plain_number("purchase_price"))
    )
    return formatted.select("list_position", *DISPLAY_HEADINGS).orderBy("list_position")


def with_display_headings(report: DataFrame) -> DataFrame:
    """Select the display columns from `format_recent_sales_report` and rename them to the front page's headings."""
    return report.select(*DISPLAY_HEADINGS).toDF(*DISPLAY_HEADINGS.values())


def get_sales_drilldown(sales: DataFrame, post_code: str, year: int) -> DataFrame:
    """Return the sales for one postcode and year, ranked by settlement date descending, nulls last.

    Ranks are derived from counts per settlement date, so only one row per date is ranked and broadcast.
    """
    matching_sales = sales.filter(
        (F.col("post_code") == post_code) & (F.col("contract_year") == year)
    )
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc_nulls_last("day")))
    daily_counts = matching_sales.groupBy(F.col("settlement_date").alias("day")).count()
    ranks = daily_counts.select(
        "day", (cumulative_count - F.col("count") + 1).cast("int").alias("recency_rank")
    )
    return (
        matching_sales.join(F.broadcast(ranks), F.expr("settlement_date <=> day"))
        .select(
            "source_file",
            "line_number",
            "settlement_date",
            "settlement_year",
            "purchase_price",
            "recency_rank",
        )
        .orderBy("recency_rank", "source_file", "line_number")
    )


def _aggregate_rollup(rollup_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rollup_rows.groupBy(*keys).agg(
        F.expr("sum(sales_count) AS sales_count"),
        F.expr("median(median_price) AS median_price"),
    )
