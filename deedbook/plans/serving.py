"""Serve the dashboard from stored rollups only, so its metrics change only on refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedbook.functions.filters import DEFAULT_FILTERS, Filters
from deedbook.operators import dashboard
from deedbook.sources import tables
from deedbook.sources.warehouse import Warehouse

_PAGE_COLUMNS = (
    "panel",
    "label",
    "property_type",
    "list_position",
    "sales_count",
    "average_price",
    "median_price",
)


def build_overview_page(
    warehouse: Warehouse, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Build the `headline`, `suburbs` and `trend` panels from a single edition. Raises if a rollup is missing."""
    edition = warehouse.current()
    metric_exprs = ("sales_count", "double(NULL)", "median_price")
    headline = dashboard.get_headline_stats(
        edition.require(tables.ROLLUP_STATS), filters
    ).selectExpr(
        "'headline'",
        "string(NULL)",
        "string(NULL)",
        "int(NULL)",
        "total_sales",
        "average_price",
        "median_price",
    )
    suburbs = dashboard.get_top_suburbs(
        edition.require(tables.ROLLUP_SUBURB), filters
    ).selectExpr("'suburbs'", "suburb", "property_type", "suburb_rank", *metric_exprs)
    trend = dashboard.price_trends(
        edition.require(tables.ROLLUP_QUARTERLY), filters
    ).selectExpr(
        "'trend'", "quarter_label", "property_type", "period_position", *metric_exprs
    )
    return headline.toDF(*_PAGE_COLUMNS).union(suburbs).union(trend)
