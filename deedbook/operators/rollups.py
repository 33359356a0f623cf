"""Small precomputed tables that the dashboard queries instead of the full sales table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.labels import format_plain_number
from deedbook.functions.numbers import PRICE
from deedbook.operators.percentiles import compute_exact_percentiles, count_values
from deedbook.operators.records import RECORD_KEY, get_valid_sales, parse_records

# Every rollup key includes year, postcode and property type, so all dashboard filters apply to every rollup.
STATS_KEYS = ("contract_year", "post_code", "property_type")
QUARTERLY_KEYS = ("contract_year", "contract_quarter", "post_code", "property_type")
SUBURB_KEYS = ("suburb", *STATS_KEYS)

RECENT_SALES_SHOWN = 50


def build_rollup(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by `keys`: the sales count, including null prices, and the sum and exact median of non-null prices.

    The value counts are materialized and shuffled again, and compress far better when sorted by group.
    """
    return compute_price_measures(
        count_values(sales, keys, PRICE).sortWithinPartitions(*keys, "value"), keys
    )


def compute_price_measures(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the measures of `build_rollup` from price value counts."""
    sum_exprs = {"sales_count": "n", "price_sum": "value * n"}
    measures = compute_exact_percentiles(
        price_counts, keys, {"median_price": 0.5}, sum_exprs
    )
    return measures.selectExpr(
        *keys,
        "sales_count",
        "cast(price_sum AS decimal(30,2)) AS price_sum",
        "median_price",
    )


def latest_settlements(
    sales: DataFrame, run_date: date, count: int = RECENT_SALES_SHOWN
) -> DataFrame:
    """Return the latest settlements as of `run_date`, ranked by `list_position`. Each task keeps only its top N."""
    sort_order = [F.desc("settlement_date"), F.desc("contract_date"), *RECORD_KEY]
    latest = (
        sales.filter(F.col("settlement_date") <= run_date)
        .orderBy(*sort_order)
        .limit(count)
    )
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("list_position"), "*"
    )


def filter_latest_candidates(
    sales: DataFrame, current_latest: DataFrame, count: int = RECENT_SALES_SHOWN
) -> DataFrame:
    """Keep the sales settled on or after the oldest in `current_latest`, or all if it has fewer than `count` rows."""
    current_count, cutoff_date = current_latest.agg(
        F.count("*"), F.min("settlement_date")
    ).first()
    return (
        sales.filter(f"settlement_date >= DATE '{cutoff_date}'")
        if current_count >= count
        else sales
    )


def get_latest_settlement_candidates(
    raw: DataFrame, run_date: date, count: int = RECENT_SALES_SHOWN
) -> DataFrame:
    """Return the sales in a raw table that may be among the `count` latest settlements, shuffling no other lines.

    The cutoff is safe because the latest `count` distinct (settlement, contract) date pairs cover at least `count` sales.
    """
    settled_sales = get_valid_sales(
        parse_records(raw.select(*RECORD_KEY), run_date)
    ).filter(F.col("settlement_date") <= run_date)
    date_cols = ("settlement_date", "contract_date")
    latest_dates = (
        settled_sales.select(*date_cols)
        .distinct()
        .orderBy(*map(F.desc, date_cols))
        .limit(count)
    )
    settlement_cutoff, contract_cutoff = min(
        latest_dates.select(*map(F.unix_date, date_cols)).collect(), default=(0, 0)
    )
    return settled_sales.filter(
        F.array(*map(F.unix_date, date_cols))
        >= F.lit([settlement_cutoff, contract_cutoff])
    ).distinct()


def recent_sales(
    sales: DataFrame, run_date: date, count: int = RECENT_SALES_SHOWN
) -> DataFrame:
    """Format the latest settlements for the front page, concatenating the area and its unit."""
    return latest_settlements(sales, run_date, count).select(
        "list_position",
        "settlement_date",
        "contract_date",
        "full_address",
        "suburb",
        "post_code",
        "property_type",
        "purchase_price",
        "percent_interest_of_sale",
        F.concat_ws("", format_plain_number("area"), F.lit(" "), "area_type").alias(
            "area"
        ),
        *(
            F.coalesce(name, F.lit("-")).alias(name)
            for name in ("primary_purpose", "zone_code")
        ),
    )
