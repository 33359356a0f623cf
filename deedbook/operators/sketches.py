"""Approximate aggregates from bounded-size sketches, which are mergeable, unlike exact medians and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.rollups import STATS_KEYS
from deedbook.operators.selections import fill_missing_selections, join_selections

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size stays under 20 kB, with a rank error below 0.5% at 99% confidence.
_KLL_SIZE = 800
# `percentile_approx` guarantees a rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

PRICE_QUANTILES = {
    "p10_price": 0.1,
    "p50_price": 0.5,
    "p90_price": 0.9,
    "p99_price": 0.99,
}


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive prices per year and property type."""
    keys = ["contract_year", "property_type"]
    probabilities = list(PRICE_QUANTILES.values())
    estimates = F.percentile_approx(
        F.expr("double(purchase_price)"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        sales.filter("purchase_price > 0")
        .groupBy(*keys)
        .agg(F.count("*").alias("sales_count"), estimates.alias("estimates"))
        .selectExpr(
            *keys,
            "sales_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def build_property_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of property ids per year, postcode and property type."""
    return sales.groupBy(*STATS_KEYS).agg(
        F.count("*").alias("sales_count"),
        F.hll_sketch_agg("property_id", _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_properties(
    sketches: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return the exact sales count and the approximate distinct property count for each selection."""
    estimates = (
        join_selections(sketches, selections)
        .groupBy("selection_id")
        .agg(
            F.sum("sales_count").alias("sales_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "distinct_properties"
            ),
        )
    )
    return fill_missing_selections(estimates, selections).fillna(0)


def build_price_sketches(sales: DataFrame) -> DataFrame:
    """Build a KLL sketch of non-null prices per year, postcode and property type, omitting groups with no prices."""
    sketch = F.kll_sketch_agg_double(F.expr("double(purchase_price)"), _KLL_SIZE)
    priced_sales = sales.filter("purchase_price IS NOT NULL")
    return priced_sales.groupBy(*STATS_KEYS).agg(
        F.count("*").alias("priced_count"), sketch.alias("sketch")
    )


def estimate_median_prices(sketches: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the exact count of priced sales and the approximate median of individual prices for each selection."""
    estimates = (
        join_selections(sketches, selections)
        .groupBy("selection_id")
        .agg(
            F.sum("priced_count").alias("priced_count"),
            F.kll_sketch_get_quantile_double(
                F.kll_merge_agg_double("sketch"), F.lit(0.5)
            ).alias("median_estimate"),
        )
    )
    return fill_missing_selections(estimates, selections).fillna({"priced_count": 0})
