"""Exact percentiles and ranks for groups of any size.

Spark's `percentile` keeps all of a group's distinct values in one task's memory, and a ranking window
sorts a whole group in one task. This module first reduces values to counts, which allows map-side
aggregation. A group that still has high cardinality is bucketed into narrow bands, and only the per-band
counts are shuffled to a single task. A band that contains a target position and is still too large is
subdivided.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import FINEST_BAND_LEVEL, log_bucket
from deedbook.operators.joins import find_hot_keys, lookup_join
from deedbook.sources.scratch import materialize


def count_values(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Count the occurrences (`n`) of each `value` of a SQL expression per group, including nulls."""
    return df.groupBy(*keys, F.expr(f"{value_expr} AS value")).agg(
        F.expr("count(*) AS n")
    )


def merge_value_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate value counts by `keys`. Unlike percentiles, value counts can be merged exactly."""
    return value_counts.groupBy(*keys, "value").agg(F.expr("sum(n) AS n"))


def with_subtotals(
    value_counts: DataFrame, keys: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate value counts per grouping set. `totalled_over` is a bitmask of omitted keys, first key most significant."""
    grouped = value_counts.groupingSets(
        [[*grouping_set, "value"] for grouping_set in grouping_sets], *keys, "value"
    )
    return grouped.agg(
        F.expr("int(grouping_id() div 2) AS totalled_over"), F.expr("sum(n) AS n")
    )


def compute_exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    sum_exprs: Mapping[str, str] | None = None,
    result_type: str = "double",
) -> DataFrame:
    """Return one row per group of `value_counts` with the named percentiles of its non-null values.

    A percentile p is interpolated linearly at position p * (count - 1). Decimals are interpolated losslessly
    before the cast to `result_type`, so equal percentiles compare equal. `sum_exprs` maps output names to SQL
    expressions over `value_counts` to sum per group in the same pass. Null keys form their own groups, and a
    group without non-null values has null percentiles.
    """
    sum_exprs = sum_exprs or {}
    positions, percentile_exprs = {}, []
    for name, fraction in percentiles.items():
        numerator, denominator = Decimal(str(fraction)).as_integer_ratio()
        lower_col = f"_below_{name}"
        upper_col = f"_above_{name}"
        positions[lower_col] = f"({numerator} * (_values - 1)) div {denominator}"
        positions[upper_col] = (
            f"({numerator} * (_values - 1) + {denominator - 1}) div {denominator}"
        )
        weight = f"int({numerator} * (_values - 1) % {denominator}) * {1 / Decimal(denominator)}BD"
        percentile_exprs.append(
            f"cast({lower_col} + ({upper_col} - {lower_col}) * ({weight}) AS {result_type}) AS {name}"
        )

    def aggregate_percentiles(
        counts: DataFrame, exprs_to_sum: Mapping[str, str]
    ) -> DataFrame:
        bound_aggs = (
            f"max(value) FILTER (WHERE {_contains_position_sql(position)}) AS {name}"
            for name, position in positions.items()
        )
        sum_aggs = (f"sum({expr}) AS {name}" for name, expr in exprs_to_sum.items())
        grouped = _with_cumulative_counts(counts, keys).groupBy(
            "_group", *keys, "_values"
        )
        return grouped.agg(*map(F.expr, [*bound_aggs, *sum_aggs])).selectExpr(
            *keys, *sum_exprs, *percentile_exprs
        )

    value_counts = materialize(value_counts)
    is_hot = find_hot_keys(value_counts, keys)
    if is_hot is None:
        return aggregate_percentiles(value_counts, sum_exprs)
    hot_counts = value_counts.filter(is_hot)
    hot_sum_exprs = sum_exprs
    for level in range(1, FINEST_BAND_LEVEL + 1):
        hot_counts = materialize(
            _collapse_unused_bands(
                hot_counts, keys, positions.values(), hot_sum_exprs, level
            )
        )
        hot_sum_exprs = {name: name for name in sum_exprs}
        if find_hot_keys(hot_counts, [*keys, "_band"]) is None:
            break
    return aggregate_percentiles(value_counts.filter(~is_hot), sum_exprs).unionByName(
        aggregate_percentiles(hot_counts, hot_sum_exprs)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a higher `value_col`.

    `df` must be materialized and have no nulls in `keys` or `value_col`.
    """
    band_keys = [*keys, "_band"]
    value_counts = materialize(
        count_values(df, keys, value_col).withColumn("_band", log_bucket("value"))
    )
    higher_count = "_values - _lower - n"
    band_counts = _with_cumulative_counts(
        merge_value_counts(value_counts.withColumn("value", F.col("_band")), keys), keys
    )
    ranks = (
        _with_cumulative_counts(value_counts, band_keys)
        .join(
            band_counts.selectExpr(
                *keys, "value AS _band", f"{higher_count} AS _in_higher_bands"
            ),
            band_keys,
        )
        .selectExpr(
            *keys,
            f"value AS {value_col}",
            f"int(1 + _in_higher_bands + {higher_count}) AS {rank_col}",
        )
    )
    return lookup_join(df, ranks, [*keys, value_col])


def _collapse_unused_bands(
    value_counts: DataFrame,
    keys: Sequence[str],
    positions: Iterable[str],
    sum_exprs: Mapping[str, str],
    level: int,
) -> DataFrame:
    """Collapse each band without a target position into one row, preserving the values at the target positions.

    The broadcast has at most one row per position and hot group. A hash collision with a target band is
    harmless: the colliding band is just left uncollapsed.
    """
    band_counts = _with_cumulative_counts(
        merge_value_counts(
            value_counts.withColumn("value", log_bucket("value", level)), keys
        ),
        keys,
    )
    target_band_hashes = band_counts.filter(
        " OR ".join(map(_contains_position_sql, positions))
    ).select(F.xxhash64(*keys, "value").alias("_wanted"))
    sum_aggs = (F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    return (
        value_counts.withColumn("_band", log_bucket("value", level))
        .join(
            F.broadcast(target_band_hashes.distinct()),
            F.xxhash64(*keys, "_band") == F.col("_wanted"),
            "left",
        )
        .groupBy(*keys, "_band", F.expr("if(_wanted IS NULL, NULL, value) AS _detail"))
        .agg(F.expr("min(value) AS value"), F.expr("sum(n) AS n"), *sum_aggs)
    )


def _with_cumulative_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_lower`, the count of smaller values in the group, and `_values`, the group's non-null count.

    The key hash is the first sort column, so most comparisons need only one integer. Both sums share that sort.
    """
    window_prefix = f"PARTITION BY _group, {', '.join(keys)} ORDER BY value NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return value_counts.withColumn("_group", F.xxhash64(*keys)).selectExpr(
        "*",
        f"sum(n) OVER ({window_prefix} CURRENT ROW) - n AS _lower",
        f"sum(if(value IS NULL, 0, n)) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _values",
    )


def _contains_position_sql(position: str) -> str:
    return f"(_lower <= {position} AND {position} < _lower + n)"
