"""Evaluate a batch of dashboard filter selections in a single pass over a rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.filters import (
    DEFAULT_POST_CODES,
    DEFAULT_PROPERTY_TYPES,
    DEFAULT_YEARS,
)
from deedbook.operators import dashboard
from deedbook.operators.joins import broadcast_if_small
from deedbook.operators.rollups import STATS_KEYS

SELECTION_KEYS = ("selection_id",)


def join_selections(rollup_rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each rollup row to every selection that it matches, adding the `selection_id`.

    Only the postcode arrays are exploded, which makes this an equi-join on the most selective filter;
    years and types are filtered after the join. Duplicates and nulls in an array add no matches.
    """
    selection_filters = selections.select(
        "selection_id",
        _distinct_or_default("contract_years", _to_sequence(DEFAULT_YEARS)).alias(
            "years"
        ),
        _distinct_or_default(
            "property_types", F.lit(list(DEFAULT_PROPERTY_TYPES))
        ).alias("types"),
        _distinct_or_default(
            "post_codes", _to_sequence(DEFAULT_POST_CODES).cast("array<string>")
        ).alias("post_codes"),
    ).selectExpr("selection_id", "years", "types", "explode(post_codes) AS post_code")
    return (
        rollup_rows.join(broadcast_if_small(selection_filters), "post_code")
        .filter(
            "array_contains(years, contract_year) AND array_contains(types, property_type)"
        )
        .drop("years", "types")
    )


def fill_missing_selections(results: DataFrame, selections: DataFrame) -> DataFrame:
    """Add a row of nulls for each selection that matched nothing."""
    return selections.select("selection_id").join(results, "selection_id", "left")


def get_headline_metrics(stats: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row of headline metrics per selection, with nulls if it matches nothing."""
    return fill_missing_selections(
        dashboard.compute_headline_metrics(
            join_selections(stats, selections), SELECTION_KEYS
        ),
        selections,
    )


def get_quarterly_trends(quarterly: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the quarterly trend for each selection."""
    return dashboard.compute_quarterly_trend(
        join_selections(quarterly, selections), SELECTION_KEYS
    )


def top_suburbs(suburb_rollup: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's top suburbs by sales volume, broken down by property type."""
    return dashboard.get_top_suburbs_by_volume(
        join_selections(suburb_rollup, selections), SELECTION_KEYS
    ).drop("suburb_total")


def build_suburb_matrices(suburb_rollup: DataFrame, selections: DataFrame) -> DataFrame:
    """Reshape each selection's top suburbs into a matrix for the chart."""
    return dashboard.build_suburb_matrix(
        top_suburbs(suburb_rollup, selections), SELECTION_KEYS
    )


def trend_years(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the years in which each selection has sales. `df` may be the sales table or any rollup of it."""
    return dashboard.get_contract_years(
        join_selections(df.select(*STATS_KEYS).distinct(), selections), SELECTION_KEYS
    )


def _distinct_or_default(column: str, default: Column) -> Column:
    return F.when(F.array_size(column) > 0, F.array_distinct(column)).otherwise(default)


def _to_sequence(values: range) -> Column:
    return F.sequence(F.lit(values[0]), F.lit(values[-1]))
