"""Data quality checks: layout drift, field profiling, default filter exclusions and raw table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.filters import in_default_post_codes, in_default_years
from deedbook.functions.layouts import TEXT_FIELDS
from deedbook.operators.joins import prefilter_by_keys, null_safe_anti_join
from deedbook.operators.lines import sale_lines
from deedbook.operators.records import RECORD_KEY, map_fields


def layout_census(parsed: DataFrame) -> DataFrame:
    """Count records by status for each delimiter count. A new delimiter count indicates source schema drift."""
    status_aliases = {
        "malformed": "malformed",
        "undated": "undated",
        "future_dated": "future",
        "accepted": "accepted",
    }
    return parsed.groupBy("semicolons", "file_format").agg(
        F.expr("count(*) AS record_count"),
        F.expr("count(DISTINCT source_file) AS file_count"),
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in status_aliases.items()
        ),
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile the null count, cardinality, padding and maximum length of every text field in each layout.

    Values are pre-aggregated, so the distinct count is exact and each value is inspected only once.
    """
    values = map_fields(records).unpivot(
        "file_format", list(TEXT_FIELDS), "field_name", "value"
    )
    return (
        values.groupBy("file_format", "field_name", "value")
        .agg(F.expr("count(*) AS n"))
        .groupBy("file_format", "field_name")
        .agg(
            F.expr("sum(n) AS record_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("sum(if(value != trim(value), n, 0)) AS padded"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def republished_lines(records: DataFrame) -> DataFrame:
    """Find file positions that were loaded with different contents. Each version counts as a separate record."""
    return (
        records.groupBy("source_file", "line_number")
        .agg(
            F.expr("count(*) AS editions"),
            F.expr("min(struct(first_loaded_at, raw_line)) AS original"),
            F.expr("max(struct(first_loaded_at, raw_line)) AS latest"),
        )
        .filter("editions > 1")
        .selectExpr(
            "source_file",
            "line_number",
            "editions",
            "original.raw_line AS original_line",
            "latest.raw_line AS latest_line",
            "latest.first_loaded_at AS changed_at",
        )
    )


def default_filter_gap(sales: DataFrame) -> DataFrame:
    """Aggregate sales by property type and by whether, and why, the default dashboard filters exclude them."""
    filter_outcome = (
        F.when(~in_default_years(), "year_outside")
        .when(F.col("post_code").isNull(), "postcode_missing")
        .when(~in_default_post_codes(), "postcode_outside")
        .otherwise("shown")
    )
    return sales.groupBy(filter_outcome.alias("verdict"), "property_type").agg(
        F.count("*").alias("sales_count"), F.sum("purchase_price").alias("price_sum")
    )


def reconcile_files(blocks: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile each data file in materialized `blocks` against the raw table as complete, incomplete or missing.

    Stale records exist in the raw table but are no longer in the source file.
    """
    files = blocks.filter("first_line = 1").select("source_file")
    expected = sale_lines(blocks).selectExpr(
        *RECORD_KEY, "true AS expected", "false AS loaded"
    )
    loaded = prefilter_by_keys(raw, files, ["source_file"]).selectExpr(
        *RECORD_KEY, "false AS expected", "true AS loaded"
    )
    counts = (
        expected.unionByName(loaded)
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr("bool_or(expected) AS expected"), F.expr("bool_or(loaded) AS loaded")
        )
        .groupBy("source_file")
        .agg(
            F.expr("count_if(expected) AS expected_lines"),
            F.expr("count_if(expected AND loaded) AS loaded_lines"),
            F.expr("count_if(NOT expected) AS stale_records"),
        )
    )
    status_sql = """CASE WHEN loaded_lines = expected_lines THEN 'complete'
                     WHEN loaded_lines = 0 THEN 'missing'
                     ELSE 'incomplete' END AS status"""
    return (
        files.join(counts, "source_file", "left").fillna(0).selectExpr("*", status_sql)
    )


def find_missing_lines(blocks: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the sale lines in materialized `blocks` that are missing from the raw table."""
    loaded_keys = (
        prefilter_by_keys(raw, blocks, ["source_file"]).select(*RECORD_KEY).distinct()
    )
    return null_safe_anti_join(sale_lines(blocks), loaded_keys, RECORD_KEY)
