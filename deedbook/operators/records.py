"""Deduplicate, parse and validate raw lines to produce typed sales.

A *record* is a distinct (source file, line number, text), regardless of how often it was ingested. On a given
run date every record has exactly one status:

- `malformed`: a numeric or date field cannot be parsed;
- `undated`: it has no contract date;
- `future`: its contract date is after the run date, so it is deferred to a later refresh;
- `accepted`: it is a valid *sale*.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions import layouts
from deedbook.functions.text import sha256_digest

RECORD_KEY = ("source_file", "line_number", "raw_line")

# Parsing and sorting this many lines of typical length takes about 200 MB of memory.
LINES_PER_TASK = 200_000


def record_hash() -> Column:
    """Return the 32-byte SHA-256 hash of the record key."""
    return sha256_digest(
        "source_file", F.col("line_number").cast("string"), "raw_line"
    ).alias("identity")


def deduplicate_records(raw: DataFrame, *derived_cols: str) -> DataFrame:
    """Return one row per record, with `first_loaded_at` and any `derived_cols` computed from its text.

    The key includes the line, so a very large file is spread over all partitions and does not cause skew.
    """
    return raw.groupBy(*RECORD_KEY, *derived_cols).agg(
        F.min("ingested_at").alias("first_loaded_at")
    )


def deduplicate_and_cluster(
    raw: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Apply `deduplicate_records` over evenly sized partitions, range-partitioned by contract year.

    Duplicates share a contract year, so one shuffle of the unparsed lines serves both clustering and deduplication.
    Large years are split by file, and large files by line. Sizing the ranges requires a count and a sampling scan.
    """
    num_partitions = max(
        math.ceil(raw.count() / lines_per_task),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    year_sql = f"year({layouts.typed_value_sql('contract_date', 'contract_date_text')}) AS contract_year"
    with_year = map_fields(raw.select(*RECORD_KEY, "ingested_at")).selectExpr(
        *RECORD_KEY, "ingested_at", year_sql
    )
    partitioned = with_year.repartitionByRange(
        num_partitions, "contract_year", "source_file", "line_number"
    )
    return deduplicate_records(partitioned, "contract_year").drop("contract_year")


def compact_records(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw table, keeping each record's first and last ingestion time and its delivery count."""
    return raw.groupBy(*RECORD_KEY).agg(
        F.min("raw_id").alias("raw_id"),
        F.min("ingested_at").alias("ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("*").alias("deliveries"),
    )


def map_fields(lines: DataFrame) -> DataFrame:
    """Add the file format and every field as a string. Fields that still need casting are named `<field>_text`."""
    return _with_pushdown_barrier(
        lines, {"fields": f"split(raw_line, '{layouts.DELIMITER}', -1)"}
    ).selectExpr(
        "*",
        "size(fields) - 1 AS semicolons",
        f"{layouts.FILE_FORMAT} AS file_format",
        *(f"{layouts.field_text_sql(name)} AS {name}" for name in layouts.TEXT_FIELDS),
        *(
            f"{layouts.field_text_sql(name)} AS {name}_text"
            for name in layouts.TYPED_FIELDS
        ),
    )


def parse_records(lines: DataFrame, run_date: date) -> DataFrame:
    """Add the typed and derived columns, the `status`, and the first parse error (`fault`) of a malformed line.

    The transformation is stateless, so it also works on streaming DataFrames.
    """
    cast_exprs = {
        name: layouts.typed_value_sql(name, f"{name}_text")
        for name in layouts.TYPED_FIELDS
    }
    cast_failed = {
        name: f"({name} IS NULL AND {name}_text IS NOT NULL)"
        for name in layouts.TYPED_FIELDS
    }
    error_cases = " ".join(
        f"WHEN {condition} THEN struct('{name}' AS bad_field, {name}_text AS bad_value)"
        for name, condition in cast_failed.items()
    )
    return _with_pushdown_barrier(map_fields(lines), cast_exprs).selectExpr(
        *lines.columns,
        "semicolons",
        "file_format",
        *layouts.FIELD_POSITIONS,
        f"{layouts.FULL_ADDRESS} AS full_address",
        f"{layouts.PROPERTY_TYPE} AS property_type",
        "year(contract_date) AS contract_year",
        "quarter(contract_date) AS contract_quarter",
        "year(settlement_date) AS settlement_year",
        f"CASE {error_cases} END AS fault",
        f"""CASE WHEN {" OR ".join(cast_failed.values())} THEN 'malformed'
                 WHEN contract_date IS NULL THEN 'undated'
                 WHEN contract_date > DATE '{run_date}' THEN 'future'
                 ELSE 'accepted' END AS status""",
    )


def get_valid_sales(parsed: DataFrame) -> DataFrame:
    """Return the accepted records, without the validation columns."""
    return parsed.filter("status = 'accepted'").drop("semicolons", "fault", "status")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records, each with the name and raw value of its first unparseable field."""
    return parsed.filter("status = 'malformed'").select(
        *RECORD_KEY, "fault.bad_field", "fault.bad_value"
    )


def get_withheld_records(parsed: DataFrame, run_date: date) -> DataFrame:
    """Return the undated and future-dated records, with the days from `run_date` to the contract date."""
    return parsed.filter("status IN ('undated', 'future')").selectExpr(
        *RECORD_KEY,
        "status AS reason",
        "contract_date",
        f"datediff(contract_date, DATE '{run_date}') AS days_until_due",
        "first_loaded_at",
    )


def to_sales(raw: DataFrame, run_date: date) -> DataFrame:
    """Return the valid sales in a raw table. A replayed line counts once; a sale in two files counts twice."""
    return get_valid_sales(parse_records(deduplicate_records(raw), run_date))


def select_sales(
    raw: DataFrame,
    run_date: date,
    columns: Sequence[str],
    condition: Column | str = "true",
) -> DataFrame:
    """Select `columns` of the sales matching `condition`. Deduplicates last to shuffle only those and a record hash."""
    return (
        get_valid_sales(parse_records(raw, run_date))
        .filter(condition)
        .select(record_hash(), *columns)
        .distinct()
        .drop("identity")
    )


def get_non_sale_records(raw: DataFrame, run_date: date) -> DataFrame:
    """Return the records that are not valid sales, as input for `get_rejected_records` and `get_withheld_records`.

    These are rare, so deduplicating after parsing and filtering keeps the shuffle small.
    """
    non_sales = parse_records(raw, run_date).filter("status != 'accepted'")
    return deduplicate_records(non_sales, "status", "fault", "contract_date")


def _with_pushdown_barrier(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Spark pushes a filter through a plain projection by inlining the projected expressions, which would
    split and cast each line dozens of times. Filters on a generator's output are not pushed below it.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
