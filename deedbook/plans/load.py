"""Jobs that append sale lines to the raw table.

The raw table keeps every ingested line unchanged and is deduplicated on read. Each load is committed
atomically with its quarantine rows, so readers never see a partially loaded data file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import LAST_WEEK, utc_now
from deedbook.operators import archives, lines, quality, schedule
from deedbook.operators.joins import prefilter_by_keys, null_safe_anti_join
from deedbook.plans import marks
from deedbook.sources import tables
from deedbook.sources.scratch import materialize, scratch_scope
from deedbook.sources.warehouse import Draft, Warehouse


def import_raw(warehouse: Warehouse, raw: DataFrame) -> None:
    """Bootstrap the raw table from an existing one, preserving ids and load times. No-op if it already has rows."""
    if not warehouse.current().has(tables.RAW_RECORDS):
        with warehouse.publishing() as draft:
            _append_raw(draft, raw)


def extend_raw(warehouse: Warehouse, raw: DataFrame) -> None:
    """Append the rows of `raw` whose ids are not yet in the warehouse's raw table.

    Existing ids outside the incoming id range cannot match, so they are filtered at scan time, before the join.
    """
    with warehouse.publishing() as draft:
        min_id, max_id = raw.agg(F.min("raw_id"), F.max("raw_id")).first()
        existing = draft.read(tables.RAW_RECORDS).filter(
            F.isnull("raw_id") | F.col("raw_id").between(min_id, max_id)
        )
        _append_raw(draft, null_safe_anti_join(raw, existing, ["raw_id"]))


def load_archives(
    warehouse: Warehouse, landed: DataFrame, run_date: date, mode: str = LAST_WEEK
) -> DataFrame:
    """Load the archives that are due in `mode` on `run_date`, and return the appended rows."""
    due_archives = schedule.select_due(landed, run_date, mode)
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
        return append_lines(
            draft, lines.sale_lines(extract_readable_blocks(draft, due_archives))
        )


def load_members(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Load archive members that were extracted upstream, and return their sale lines with the arrival time."""
    sale_lines = materialize(lines.extract_member_lines(members))
    with warehouse.publishing() as draft:
        write_quarantine(draft, lines.get_failed_members(members))
        append_lines(draft, sale_lines)
    return sale_lines


def resume_loads(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Backfill and return the lines from all landed archives that are missing from the raw table."""
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
        missing_lines = quality.find_missing_lines(
            extract_readable_blocks(draft, landed), draft.read(tables.RAW_RECORDS)
        )
        return append_lines(draft, missing_lines)


def compute_file_growth(
    before: DataFrame, appended: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the before, appended and after row counts for each file that a load added rows to."""
    before, after = (
        prefilter_by_keys(df, appended, ["source_file"]) for df in (before, after)
    )
    stages = {"rows_before": before, "rows_appended": appended, "rows_after": after}
    before, appended, after = (
        df.selectExpr("source_file", f"'{name}' AS stage")
        for name, df in stages.items()
    )
    count_exprs = (F.expr(f"count_if(stage = '{name}') AS {name}") for name in stages)
    return (
        before.union(appended)
        .union(after)
        .groupBy("source_file")
        .agg(*count_exprs)
        .filter("rows_appended > 0")
    )


def extract_readable_blocks(draft: Draft, landed: DataFrame) -> DataFrame:
    """Unpack archives once, quarantine corrupt entries, and return the blocks of the readable data files."""
    unpacked = materialize(archives.unpack_archives(landed))
    write_quarantine(draft, archives.damaged(unpacked))
    return archives.select_data_blocks(unpacked)


def append_lines(draft: Draft, sale_lines: DataFrame) -> DataFrame:
    """Append lines with new ids, which are increasing but not consecutive, and a UTC ingestion timestamp."""
    new_id = F.monotonically_increasing_id() + (
        draft.marks.get(marks.LAST_RAW_ID, 0) + 1
    )
    return _append_raw(
        draft, sale_lines.withColumns({"raw_id": new_id, "ingested_at": utc_now()})
    )


def write_quarantine(draft: Draft, failures: DataFrame) -> DataFrame:
    """Append timestamped failures to the quarantine table. They are rare, so rebalance to avoid many small files."""
    return draft.append(
        tables.QUARANTINE, failures.withColumn("failed_at", utc_now()).hint("rebalance")
    )


def _append_raw(draft: Draft, df: DataFrame) -> DataFrame:
    appended = draft.append(tables.RAW_RECORDS, df)
    if (last_id := appended.agg(F.max("raw_id")).first()[0]) is not None:
        draft.marks[marks.LAST_RAW_ID] = max(
            last_id, draft.marks.get(marks.LAST_RAW_ID, 0)
        )
    return appended
