"""Table maintenance jobs: compaction and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedbook.operators import records, retention
from deedbook.plans import marks
from deedbook.plans.steps import publish_table
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Warehouse

_WEEKLY_PARTITION = ["weekly"]


def compact_raw_table(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write and return a deduplicated copy of `raw`. A refresh produces the same sales from either table."""
    return publish_table(
        warehouse, tables.COMPACT_RECORDS, records.compact_records(raw)
    )


def compact_small_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Compact the small files left by repeated appends into evenly sized files, without changing any rows."""
    with warehouse.publishing() as draft:
        draft.replace(table, draft.read(table).hint("rebalance"))
    return draft.read(table)


def delete_superseded_weekly_rows(warehouse: Warehouse) -> DataFrame:
    """Delete the weekly rows of each feed and year whose yearly archive is loaded, and return counts per feed and year.

    Only the raw table's weekly partition is rewritten, and only if there is something to delete. An incremental
    merge cannot delete sales, so the watermark is cleared to make the next scheduled update rebuild the snapshot.
    """
    with warehouse.publishing() as draft:
        overlap = materialize(
            retention.compute_weekly_overlap(draft.read(tables.RAW_RECORDS))
        )
        if not overlap.filter("yearly_rows > 0").isEmpty():
            retained_rows = retention.drop_superseded_rows(
                draft.read(tables.RAW_RECORDS, _WEEKLY_PARTITION), overlap
            )
            draft.replace(tables.RAW_RECORDS, retained_rows, _WEEKLY_PARTITION)
            draft.marks.pop(marks.SNAPSHOT_RAW_ID, None)
    remaining_counts = retention.count_weekly_rows(
        draft.read(tables.RAW_RECORDS, _WEEKLY_PARTITION)
    )
    return overlap.join(remaining_counts, retention.FEED_YEAR_KEYS, "left").selectExpr(
        *retention.FEED_YEAR_KEYS,
        "weekly_rows",
        "yearly_rows",
        "coalesce(count, 0) AS weekly_rows_left",
        "lost_lines",
    )
