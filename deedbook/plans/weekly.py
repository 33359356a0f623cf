"""Scheduled job that loads landed archives and refreshes the dashboard tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from deedbook.functions.calendar import LAST_WEEK
from deedbook.plans import marks
from deedbook.plans.load import load_archives
from deedbook.plans.merge import merge_records
from deedbook.plans.refresh import refresh_warehouse
from deedbook.sources.warehouse import Edition, Warehouse


def load_and_refresh(
    warehouse: Warehouse,
    landed: DataFrame,
    run_date: date,
    mode: str = LAST_WEEK,
    incremental: bool = False,
) -> Edition:
    """Load the archives that are due, then refresh the snapshot and its derived tables as of `run_date`.

    The default is a full refresh from the raw table. An `incremental` refresh publishes the same tables
    but parses and shuffles only the new rows. The load always runs: more archives may have landed since
    the previous load, and lines loaded twice are deduplicated.
    """
    load_archives(warehouse, landed, run_date, mode)
    if incremental and marks.SNAPSHOT_RAW_ID in warehouse.current().marks:
        return merge_records(warehouse, run_date)
    return refresh_warehouse(warehouse, run_date)
