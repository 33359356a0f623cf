"""Incrementally merge newly loaded rows into warehouse tables, without a full refresh.

Existing sales are filtered at scan time, before any shuffle, to those that the new rows can affect.
Merges are idempotent.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators import deals, records, rollups
from deedbook.operators.joins import prefilter_by_keys, null_safe_anti_join
from deedbook.operators.records import RECORD_KEY
from deedbook.plans import marks
from deedbook.plans.refresh import ROLLUP_KEYS
from deedbook.plans.steps import (
    get_affected_partitions,
    run_concurrently,
    read_candidate_rows,
    upsert,
)
from deedbook.sources import tables
from deedbook.sources.scratch import materialize, scratch_scope
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Draft, Edition, Warehouse

_FUTURE_PARTITION = ["future"]


def merge_records(
    warehouse: Warehouse, run_date: date, raw: DataFrame | None = None
) -> Edition:
    """Merge the new records in `raw` into a previously refreshed warehouse, advancing it to `run_date`.

    `raw` defaults to the rows of the warehouse's own raw table loaded since the last refresh or merge.
    Future-dated records are re-evaluated. Medians cannot be merged, so each existing rollup recomputes the
    groups that gained a sale.
    """
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.publishing() as draft:
        if not 0 < draft.marks.get(marks.SNAPSHOT_DATE, 0) <= run_date.toordinal():
            raise ValueError(
                f"No snapshot as of {run_date} or earlier at {warehouse.location}; refresh first"
            )
        draft.marks[marks.SNAPSHOT_DATE] = run_date.toordinal()
        deferred = draft.read(tables.WITHHELD, _FUTURE_PARTITION).selectExpr(
            *RECORD_KEY, "first_loaded_at AS ingested_at"
        )
        candidates = deferred.union(
            (_consume_new_rows(draft) if raw is None else raw).select(*deferred.columns)
        )
        parsed = materialize(
            records.parse_records(records.deduplicate_records(candidates), run_date)
        )
        new_sales, _, _ = run_concurrently(
            spark,
            partial(
                _append_new_records,
                draft,
                tables.SALES,
                records.get_valid_sales(parsed),
            ),
            partial(
                _append_new_records,
                draft,
                tables.REJECTS,
                records.get_rejected_records(parsed),
            ),
            partial(
                _update_withheld, draft, records.get_withheld_records(parsed, run_date)
            ),
        )
        affected_sales = draft.read(
            tables.SALES, get_affected_partitions(tables.SALES, new_sales)
        )
        existing_rollups = [
            table for table in ROLLUP_KEYS if table.name in draft.folders
        ]
        run_concurrently(
            spark,
            *(
                partial(_update_rollup, draft, table, affected_sales, new_sales)
                for table in existing_rollups
            ),
        )
        if draft.has(tables.RECENT_SALES):
            recent_candidates = rollups.filter_latest_candidates(
                draft.read(tables.SALES), draft.read(tables.RECENT_SALES)
            )
            draft.replace(
                tables.RECENT_SALES, rollups.recent_sales(recent_candidates, run_date)
            )
    return draft


def get_rollup_changes(
    before: Edition, after: Edition, table: Table = tables.ROLLUP_STATS
) -> DataFrame:
    """Return the rollup groups that gained sales between two warehouse versions, with their updated measures."""
    keys = ROLLUP_KEYS[table]
    previous_counts = before.read(table).select(
        F.struct(*keys).alias("key"), F.col("sales_count").alias("earlier_count")
    )
    return (
        after.read(table)
        .join(previous_counts, F.struct(*keys) == F.col("key"), "left")
        .selectExpr(
            *keys,
            "if(earlier_count IS NULL, 'insert', 'update') AS merge_action",
            "sales_count - coalesce(earlier_count, 0) AS added_sales",
            "sales_count",
            "price_sum",
            "median_price",
        )
        .filter("added_sales > 0")
    )


def upsert_deals(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Upsert a batch of sales into the `current_deals` table, and return the table.

    The `deal_reports` table tracks each report and its earliest load time. This distinguishes replays from
    amendments, regardless of how the rows were batched.
    """
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
        reports = deals.get_deal_reports(sales)
        if draft.has(tables.DEAL_REPORTS):
            appended_reports = draft.append(
                tables.DEAL_REPORTS,
                _filter_new_or_earlier_reports(materialize(reports), draft),
            )
            reports = deals.deduplicate_reports(
                read_candidate_rows(
                    draft, tables.DEAL_REPORTS, appended_reports, deals.DEAL_KEY
                )
            )
        else:
            reports = draft.append(tables.DEAL_REPORTS, reports)
        upsert(
            draft,
            tables.CURRENT_DEALS,
            deals.get_current_deals(reports),
            deals.DEAL_KEY,
        )
    return draft.read(tables.CURRENT_DEALS)


def _consume_new_rows(draft: Draft) -> DataFrame:
    """Return the raw rows above the snapshot watermark, and advance the watermark.

    Ids increase with every load, so Parquet statistics let the scan skip files from earlier loads.
    """
    raw = draft.read(tables.RAW_RECORDS)
    watermark = draft.marks.get(marks.SNAPSHOT_RAW_ID)
    draft.marks[marks.SNAPSHOT_RAW_ID] = draft.marks.get(marks.LAST_RAW_ID, 0)
    return raw if watermark is None else raw.filter(F.col("raw_id") > watermark)


def _update_withheld(draft: Draft, withheld: DataFrame) -> None:
    draft.replace(
        tables.WITHHELD,
        withheld.filter("reason = 'future'").hint("rebalance"),
        _FUTURE_PARTITION,
    )
    _append_new_records(draft, tables.WITHHELD, withheld.filter("reason = 'undated'"))


def _append_new_records(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    return draft.append(
        table,
        null_safe_anti_join(
            rows, read_candidate_rows(draft, table, rows, ["source_file"]), RECORD_KEY
        ),
    )


def _update_rollup(
    draft: Draft, table: Table, sales: DataFrame, added: DataFrame
) -> None:
    keys = ROLLUP_KEYS[table]
    upsert(
        draft,
        table,
        rollups.build_rollup(prefilter_by_keys(sales, added, keys), keys),
        keys,
    )


def _filter_new_or_earlier_reports(reports: DataFrame, draft: Draft) -> DataFrame:
    existing_reports = read_candidate_rows(
        draft, tables.DEAL_REPORTS, reports, ["source_file"]
    )
    earliest_loads = existing_reports.groupBy(*RECORD_KEY).agg(
        F.min("first_loaded_at").alias("known_since")
    )
    return reports.join(earliest_loads, list(RECORD_KEY), "left").filter(
        "coalesce(first_loaded_at < known_since, true)"
    )
