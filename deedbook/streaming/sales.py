"""Incrementally update sales, the quarterly rollup and the latest settlements from a stream of raw lines.

These jobs are an alternative to batch refreshes and must not share a warehouse with them. The run date
is a date, or a callable that returns one. Future-dated rows are stored and included as soon as the run
date reaches them, even if no new rows arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import PRICE
from deedbook.operators import records, rollups
from deedbook.operators.percentiles import merge_value_counts, count_values
from deedbook.operators.rollups import QUARTERLY_KEYS
from deedbook.plans import marks
from deedbook.plans.steps import run_concurrently, read_candidate_rows, upsert
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Draft, Edition, Warehouse
from deedbook.streaming.runner import deduplicate_stream, run

RunDate = date | Callable[[], date]


def deduplicate_raw_stream(raw: DataFrame) -> DataFrame:
    """Drop replayed raw rows from a stream, however late they arrive. The state is 32 bytes per record."""
    deliveries = raw.select(
        *records.RECORD_KEY,
        F.col("ingested_at").alias("first_loaded_at"),
        records.record_hash(),
    )
    return deduplicate_stream(deliveries, ["identity"]).drop("identity")


def route_records(
    warehouse: Warehouse,
    raw: DataFrame,
    run_date: RunDate,
    trigger_interval: str | None = None,
) -> None:
    """Route each distinct record to the sales, rejects or withheld table, and count deliveries."""
    # Union the deliveries in with a null status, so that one micro-batch commits both records and counts.
    parsed = records.parse_records(deduplicate_raw_stream(raw), date.max)
    stream = parsed.unionByName(raw.select("source_file"), allowMissingColumns=True)

    def route_batch(draft: Draft, batch: DataFrame, today: date) -> None:
        _raise_if_refreshed(draft)
        pending = draft.detach(tables.WITHHELD, ["future"]).select(
            *records.RECORD_KEY, "first_loaded_at"
        )
        status = F.expr(
            f"if(status = 'accepted' AND contract_date > DATE '{today}', 'future', status)"
        )
        classified = batch.withColumn("status", status).unionByName(
            records.parse_records(pending, today)
        )
        outputs = {
            tables.SALES: records.get_valid_sales(classified),
            tables.REJECTS: records.get_rejected_records(batch).hint("rebalance"),
            tables.WITHHELD: records.get_withheld_records(classified, today).hint(
                "rebalance"
            ),
            tables.DELIVERY_COUNTS: (
                batch.filter("status IS NULL")
                .groupBy("source_file")
                .agg(F.count("*").alias("deliveries"))
            ),
        }
        run_concurrently(
            warehouse.spark,
            *(partial(draft.append, table, df) for table, df in outputs.items()),
        )

    _run_stream_with_run_date(
        warehouse, "typed_sales", stream, route_batch, run_date, trigger_interval
    )


def summarize_routing(edition: Edition) -> DataFrame:
    """Count the delivered, accepted, rejected, withheld and replayed rows of `route_records` per source file."""
    tables_by_status = {
        "accepted": tables.SALES,
        "rejected": tables.REJECTS,
        "withheld": tables.WITHHELD,
    }
    counts = edition.read(tables.DELIVERY_COUNTS)
    for name, table in tables_by_status.items():
        counts = counts.unionByName(
            edition.read(table).selectExpr("source_file", f"1 AS {name}"),
            allowMissingColumns=True,
        )
    totals = counts.groupBy("source_file").agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("deliveries", *tables_by_status)
        )
    )
    return totals.selectExpr(
        "*", "deliveries - accepted - rejected - withheld AS replays"
    )


def maintain_quarterly_rollup(
    warehouse: Warehouse,
    raw: DataFrame,
    run_date: RunDate,
    trigger_interval: str | None = None,
) -> None:
    """Upsert the groups changed by each micro-batch into `rollup_quarterly`, with exact medians.

    An exact median needs all of a group's prices, which are stored as counts per price in
    `quarterly_prices`. In both tables, a batch only touches the years in which it has sales.
    """

    def process_batch(draft: Draft, batch: DataFrame, today: date) -> None:
        _raise_if_refreshed(draft)
        pending = batch.unionByName(draft.read(tables.WAITING_PRICES))
        is_due = F.col("contract_date") <= today
        draft.replace(tables.WAITING_PRICES, pending.filter(~is_due).hint("rebalance"))
        new_counts = draft.append(
            tables.QUARTERLY_PRICES,
            count_values(pending.filter(is_due), QUARTERLY_KEYS, PRICE),
        )
        price_counts = merge_value_counts(
            read_candidate_rows(
                draft, tables.QUARTERLY_PRICES, new_counts, QUARTERLY_KEYS
            ),
            QUARTERLY_KEYS,
        )
        upsert(
            draft,
            tables.ROLLUP_QUARTERLY,
            rollups.compute_price_measures(price_counts, QUARTERLY_KEYS),
            QUARTERLY_KEYS,
        )

    sales = records.get_valid_sales(
        records.parse_records(deduplicate_raw_stream(raw), date.max)
    ).select(*tables.WAITING_PRICES.column_names)
    _run_stream_with_run_date(
        warehouse, "quarterly_rollup", sales, process_batch, run_date, trigger_interval
    )


def maintain_latest_settlements(
    warehouse: Warehouse,
    raw: DataFrame,
    run_date: RunDate,
    trigger_interval: str | None = None,
) -> None:
    """Overwrite `latest_settlements` after each micro-batch.

    The stored list and the future-dated rows are the only state needed: a replayed row is either already
    among them or cannot rank high enough to enter the list.
    """
    table = tables.LATEST_SETTLEMENTS

    def process_batch(draft: Draft, batch: DataFrame, today: date) -> None:
        existing = draft.read(table).drop("list_position")
        settlements = records.get_valid_sales(
            records.parse_records(batch, date.max)
        ).filter("settlement_date IS NOT NULL")
        pending = settlements.select(*existing.columns).unionByName(
            draft.read(tables.WAITING_SETTLEMENTS)
        )
        candidates = materialize(
            existing.unionByName(
                rollups.filter_latest_candidates(pending, existing)
            ).distinct(),
            warehouse.spark,
        )
        is_due = F.greatest("contract_date", "settlement_date") <= today
        draft.replace(
            tables.WAITING_SETTLEMENTS, candidates.filter(~is_due).hint("rebalance")
        )
        draft.replace(
            table, rollups.latest_settlements(candidates.filter(is_due), today)
        )

    _run_stream_with_run_date(
        warehouse,
        "latest_settlements",
        raw,
        process_batch,
        run_date,
        trigger_interval,
        stateful=False,
    )


def _run_stream_with_run_date(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame, date], None],
    run_date: RunDate,
    trigger_interval: str | None,
    stateful: bool = True,
) -> None:
    """Pass the run date to each micro-batch, and process an empty batch when the date advances without new data."""
    get_run_date = run_date if callable(run_date) else lambda: run_date
    mark_key = marks.stream_date_key(name)

    def process_with_run_date(draft: Draft, batch: DataFrame) -> None:
        # A counted sale cannot be retracted, so the run date must never decrease.
        draft.marks[mark_key] = max(
            get_run_date().toordinal(), draft.marks.get(mark_key, 0)
        )
        process_batch(draft, batch, date.fromordinal(draft.marks[mark_key]))

    def advance_run_date() -> None:
        if 0 < warehouse.current().marks.get(mark_key, 0) < get_run_date().toordinal():
            with warehouse.publishing() as draft:
                process_with_run_date(
                    draft, warehouse.spark.createDataFrame([], stream.schema).limit(0)
                )

    run(
        warehouse,
        name,
        stream,
        process_with_run_date,
        trigger_interval,
        stateful=stateful,
        upkeep=advance_run_date,
    )


def _raise_if_refreshed(draft: Draft) -> None:
    if marks.SNAPSHOT_DATE in draft.marks:
        raise ValueError(
            f"{draft.location} is kept current by refreshes, whose sales a stream would miscount"
        )
