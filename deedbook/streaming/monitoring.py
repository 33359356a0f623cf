"""Streaming ingestion metrics computed from the load log. Late rows are counted by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators import monitoring
from deedbook.operators.joins import prefilter_by_keys
from deedbook.operators.monitoring import (
    ATTEMPT_EARLY_TOLERANCE,
    ATTEMPT_MAX_DELAY,
    SESSION_GAP,
)
from deedbook.plans.steps import get_affected_partitions, upsert
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Draft, Warehouse
from deedbook.streaming.runner import deduplicate_stream, run


def maintain_stage_hours(
    warehouse: Warehouse, log: DataFrame, trigger_interval: str | None = None
) -> None:
    """Upsert the hourly metrics changed by each micro-batch into `stage_hours`."""

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        upsert(draft, tables.STAGE_HOURS, updates, ["stage", "hour_start"])

    events = deduplicate_stream(
        log.select("log_id", "logged_at", "stage", "outcome", "duration_ms"), ["log_id"]
    )
    run(
        warehouse,
        "stage_hours",
        monitoring.compute_hourly_metrics(events),
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def maintain_sessions(
    warehouse: Warehouse, log: DataFrame, trigger_interval: str | None = None
) -> None:
    """Merge each micro-batch with the adjacent sessions in `load_sessions`. A late row may merge two sessions.

    Spark's session windows are unsuitable because they only emit a session once a watermark has closed it.
    """

    def process_batch(draft: Draft, events: DataFrame) -> None:
        partial_sessions = monitoring.build_partial_sessions(events)
        time_bounds = events.groupBy("feed").agg(
            F.expr(f"min(logged_at) - INTERVAL {SESSION_GAP} AS earliest"),
            F.expr(f"max(logged_at) + INTERVAL {SESSION_GAP} AS latest"),
        )
        # Use the global lower bound as a literal so that predicate pushdown skips the files of older sessions.
        lower_bound = time_bounds.selectExpr("string(min(earliest))").first()[0]
        adjacent_sessions = (
            draft.read(tables.LOAD_SESSIONS)
            .filter(F.col("last_event_at") >= F.lit(lower_bound).cast("timestamp_ntz"))
            .join(time_bounds, "feed")
            .filter("last_event_at >= earliest AND started_at <= latest")
            .select(*partial_sessions.columns)
        )
        merged = monitoring.merge_sessions(
            partial_sessions.unionByName(adjacent_sessions)
        )
        upsert(
            draft,
            tables.LOAD_SESSIONS,
            merged,
            ["feed", "started_at"],
            retired=adjacent_sessions,
        )

    events = log.filter("feed IS NOT NULL").select(
        "log_id", "logged_at", "feed", "stage", "outcome"
    )
    run(
        warehouse,
        "load_sessions",
        deduplicate_stream(events, ["log_id"]),
        process_batch,
        trigger_interval,
    )


def maintain_queue_latency(
    warehouse: Warehouse,
    messages: DataFrame,
    log: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Maintain one row per message in `queue_latency`, whether the message or its attempts arrive first.

    A stream-stream outer join requires watermarks, so the streams are only deduplicated and the join uses stored
    tables. Each micro-batch recomputes the affected messages from the monthly partitions that can contain a match.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_attempts = draft.append(
            tables.INGEST_ATTEMPTS, batch.filter("log_id IS NOT NULL").hint("rebalance")
        )
        sent_at_bounds = new_attempts.selectExpr(
            f"explode(array(logged_at - {ATTEMPT_MAX_DELAY}, logged_at + {ATTEMPT_EARLY_TOLERANCE})) AS sent_at"
        )
        existing = draft.read(
            tables.QUEUE_LATENCY,
            get_affected_partitions(tables.QUEUE_LATENCY, sent_at_bounds),
        )
        affected_messages = materialize(
            prefilter_by_keys(existing, new_attempts, ["message_id"])
            .select("message_id", "sent_at")
            .union(batch.filter("log_id IS NULL").select("message_id", "sent_at"))
        )
        logged_at_bounds = affected_messages.selectExpr(
            f"explode(array(sent_at - {ATTEMPT_EARLY_TOLERANCE}, sent_at + {ATTEMPT_MAX_DELAY})) AS logged_at"
        )
        attempts = draft.read(
            tables.INGEST_ATTEMPTS,
            get_affected_partitions(tables.INGEST_ATTEMPTS, logged_at_bounds),
        )
        upsert(
            draft,
            tables.QUEUE_LATENCY,
            monitoring.compute_queue_latency(affected_messages, attempts),
            ["message_id"],
        )

    sent_messages = messages.select("message_id", "sent_at")
    events = monitoring.get_ingest_attempts(log).unionByName(
        sent_messages, allowMissingColumns=True
    )
    run(
        warehouse,
        "queue_latency",
        deduplicate_stream(events, ["message_id", "log_id"]),
        process_batch,
        trigger_interval,
    )
