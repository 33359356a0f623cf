"""Monitoring metrics for the load pipeline, computed from its stage log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import to_utc_timestamp
from deedbook.operators.joins import lookup_join
from deedbook.operators.queue import RETENTION_DAYS
from deedbook.sources.scratch import materialize

SESSION_GAP = "30 minutes"
# An attempt matches a message if logged within these bounds of its send time. The early tolerance covers clock skew.
ATTEMPT_EARLY_TOLERANCE = "INTERVAL 60 SECONDS"
ATTEMPT_MAX_DELAY = f"INTERVAL {RETENTION_DAYS} DAYS"

_ERROR_COUNT_SQL = "count_if(outcome = 'error') AS errors"


def load_health(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count invocations and their outcomes per stage, from `start` (inclusive) to `end` (exclusive), in UTC."""
    events_in_range = log.filter(
        (F.col("logged_at") >= to_utc_timestamp(start))
        & (F.col("logged_at") < to_utc_timestamp(end))
    )
    return (
        events_in_range.select("log_id", "stage", "outcome")
        .distinct()
        .groupBy("stage")
        .agg(
            F.expr("count(*) AS invocations"),
            F.expr(_ERROR_COUNT_SQL),
            F.expr("count_if(outcome = 'not_found') AS not_found"),
            F.expr("count_if(outcome IS NULL) AS unreported"),
        )
    )


def unresolved_failures(log: DataFrame) -> DataFrame:
    """Return the archives and files that have an error with no later success in the same stage."""
    item_keys = ["stage", "item_key"]
    events = log.filter("item_key IS NOT NULL").selectExpr(
        "*", "struct(logged_at, log_id) AS moment"
    )
    failing_items = materialize(
        events.select(*item_keys, "moment", "outcome")
        .distinct()
        .groupBy(*item_keys)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("max(moment) FILTER (WHERE outcome = 'ok') AS last_success"),
            F.expr("max(moment) FILTER (WHERE outcome = 'error') AS last_failure"),
        )
        .filter("coalesce(last_failure > last_success, last_failure IS NOT NULL)")
    )
    errors = materialize(
        events.filter("outcome = 'error'")
        .select(*item_keys, "moment", "error_text")
        .distinct()
    )
    return (
        lookup_join(errors, failing_items, item_keys)
        .filter("last_success IS NULL OR moment > last_success")
        .groupBy(*item_keys, "attempts")
        .agg(
            F.expr("count(*) AS open_failures"),
            F.expr("min(moment.logged_at) AS failing_since"),
            F.expr("max_by(error_text, moment) AS last_error"),
        )
    )


def compute_hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute invocations, errors and max duration per stage and hour from deduplicated batch or streaming events."""
    return (
        events.groupBy("stage", F.window("logged_at", "1 hour"))
        .agg(
            F.expr("count(*) AS invocations"),
            F.expr(_ERROR_COUNT_SQL),
            F.expr("max(duration_ms) AS max_duration_ms"),
        )
        .selectExpr(
            "stage",
            "window.start AS hour_start",
            "invocations",
            "errors",
            "errors / invocations AS error_rate",
            "max_duration_ms",
        )
    )


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated events into partial sessions, one per feed and tumbling window of `SESSION_GAP`.

    Events in the same window cannot be further apart than the gap, so they always share a session. Each
    feed produces at most two rows per hour, regardless of its event volume.
    """
    return (
        events.filter("feed IS NOT NULL")
        .groupBy("feed", F.window("logged_at", SESSION_GAP))
        .agg(
            F.expr("min(logged_at) AS started_at"),
            F.expr("max(logged_at) AS last_event_at"),
            F.expr("count(*) AS invocations"),
            F.expr(_ERROR_COUNT_SQL),
            F.expr("count_if(stage = 'ingest' AND outcome = 'ok') AS files_loaded"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each feed's full or partial sessions that overlap or are at most `SESSION_GAP` apart."""
    feed_window = "PARTITION BY feed ORDER BY started_at"
    max_previous_end = f"max(last_event_at) OVER ({feed_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"if(started_at <= {max_previous_end} + INTERVAL {SESSION_GAP}, 0, 1) AS opens",
        )
        .selectExpr("*", f"sum(opens) OVER ({feed_window}) AS session")
        .groupBy("feed", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_event_at").alias("last_event_at"),
            *(
                F.sum(name).alias(name)
                for name in ("invocations", "errors", "files_loaded")
            ),
        )
        .drop("session")
    )


def get_ingest_attempts(log: DataFrame) -> DataFrame:
    """Return the log rows that record an attempt to ingest a queue message."""
    attempts = log.filter("stage = 'ingest' AND message_id IS NOT NULL")
    return attempts.select("log_id", "message_id", "logged_at", "outcome")


def compute_queue_latency(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each message's attempt count, wait until the first attempt, and first success time.

    Both inputs must be deduplicated, and `attempts` must be materialized.
    """
    sent_messages = messages.select("message_id", "sent_at")
    attempt_stats = (
        lookup_join(attempts, sent_messages, ["message_id"])
        .filter(
            f"logged_at BETWEEN sent_at - {ATTEMPT_EARLY_TOLERANCE} AND sent_at + {ATTEMPT_MAX_DELAY}"
        )
        .groupBy("message_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(
                "bigint(cast(min(logged_at - sent_at) AS decimal(18,6)) * 1000000) AS wait_microseconds"
            ),
            F.expr("min(logged_at) FILTER (WHERE outcome = 'ok') AS loaded_at"),
        )
    )
    return sent_messages.join(attempt_stats, "message_id", "left").fillna(
        {"attempts": 0}
    )
