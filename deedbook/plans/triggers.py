"""Four-stage ingestion pipeline from selector triggers to the raw table. Each stage logs its invocations.

`select` plans a run's archives, `download` looks them up in the landed archives, `scan` lists their data files, and
`ingest` appends those files. Failures are logged and processing continues. `monitoring` reads the log's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import utc_clock, utc_now
from deedbook.functions.messages import request_body
from deedbook.operators import archives, queue, schedule
from deedbook.operators.joins import null_safe_anti_join
from deedbook.plans import dead_letters, marks
from deedbook.plans.load import append_lines, write_quarantine
from deedbook.sources import tables
from deedbook.sources.scratch import materialize, scratch_scope
from deedbook.sources.warehouse import Draft, Edition, Warehouse


def run_triggers(warehouse: Warehouse, runs: DataFrame, landed: DataFrame) -> Edition:
    """Process the selector runs not yet in the run log, and publish their raw lines and log rows atomically.

    An archive shared by several runs is logged and appended once per run, but unpacked only once.
    """
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
        runs = materialize(
            null_safe_anti_join(
                runs.distinct(),
                draft.read(tables.RUN_LOG).filter("stage = 'select'"),
                ["run_id"],
            )
        )
        invalid_runs = schedule.runs_with_unknown_mode(runs)
        invalid_runs = invalid_runs.selectExpr(
            "run_id", "'Unknown mode: ' || run_mode AS error_text"
        )
        _log_invocations(draft, "select", runs.join(invalid_runs, "run_id", "left"))

        available_archives = landed.selectExpr("archive_key", "'ok' AS outcome")
        tasks = schedule.download_tasks(runs).join(
            runs.select("run_id", "feed"), "run_id"
        )
        downloads = tasks.join(available_archives, "archive_key", "left").fillna(
            {"outcome": "not_found"}
        )
        downloads = _log_invocations(
            draft, "download", downloads.withColumnRenamed("archive_key", "item_key")
        )
        downloaded = downloads.filter("outcome = 'ok'").selectExpr(
            "run_id", "feed", "item_key AS archive_key"
        )

        unpacked = materialize(queue.unpack_named(downloaded, landed, ["archive_key"]))
        scan_errors = (
            write_quarantine(draft, archives.damaged(unpacked))
            .filter("kind != 'data_file'")
            .groupBy("archive_key")
        )
        scan_errors = scan_errors.agg(
            F.expr("min(damaged_path || ': ' || error_text) AS error_text")
        )
        _log_invocations(
            draft,
            "scan",
            downloaded.join(scan_errors, "archive_key", "left").withColumnRenamed(
                "archive_key", "item_key"
            ),
        )

        data_files = (
            unpacked.filter("kind = 'data' AND first_line = 1")
            .drop("content")
            .join(downloaded, "archive_key")
        )
        body = request_body("bucket_name", "entry_path")
        requests = data_files.withColumns(
            {"message_body": body, "sent_at": utc_now(), "receipts": F.lit(1)}
        )
        requests = materialize(_with_generated_ids(draft, requests, "message_id"))
        _update_last_id(draft, requests, "message_id")
        _log_invocations(
            draft, "ingest", requests.withColumnRenamed("entry_path", "item_key")
        )
        line_counts = queue.lines_per_request(
            requests, append_lines(draft, queue.requested_lines(requests, unpacked))
        )
        draft.append(
            tables.RUN_LINES,
            line_counts.groupBy("run_id").agg(F.sum("lines").alias("lines_appended")),
        )
        dead_letters.hold(draft, queue.failed_requests(requests, unpacked), utc_clock())
    return draft


def summarize_runs(edition: Edition) -> DataFrame:
    """Count the invocations, failures and appended raw rows for each run and stage in the log."""
    by_stage = edition.read(tables.RUN_LOG).groupBy("run_id", "stage")
    counts = by_stage.agg(
        F.expr("count(*) AS invocations"),
        F.expr("count_if(outcome = 'error') AS errors"),
        F.expr("count_if(outcome = 'not_found') AS not_found"),
    )
    line_counts = edition.read(tables.RUN_LINES).withColumn("stage", F.lit("ingest"))
    return counts.join(line_counts, ["run_id", "stage"], "left").fillna(
        {"lines_appended": 0}
    )


def _log_invocations(draft: Draft, stage: str, invocations: DataFrame) -> DataFrame:
    """Log a stage's invocations and return the stored rows. A missing `outcome` is derived from `error_text`."""
    log_rows = invocations.unionByName(
        tables.empty(draft.spark, tables.RUN_LOG), allowMissingColumns=True
    )
    outcome = F.expr("coalesce(outcome, if(error_text IS NULL, 'ok', 'error'))")
    log_rows = log_rows.withColumns(
        {"stage": F.lit(stage), "logged_at": utc_now(), "outcome": outcome}
    )
    appended = draft.append(
        tables.RUN_LOG, _with_generated_ids(draft, log_rows, "log_id")
    )
    _update_last_id(draft, appended, "log_id")
    return appended


def _with_generated_ids(draft: Draft, df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn(
        id_col,
        F.monotonically_increasing_id()
        + draft.marks.get(marks.last_id_key(id_col), 0)
        + 1,
    )


def _update_last_id(draft: Draft, materialized_df: DataFrame, id_col: str) -> None:
    if (max_id := materialized_df.agg(F.max(id_col)).first()[0]) is not None:
        draft.marks[marks.last_id_key(id_col)] = max_id
