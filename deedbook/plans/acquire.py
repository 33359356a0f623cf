"""Acquisition jobs that run before loading: plan downloads, fetch archives and scan them for data files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import extract_period, to_utc_timestamp, utc_now
from deedbook.operators import archives, queue, schedule
from deedbook.plans import dead_letters
from deedbook.plans.load import write_quarantine
from deedbook.plans.steps import upsert
from deedbook.sources import tables
from deedbook.sources.folders import Folder
from deedbook.sources.publisher import Publisher
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Warehouse


def plan_downloads(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Write and return the download tasks for selector runs. Runs with an unknown mode go to `refused_runs`."""
    with warehouse.publishing() as draft:
        draft.replace(tables.DOWNLOAD_TASKS, schedule.download_tasks(runs))
        draft.replace(tables.REFUSED_RUNS, schedule.runs_with_unknown_mode(runs))
    return draft.read(tables.DOWNLOAD_TASKS)


def download(
    warehouse: Warehouse, tasks: DataFrame, publisher: Publisher, bucket_name: str
) -> DataFrame:
    """Download the tasks' archives into `landed_archives`, and return the download log entry for each.

    Previously landed archives are overwritten, since the publisher may have corrected them.
    """
    results = materialize(
        publisher.fetch_all(tasks).withColumn("size_bytes", F.octet_length("zip_bytes"))
    )
    now = utc_now()
    metadata_cols = {
        "bucket_name": F.lit(bucket_name),
        "landed_at": now,
        "period": extract_period("archive_key"),
    }
    downloaded = results.filter("status = 'ok'").withColumns(metadata_cols)
    with warehouse.publishing() as draft:
        if downloaded.join(
            draft.read(tables.STORED_ARCHIVES), "archive_key", "left_semi"
        ).isEmpty():
            draft.append(tables.STORED_ARCHIVES, downloaded)
        else:
            upsert(draft, tables.STORED_ARCHIVES, downloaded, ["archive_key"])
        return draft.append(tables.DOWNLOAD_LOG, results.withColumn("fetched_at", now))


def scan(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Return one load request per data file, and enqueue those not already in the warehouse's queue.

    The queue is the plain directory `queue_messages.parquet`, usable as a streaming source. Rerunning an
    interrupted scan enqueues the remaining requests. Archives and nested ZIPs that fail to open are quarantined.
    """
    spark = warehouse.spark
    table = tables.QUEUE_MESSAGES
    entries = materialize(archives.unpack_archives(landed, read_data=False))
    with warehouse.publishing() as draft:
        write_quarantine(draft, archives.damaged(entries))
    path = tables.input_path(warehouse.location, table)
    sent = (
        spark.read.schema(table.schema).parquet(path)
        if Folder(spark, path).has(".")
        else tables.empty(spark, table)
    )
    last_id = sent.agg(F.max("message_id")).first()[0] or 0
    metadata_cols = {
        "message_id": F.monotonically_increasing_id() + last_id + 1,
        "sent_at": utc_now(),
    }
    unsent = queue.unrequested(entries, queue.read_requests(sent)).withColumns(
        metadata_cols
    )
    unsent.select(*table.column_names).write.mode("append").parquet(path)
    return queue.load_requests(entries)


def check_archives(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Read every archive in full, then quarantine and return the corrupt entries."""
    with warehouse.publishing() as draft:
        return write_quarantine(
            draft, archives.damaged(archives.unpack_archives(landed))
        )


def collect_dead_letters(
    warehouse: Warehouse, messages: DataFrame, landed: DataFrame, now: datetime
) -> DataFrame:
    """Return every message that cannot be processed, and store those not yet `expired` in `dead_letters`."""
    requests = materialize(queue.read_requests(messages))
    entries = queue.unpack_requested(requests, landed, nested_keys=False).withColumn(
        "content", F.expr("binary(NULL)")
    )
    failed = materialize(queue.failed_requests(requests, materialize(entries)))
    with warehouse.publishing() as draft:
        dead_letters.hold(draft, failed, now)
    return failed.withColumn("expired", F.col("expires_at") <= to_utc_timestamp(now))
