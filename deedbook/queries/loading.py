"""Queries for planning, scanning and loading archives, and for monitoring those loads."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.calendar import FULL, LAST_WEEK
from deedbook.operators import archives, lines, monitoring, quality, queue, schedule
from deedbook.operators.records import RECORD_KEY
from deedbook.plans import acquire, export, load, maintenance, triggers
from deedbook.queries.inputs import (
    RUN_DATE,
    end_of_day,
    open_warehouse,
    read_landed,
    read_raw,
)
from deedbook.sources import database, tables
from deedbook.sources.landing import read_landing_folder
from deedbook.sources.publisher import Publisher
from deedbook.sources.scratch import materialize
from deedbook.sources.tables import read_input


def plan_downloads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the yearly and weekly archives to download for each selector run."""
    return acquire.plan_downloads(
        open_warehouse(spark, location),
        read_input(spark, data_dir, tables.SELECTOR_RUNS),
    )


PLAN_DOWNLOADS_SQL = """
WITH runs AS (
    SELECT DISTINCT run_id, feed, fired_at::DATE AS today, coalesce(run_mode, 'last_week') AS run_mode
    FROM selector_runs
), days AS (
    SELECT *, today - unnest(range(366))::INTEGER AS day FROM runs
), tasks AS (
    SELECT run_id, feed, 'weekly' AS kind, day AS period_start FROM days
    WHERE isodow(day) = 1
      AND (run_mode = 'last_week' AND today - day < 7 OR run_mode = 'full' AND year(day) = year(today))
    UNION ALL
    SELECT run_id, feed, 'yearly', make_date(unnest(range(1990, year(today))), 1, 1) FROM runs WHERE run_mode = 'full'
)
SELECT run_id,
       feed || '/Download/' || kind || '/'
            || if(kind = 'yearly', strftime(period_start, '%Y'), strftime(period_start, '%Y%m%d')) || '.zip'
           AS archive_key,
       kind, period_start, (count(*) OVER (PARTITION BY run_id))::INTEGER AS dispatched
FROM tasks
"""


def download_archives(
    spark: SparkSession,
    data_dir: str,
    publisher: Publisher,
    bucket_name: str,
    location: str | None = None,
) -> DataFrame:
    """Download every planned archive from the publisher and report whether each was found."""
    warehouse = open_warehouse(spark, location)
    tasks = schedule.download_tasks(read_input(spark, data_dir, tables.SELECTOR_RUNS))
    return acquire.download(warehouse, tasks, publisher, bucket_name).drop("fetched_at")


def archive_availability(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every archive expected by a full load, marked as landed or not found."""
    feeds_df = read_input(spark, data_dir, tables.SELECTOR_RUNS)
    return schedule.availability(feeds_df, read_landed(spark, data_dir), run_date)


ARCHIVE_AVAILABILITY_SQL = """
WITH expected AS (
    SELECT feed, unnest(
        list_transform(range(1990, 2024), lambda y: 'yearly/' || y)
        || list_transform(range(26), lambda w: strftime(DATE '2024-01-01' + 7 * w::INTEGER, 'weekly/%Y%m%d'))) AS name
    FROM (SELECT DISTINCT feed FROM selector_runs)
), keyed AS (
    SELECT feed || '/Download/' || name || '.zip' AS archive_key, feed, split_part(name, '/', 1) AS kind FROM expected
)
SELECT archive_key, feed, kind, if(size_bytes IS NULL, 'not_found', 'ok') AS status, size_bytes
FROM keyed LEFT JOIN landed_archives USING (archive_key)
"""


def weekly_load_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each feed's weeks in the run year with no loaded lines, and the last stage each archive reached."""
    runs = read_input(spark, data_dir, tables.SELECTOR_RUNS)
    return schedule.weekly_gaps(
        runs, read_landed(spark, data_dir), read_raw(spark, data_dir), run_date
    )


WEEKLY_LOAD_GAPS_SQL = f"""
SELECT archive_key, feed,
       CASE WHEN status = 'ok' THEN 'landed'
            WHEN archive_key IN (SELECT archive_key FROM ({PLAN_DOWNLOADS_SQL})) THEN 'planned'
            ELSE 'nothing' END AS reached
FROM ({ARCHIVE_AVAILABILITY_SQL})
WHERE kind = 'weekly'
  AND archive_key NOT IN (SELECT array_to_string(string_split(source_file, '/')[4:7], '/') FROM raw_records)
"""


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of every archive, including nested archives at any depth."""
    return archives.list_entries(
        archives.unpack_archives(read_landed(spark, data_dir), read_data=False)
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, data files, skipped entries and sale lines per archive."""
    return archives.audit_archives(
        archives.unpack_archives(read_landed(spark, data_dir))
    )


def archive_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine corrupt archives, nested ZIPs and data files, and return the stored rows."""
    return acquire.check_archives(
        open_warehouse(spark, location), read_landed(spark, data_dir)
    ).drop("failed_at")


def scan_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create one load request for each data file in the archives."""
    return acquire.scan(open_warehouse(spark, location), read_landed(spark, data_dir))


def unrequested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a load request for each landed data file that has no matching queue message."""
    requests = queue.read_requests(read_input(spark, data_dir, tables.QUEUE_MESSAGES))
    return queue.unrequested(
        archives.unpack_archives(read_landed(spark, data_dir), read_data=False),
        requests,
    )


def queue_dead_letters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Return unprocessable load requests, with the reason and whether their retention expired by `run_date`."""
    warehouse = open_warehouse(spark, location)
    messages = read_input(spark, data_dir, tables.QUEUE_MESSAGES)
    return acquire.collect_dead_letters(
        warehouse, messages, read_landed(spark, data_dir), end_of_day(run_date)
    )


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = FULL,
    location: str | None = None,
    bucket_name: str | None = None,
) -> DataFrame:
    """Backfill the full history of every feed and return the stored lines.

    If `bucket_name` is set, `data_dir` is that bucket's landing folder of ZIP files instead of a folder of tables.
    """
    landed = (
        read_landing_folder(spark, data_dir, bucket_name)
        if bucket_name
        else read_landed(spark, data_dir)
    )
    return load.load_archives(
        open_warehouse(spark, location), landed, run_date, mode
    ).select(*RECORD_KEY)


def weekly_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = LAST_WEEK,
    location: str | None = None,
) -> DataFrame:
    """Append the latest Monday's archives to a stored copy of the raw table and return row counts per file."""
    warehouse = open_warehouse(spark, location)
    load.import_raw(warehouse, read_raw(spark, data_dir))
    existing_df = warehouse.read(tables.RAW_RECORDS)
    appended_df = load.load_archives(
        warehouse, read_landed(spark, data_dir), run_date, mode
    )
    return load.compute_file_growth(
        existing_df, appended_df, warehouse.read(tables.RAW_RECORDS)
    )


def logged_trigger_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run all four load stages for every selector run and count the log entries and appended rows per stage."""
    warehouse = open_warehouse(spark, location)
    runs = read_input(spark, data_dir, tables.SELECTOR_RUNS)
    return triggers.summarize_runs(
        triggers.run_triggers(warehouse, runs, read_landed(spark, data_dir))
    )


def member_file_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the sale lines from every delivery of each extracted data file."""
    return load.load_members(
        open_warehouse(spark, location),
        read_input(spark, data_dir, tables.MEMBER_FILES),
    )


def member_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, versions, and lines read, kept and garbled per extracted file."""
    return lines.audit_members(read_input(spark, data_dir, tables.MEMBER_FILES))


def database_append(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append the extracted files' sale lines to a database and return the target table's control totals.

    Connects to the JDBC `url` if given, otherwise to the session's `spark.deedbook.jdbc.url`.
    If neither is set, a local session falls back to an embedded database that exists only for this call.
    """
    url = url or spark.conf.get(database.URL_SETTING, None)
    sale_lines = lines.extract_member_lines(
        read_input(spark, data_dir, tables.MEMBER_FILES)
    )
    with nullcontext(url) if url else database.embedded_database(spark) as jdbc_url:
        return export.append_to_database(
            database.RawDatabaseTable(spark, jdbc_url), sale_lines
        )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed data file against the raw table, marking it complete, incomplete or missing."""
    blocks = materialize(
        archives.select_data_blocks(
            archives.unpack_archives(read_landed(spark, data_dir))
        )
    )
    return quality.reconcile_files(blocks, read_raw(spark, data_dir))


def resume_incomplete_loads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert missing landed lines into a stored copy of the raw table and return the inserted lines."""
    warehouse = open_warehouse(spark, location)
    load.import_raw(warehouse, read_raw(spark, data_dir))
    return load.resume_loads(warehouse, read_landed(spark, data_dir)).select(
        *RECORD_KEY
    )


def compact_raw_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the raw table with replayed deliveries deduplicated, and return it."""
    return maintenance.compact_raw_table(
        open_warehouse(spark, location), read_raw(spark, data_dir)
    )


COMPACT_RAW_RECORDS_SQL = """
SELECT source_file, line_number, raw_line, min(r.raw_id) AS raw_id, min(r.ingested_at) AS ingested_at,
       max(r.ingested_at) AS last_ingested_at, count(*) AS deliveries
FROM raw_records r GROUP BY ALL
"""


def yearly_replaces_weekly(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Delete weekly rows superseded by a yearly archive from a stored copy of the raw table."""
    warehouse = open_warehouse(spark, location)
    load.import_raw(warehouse, read_raw(spark, data_dir))
    return maintenance.delete_superseded_weekly_rows(warehouse)


YEARLY_REPLACES_WEEKLY_SQL = r"""
WITH origins AS (
    SELECT raw_line, split_part(source_file, '/', 4) AS feed, split_part(source_file, '/', 6) AS kind,
           try_cast(left(split_part(source_file, '/', 7), 4) AS INTEGER) AS archive_year
    FROM raw_records WHERE regexp_matches(source_file, '^s3://[^/]+/[^/]+/Download/(weekly/\d{8}|yearly/\d{4})\.zip/')
), compared AS (
    SELECT *, bool_or(kind = 'yearly') OVER (PARTITION BY feed, archive_year, raw_line) AS kept FROM origins
)
SELECT feed, archive_year, count(*) FILTER (kind = 'weekly') AS weekly_rows,
       count(*) FILTER (kind = 'yearly') AS yearly_rows, if(yearly_rows > 0, 0, weekly_rows) AS weekly_rows_left,
       if(yearly_rows > 0, count(DISTINCT raw_line) FILTER (NOT kept), 0) AS lost_lines
FROM compared GROUP BY feed, archive_year HAVING weekly_rows > 0
"""


def load_health(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Count invocations and errors per load stage from `start` (inclusive) to `end` (exclusive)."""
    return monitoring.load_health(
        read_input(spark, data_dir, tables.LOAD_LOG), start, end
    )


LOAD_HEALTH_SQL = """
SELECT stage, count(*) AS invocations, count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome = 'not_found') AS not_found, count(*) FILTER (outcome IS NULL) AS unreported
FROM (SELECT DISTINCT * FROM load_log)
WHERE logged_at >= TIMESTAMP '2023-01-01' AND logged_at < TIMESTAMP '2024-07-01' GROUP BY stage
"""


def unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives and files that need a retry because they failed and have not succeeded since."""
    return monitoring.unresolved_failures(read_input(spark, data_dir, tables.LOAD_LOG))


UNRESOLVED_FAILURES_SQL = """
WITH events AS (
    SELECT *, outcome = 'error' AND count(*) FILTER (outcome = 'ok')
              OVER (PARTITION BY stage, item_key ORDER BY logged_at DESC, log_id DESC) = 0 AS is_open
    FROM (SELECT DISTINCT * FROM load_log WHERE item_key IS NOT NULL)
)
SELECT stage, item_key, count(*) AS attempts, count(*) FILTER (is_open) AS open_failures,
       min(logged_at) FILTER (is_open) AS failing_since,
       (list(error_text ORDER BY logged_at, log_id) FILTER (is_open))[-1] AS last_error
FROM events GROUP BY stage, item_key HAVING open_failures > 0
"""
