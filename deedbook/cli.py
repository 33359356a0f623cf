"""Load published property sales into a warehouse, refresh its tables and ask it questions."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.calendar import LAST_WEEK, MODES
from deedbook.functions.filters import Filters
from deedbook.operators import dashboard, schedule
from deedbook.plans import acquire, export, load, refresh, weekly
from deedbook.queries.catalogue import get_all_queries
from deedbook.session import build_session
from deedbook.sources import landing, tables
from deedbook.sources.publisher import Publisher
from deedbook.sources.warehouse import MissingTableError, Warehouse
from deedbook.streaming import ingest

_MAX_DISPLAY_ROWS = 300


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    try:
        return options.run(build_session(), options) or 0
    except refresh.MalformedRecordsError as exc:
        print(f"Refresh refused: {exc}", file=sys.stderr)
        return 1
    except MissingTableError as exc:
        print(exc, file=sys.stderr)
        return 1


def _download(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch the archives that are due from the publisher into the warehouse."""
    feeds_df = spark.createDataFrame([(feed,) for feed in options.feeds], "feed string")
    tasks_df = schedule.expected_archives(feeds_df, options.run_date, options.mode)
    publisher = Publisher(options.url, options.connections)
    results_df = acquire.download(
        Warehouse(spark, options.warehouse), tasks_df, publisher, options.bucket
    )
    _write_or_show(results_df.groupBy("status").count())
    return 0 if results_df.filter("status = 'error'").isEmpty() else 1


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the archives that are due to the raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    appended_df = load.load_archives(
        warehouse,
        _read_stored_archives(warehouse, options),
        options.run_date,
        options.mode,
    )
    print(f"Appended {appended_df.count()} lines")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the snapshot and the dashboard's tables from the raw table."""
    edition = refresh.refresh_warehouse(
        Warehouse(spark, options.warehouse), options.run_date, strict=options.strict
    )
    _write_or_show(refresh.compute_control_totals(edition))


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load and then refresh: the job to schedule every Monday."""
    warehouse = Warehouse(spark, options.warehouse)
    archives_df = _read_stored_archives(warehouse, options)
    edition = weekly.load_and_refresh(
        warehouse, archives_df, options.run_date, options.mode, options.incremental
    )
    _write_or_show(refresh.compute_control_totals(edition))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every archive of a landing folder exactly once, as it arrives."""
    archive_stream = landing.stream_landing_folder(
        spark, options.landing, options.bucket, options.files_per_batch
    )
    ingest.ingest_archives(
        Warehouse(spark, options.warehouse), archive_stream, options.every
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the headline, the busiest suburbs, the quarterly trend and the recent sales."""
    edition = Warehouse(spark, options.warehouse).current()
    filters = _build_filters(options)
    recent_df = dashboard.format_recent_sales_report(
        edition.require(tables.RECENT_SALES)
    )
    panels = {
        "headline": dashboard.get_headline_stats(
            edition.require(tables.ROLLUP_STATS), filters
        ),
        "suburbs": dashboard.get_top_suburbs(
            edition.require(tables.ROLLUP_SUBURB), filters
        ),
        "trend": dashboard.price_trends(
            edition.require(tables.ROLLUP_QUARTERLY), filters
        ),
        "recent_sales": (
            recent_df if options.output else dashboard.with_display_headings(recent_df)
        ),
    }
    for name, df in panels.items():
        _write_or_show(df, options.output and f"{options.output}/{name}")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the stored sales as yearly CSV reports and print their folder."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        export.export_reports(
            warehouse,
            warehouse.current().require(tables.SALES),
            _build_filters(options),
        )
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    ingest_tables = (
        tables.RAW_RECORDS,
        tables.QUARANTINE,
        tables.DOWNLOAD_LOG,
        tables.DEAD_LETTERS,
        tables.RUN_LOG,
    )
    refresh_tables = (
        tables.SALES,
        tables.REJECTS,
        tables.WITHHELD,
        *refresh.DERIVED_TABLES,
    )
    Warehouse(spark, options.warehouse).current().register(
        *ingest_tables, *refresh_tables
    )
    _write_or_show(spark.sql(options.statement), options.output)


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of replaced tables that earlier runs wrote. Nothing is deleted."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(
        options.editions_kept
    ):
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(
        get_all_queries()[options.name](spark, options.data_dir), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    (
        warehouse_args,
        date_args,
        mode_args,
        bucket_args,
        landing_args,
        filter_args,
        output_args,
    ) = (make_parent_parser() for _ in range(7))
    warehouse_args.add_argument("warehouse", help="folder that holds the stored tables")
    today = datetime.now(timezone.utc).date()
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today, in UTC",
    )
    mode_args.add_argument("--mode", choices=MODES, default=LAST_WEEK)
    bucket_args.add_argument(
        "--bucket",
        default="landing",
        help="name recorded in each line's origin; keep it stable",
    )
    landing_args.add_argument(
        "--landing",
        help="folder of ZIP files; default: the archives fetched by `download`",
    )
    output_args.add_argument(
        "--output",
        help="new folder to write the result to, as Parquet, instead of printing it",
    )
    filter_args.add_argument("--years", type=int, nargs="+")
    filter_args.add_argument("--postcodes", nargs="+")
    filter_args.add_argument("--types", nargs="+")

    parser = argparse.ArgumentParser(prog="deedbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    download_parser = add_command(
        "download", _download, warehouse_args, date_args, mode_args, bucket_args
    )
    download_parser.add_argument(
        "--url", required=True, help="for example https://example.org/{feed}/{name}"
    )
    download_parser.add_argument("--feeds", nargs="+", required=True)
    download_parser.add_argument(
        "--connections", type=int, help="most requests in flight; default: one per core"
    )
    add_command(
        "load", _load, warehouse_args, date_args, mode_args, bucket_args, landing_args
    )
    add_command("refresh", _refresh, warehouse_args, date_args).add_argument(
        "--strict", action="store_true", help="publish nothing if a record is malformed"
    )
    add_command(
        "update",
        _update,
        warehouse_args,
        date_args,
        mode_args,
        bucket_args,
        landing_args,
    ).add_argument(
        "--incremental",
        action="store_true",
        help="merge the new rows instead of rebuilding everything",
    )
    watch_parser = add_command("watch", _watch, warehouse_args, bucket_args)
    watch_parser.add_argument("--landing", required=True, help="folder of ZIP files")
    watch_parser.add_argument(
        "--every",
        help="keep running, for example every '5 minutes'; default: stop when caught up",
    )
    watch_parser.add_argument("--files-per-batch", type=int, default=1000)
    add_command("dashboard", _dashboard, warehouse_args, filter_args, output_args)
    add_command("export", _export, warehouse_args, filter_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("unused", _list_unused_folders, warehouse_args).add_argument(
        "--editions-kept", type=int, default=2
    )
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="folder with raw_records.parquet and the other input tables"
    )
    return parser


def _read_stored_archives(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    if options.landing:
        return landing.read_landing_folder(
            warehouse.spark, options.landing, options.bucket
        )
    return warehouse.read(tables.STORED_ARCHIVES)


def _build_filters(options: argparse.Namespace) -> Filters:
    return Filters(options.years, options.postcodes, options.types)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write `df` to `output` as Parquet if given, otherwise show the first rows. Spark reports any truncation."""
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
