"""Tests for reusing a warehouse across runs: lookups, corrections, later run dates and dashboard serving."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from deedbook.plans import refresh, serving
from deedbook.queries import dashboard, snapshot
from deedbook.sources import tables
from deedbook.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    write_input_file,
    make_landed_rows,
    make_line,
    make_raw_rows,
    make_zip,
)

LATER_RUN_DATE = date(2024, 7, 31)
EARLY_AND_LATE_LINES = [
    make_line(price=1, signed="20230110", settled="20230201"),
    make_line(price=2, signed="20240610", settled="20240710"),
    make_line(price=3, signed="20240705", settled="20240720"),
    make_line(price=4, signed="20250101", settled="20250201"),
]


def test_dashboard_reads_stored_rollups_after_drilldown(spark, tmp_path, warehouse):
    write_input_file(tmp_path, tables.RAW_RECORDS, make_raw_rows(EARLY_AND_LATE_LINES))
    with pytest.raises(MissingTableError):
        serving.build_overview_page(warehouse)
    snapshot.rebuild_derived_tables(spark, tmp_path, location=warehouse.location)
    snapshot.postcode_drilldown(spark, tmp_path, location=warehouse.location)
    panels = (dashboard.headline_stats, dashboard.top_suburbs, dashboard.price_trends)
    headline, suburbs, trend = (
        panel(spark, "no raw table here", location=warehouse.location)
        for panel in panels
    )
    assert (
        headline.first().total_sales,
        suburbs.first().sales_count,
        trend.count(),
    ) == (2, 2, 2)
    assert all(
        "/rollup_" in path
        for path in serving.build_overview_page(warehouse).inputFiles()
    )


def test_dashboard_updates_only_after_refresh(spark, tmp_path):
    initial_rows = make_raw_rows(
        [make_line(price=10), make_line(price=40, signed="20240401")],
        loaded_at=datetime(2024, 3, 31, 23, 59),
    )
    write_input_file(
        tmp_path,
        tables.RAW_RECORDS,
        [
            *initial_rows,
            (3, 1, make_line(price=70), "s3://b/late.dat", datetime(2024, 4, 1)),
        ],
    )
    assert_same_rows(
        dashboard.serve_dashboard(spark, tmp_path),
        [
            (1, "headline", None, None, None, 1, 10.0, 10.0),
            (1, "suburbs", "EASTVALE", "House", 1, 1, None, 10.0),
            (1, "trend", "Q1 2024", "House", 1, 1, None, 10.0),
            (2, "headline", None, None, None, 3, 40.0, 40.0),
            (2, "suburbs", "EASTVALE", "House", 1, 3, None, 40.0),
            (2, "trend", "Q1 2024", "House", 1, 2, None, 40.0),
            (2, "trend", "Q2 2024", "House", 2, 1, None, 40.0),
        ],
    )


def test_corrected_file_replaces_its_previous_sales(spark, tmp_path, warehouse):
    archive_key = "f/Download/weekly/20240108.zip"
    unchanged_line = make_line(price=10)
    loaded_files = {
        "corrected.dat": [
            unchanged_line,
            make_line(price=20),
            make_line(price=5, postcode=""),
        ],
        "emptied.dat": [make_line(price=7, postcode="2001")],
        "incomplete.dat": [make_line(price=1, postcode="2002")],
        "gone.dat": [make_line(price=90)],
    }
    landed_files = {
        "corrected.dat": f"{unchanged_line}\n{make_line(price=30)}",
        "emptied.dat": "A;header",
        "incomplete.dat": f"{loaded_files['incomplete.dat'][0]}\n{unchanged_line}",
    }
    for name, lines in loaded_files.items():
        write_input_file(
            tmp_path,
            tables.RAW_RECORDS,
            make_raw_rows(lines, f"s3://b/{archive_key}/{name}") * 2,
        )
    write_input_file(
        tmp_path,
        tables.LANDED_ARCHIVES,
        make_landed_rows({archive_key: make_zip(landed_files)}),
    )
    assert_same_rows(
        snapshot.replace_corrected_files(spark, tmp_path, location=warehouse.location),
        [
            (2024, "2000", "House", 1, 1, 3, 130, 30.0),
            (2024, "2001", "House", 1, 0, 0, None, None),
            (2024, None, "House", 1, 0, 0, None, None),
        ],
    )
    stored_version = warehouse.current()
    assert stored_version.read(tables.RAW_RECORDS).count() == 6
    rebuilt_version = refresh.refresh_warehouse(
        Warehouse(spark, tmp_path / "rebuilt"),
        RUN_DATE,
        stored_version.read(tables.RAW_RECORDS),
    )
    assert_same_rows(
        refresh.compute_control_totals(stored_version),
        refresh.compute_control_totals(rebuilt_version),
    )
    assert snapshot.replace_corrected_files(
        spark, tmp_path, location=warehouse.location
    ).isEmpty()
    assert warehouse.current().folders == stored_version.folders
