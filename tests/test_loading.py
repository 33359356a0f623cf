import re
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from deedbook.operators import archives, quality
from deedbook.operators.records import RECORD_KEY
from deedbook.plans import acquire, load, maintenance
from deedbook.queries import dashboard, loading, snapshot
from deedbook.sources import tables
from deedbook.sources.landing import read_landing_folder
from tests import awkward, brute_force
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    write_input_file,
    make_df,
    read_input_rows,
    make_landed_df,
    collect_rows,
    query_rows,
)

LATEST_WEEKLY_ARCHIVES = ["weekly/20240624"]
ALL_YEARLY_ARCHIVES = [f"yearly/{year}" for year in range(1990, 2024)]
ALL_YEARLY_ARCHIVES += [
    f"weekly/{date(2024, 1, 1) + timedelta(weeks=week):%Y%m%d}" for week in range(26)
]


def get_expected_lines(data_dir, archive_names):
    key_pattern = re.compile(rf"[^/]+/Download/({'|'.join(archive_names)})\.zip")
    landed_rows = read_input_rows(data_dir, tables.LANDED_ARCHIVES)
    return brute_force.extract_archive_lines(
        [row for row in landed_rows if key_pattern.fullmatch(row[0])]
    )


def to_raw_rows(lines):
    return [
        (0, line_number, text, source_file, datetime(2024, 6, 30))
        for source_file, line_number, text in lines
    ]


def test_load_rejects_unknown_mode(spark, warehouse):
    with pytest.raises(ValueError, match="FULL"):
        load.load_archives(warehouse, make_landed_df(spark, {}), RUN_DATE, "FULL")
    assert warehouse.current().number == 0


def test_runs_with_unknown_mode_are_recorded_as_rejected(spark, warehouse):
    acquire.plan_downloads(
        warehouse, make_df(spark, tables.SELECTOR_RUNS, awkward.make_selector_runs())
    )
    expected = {
        run for run in awkward.make_selector_runs() if run[3] in ("FULL", "full ", "")
    }
    assert_same_rows(warehouse.read(tables.REFUSED_RUNS), list(expected))


def test_backfill_loads_lines_from_all_scheduled_archives(spark, medium_dir, warehouse):
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    loaded_df = loading.backfill_load(spark, medium_dir, location=warehouse.location)
    assert_same_rows(loaded_df, get_expected_lines(medium_dir, ALL_YEARLY_ARCHIVES))
    for table, timestamp_col in (
        (tables.RAW_RECORDS, "ingested_at"),
        (tables.QUARANTINE, "failed_at"),
    ):
        [(timestamp,)] = collect_rows(
            warehouse.read(table).select(timestamp_col).distinct()
        )
        assert timedelta(0) <= timestamp - started_at < timedelta(minutes=30)


def test_weekly_load_appends_and_preserves_existing_rows(spark, medium_dir, warehouse):
    existing_rows = read_input_rows(medium_dir, tables.RAW_RECORDS)
    existing_counts = Counter(row[3] for row in existing_rows)
    appended_counts = Counter(
        row[0] for row in get_expected_lines(medium_dir, LATEST_WEEKLY_ARCHIVES)
    )
    expected = [
        (name, existing_counts[name], count, existing_counts[name] + count)
        for name, count in appended_counts.items()
    ]
    assert_same_rows(
        loading.weekly_load(spark, medium_dir, location=warehouse.location), expected
    )
    stored_rows = collect_rows(warehouse.read(tables.RAW_RECORDS))
    assert set(existing_rows) < set(stored_rows)
    assert len({row[0] for row in stored_rows}) == len(stored_rows)


def test_weekly_update_matches_rollup_of_existing_and_new_lines(
    spark, small_dir, tmp_path
):
    write_input_file(
        tmp_path, tables.RAW_RECORDS, read_input_rows(small_dir, tables.RAW_RECORDS)
    )
    write_input_file(
        tmp_path,
        tables.RAW_RECORDS,
        to_raw_rows(get_expected_lines(small_dir, LATEST_WEEKLY_ARCHIVES)),
    )
    assert_same_rows(
        snapshot.monday_update(spark, small_dir),
        query_rows(tmp_path, snapshot.ROLLUP_STATS_SQL),
    )


def test_price_trends_from_archives_match_reference_sql(spark, small_dir, tmp_path):
    write_input_file(
        tmp_path,
        tables.RAW_RECORDS,
        to_raw_rows(get_expected_lines(small_dir, ALL_YEARLY_ARCHIVES)),
    )
    expected = [row[:5] for row in query_rows(tmp_path, dashboard.PRICE_TRENDS_SQL)]
    assert_same_rows(snapshot.archives_to_dashboard(spark, small_dir), expected)


def test_extracted_files_load_once_per_delivery(spark, medium_dir, warehouse):
    members = read_input_rows(medium_dir, tables.MEMBER_FILES)
    expected = brute_force.extract_member_lines(members)
    assert_same_rows(
        loading.member_file_load(spark, medium_dir, warehouse.location), expected
    )
    assert_same_rows(
        collect_rows(warehouse.read(tables.RAW_RECORDS), *RECORD_KEY),
        [row[:3] for row in expected],
    )
    failed_paths = [
        (path,)
        for path, _, _, content in members
        if content is None and path.lower().endswith(".dat")
    ]
    assert_same_rows(
        collect_rows(warehouse.read(tables.QUARANTINE), "damaged_path"), failed_paths
    )


def test_reconciliation_matches_brute_force(spark, medium_dir):
    stored_keys = {
        (row[3], row[1], row[2])
        for row in read_input_rows(medium_dir, tables.RAW_RECORDS)
    }
    stored_counts = Counter(record[0] for record in stored_keys)
    expected = []
    for name, lines in brute_force.extract_lines_by_file(
        read_input_rows(medium_dir, tables.LANDED_ARCHIVES)
    ).items():
        loaded_count = len(stored_keys.intersection(lines))
        status = (
            "complete"
            if loaded_count == len(lines)
            else "incomplete" if loaded_count else "missing"
        )
        expected.append(
            (name, len(lines), loaded_count, stored_counts[name] - loaded_count, status)
        )
    assert {row[4] for row in expected} == {"complete", "incomplete", "missing"}
    assert_same_rows(loading.load_reconciliation(spark, medium_dir), expected)


def test_resume_inserts_only_missing_lines_and_is_idempotent(
    spark, small_dir, warehouse
):
    stored_keys = {
        (row[3], row[1], row[2])
        for row in read_input_rows(small_dir, tables.RAW_RECORDS)
    }
    missing_keys = (
        set(
            brute_force.extract_archive_lines(
                read_input_rows(small_dir, tables.LANDED_ARCHIVES)
            )
        )
        - stored_keys
    )
    assert_same_rows(
        loading.resume_incomplete_loads(spark, small_dir, warehouse.location),
        list(missing_keys),
    )
    assert loading.resume_incomplete_loads(
        spark, small_dir, warehouse.location
    ).isEmpty()
    blocks = archives.select_data_blocks(
        archives.unpack_archives(
            tables.read_input(spark, small_dir, tables.LANDED_ARCHIVES)
        )
    )
    assert (
        quality.reconcile_files(blocks, warehouse.read(tables.RAW_RECORDS))
        .filter("status != 'complete'")
        .isEmpty()
    )


def test_deleting_superseded_weekly_rows_rewrites_only_affected_paths_and_is_idempotent(
    spark, warehouse
):
    rows = awkward.make_raw_records(200)
    load.import_raw(warehouse, make_df(spark, tables.RAW_RECORDS, rows))
    path_history = [set(warehouse.current().paths(tables.RAW_RECORDS.name))]
    for _ in range(2):
        maintenance.delete_superseded_weekly_rows(warehouse)
        path_history.append(set(warehouse.current().paths(tables.RAW_RECORDS.name)))
    expected = [
        row for row in rows if row[3] != "s3://b/f1/Download/weekly/20230102.zip/a.dat"
    ]
    assert_same_rows(warehouse.read(tables.RAW_RECORDS), expected)
    assert len(path_history[0] & path_history[1]) == 1
    assert path_history[1] == path_history[2]
