"""Integration tests for the load stages, from triggers and scans through the queue to the raw and dead-letter tables."""

import json
from datetime import datetime

import pytest

from deedbook.operators import archives, monitoring
from deedbook.queries import loading
from deedbook.sources import tables
from tests.support import (
    assert_same_rows,
    write_input_file,
    make_landed_rows,
    collect_rows,
    make_zip,
)

NOW = datetime(2024, 7, 1)

# Synthetic archive: `bad.dat` fails its checksum and `bad.zip` is not a valid ZIP file.
PARTIALLY_CORRUPT_ZIP = make_zip(
    {"a.dat": "A\nB;é\nB;é", "none.dat": "A", "bad.dat": "B;spoil", "bad.zip": "x"}
).replace(b"spoil", b"SPOIL")


def build_request(key):
    return json.dumps({"bucket": "b", "key": key})


def test_triggered_load_logs_metrics_per_stage(spark, tmp_path, warehouse):
    monday = datetime(2024, 6, 24)
    runs = [
        (1, "f", monday, None),
        (2, "f", monday, "last_week"),
        (3, "g", monday, None),
        (4, "f", monday, ""),
    ]
    write_input_file(tmp_path, tables.SELECTOR_RUNS, [*runs, runs[0]])
    write_input_file(
        tmp_path,
        tables.LANDED_ARCHIVES,
        make_landed_rows({"f/Download/weekly/20240624.zip": PARTIALLY_CORRUPT_ZIP}),
    )
    stage_metrics = [
        ("select", 1, 0, 0, 0),
        ("download", 1, 0, 0, 0),
        ("scan", 1, 1, 0, 0),
        ("ingest", 3, 1, 0, 2),
    ]
    expected = [(run_id, *stage) for run_id in (1, 2) for stage in stage_metrics]
    expected += [
        (3, "select", 1, 0, 0, 0),
        (3, "download", 1, 0, 1, 0),
        (4, "select", 1, 1, 0, 0),
    ]
    for _ in range(2):
        assert_same_rows(
            loading.logged_trigger_load(spark, tmp_path, warehouse.location), expected
        )
    log = warehouse.read(tables.RUN_LOG)
    assert len(set(collect_rows(log, "log_id"))) == 15
    assert (
        warehouse.read(tables.RAW_RECORDS).count(),
        warehouse.read(tables.DEAD_LETTERS).count(),
    ) == (4, 2)
    assert ("ingest", 6, 2, 0, 0) in collect_rows(
        monitoring.load_health(log, NOW, datetime.max)
    )


@pytest.mark.parametrize("twin", ["a.zip/x.dat", "a.zip/deeper.zip"])
def test_name_collision_flags_only_conflicting_entries(twin):
    assert archives._find_colliding_names(["a.zip", twin, "b.zip", "c.zip/x.dat"]) == {
        "a.zip",
        twin,
    }
