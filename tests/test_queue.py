"""Tests for load requests. The message bodies are synthetic, and many are intentionally invalid."""

import json
from datetime import datetime, timedelta

import pytest
from deedbook.plans import acquire
from deedbook.queries import loading
from deedbook.sources import tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    make_landed_df,
    collect_rows,
    make_zip,
)

VALID_MESSAGE = '{"bucket": "b", "key": "y.zip/W.ZIP/é.dat"}'
EXPECTED_REJECT_REASONS = {
    VALID_MESSAGE: None,
    f" \n{VALID_MESSAGE} ": None,
    '{"key": "y.zip/W.ZIP/\\u00e9.dat", "bucket": "b", "marker": {"more": [1]}}': None,
    '{"bucket": "b", "key": "first", "key": "y.zip/headers.dat"}': None,
    "": "bad_message",
    "null": "bad_message",
    VALID_MESSAGE[:-1]: "bad_message",
    f"[{VALID_MESSAGE}]": "bad_message",
    f"{VALID_MESSAGE} x": "bad_message",
    f"{VALID_MESSAGE},{VALID_MESSAGE}": "bad_message",
    f"{VALID_MESSAGE}]": "bad_message",
    VALID_MESSAGE.replace('"', "'"): "bad_message",
    VALID_MESSAGE.replace("bucket", "Bucket"): "bad_message",
    '{"bucket": "b", "key": null}': "bad_message",
    '{"bucket": 7, "key": "y.zip/headers.dat"}': "bad_message",
    '{"bucket": "b", "key": ["y.zip/headers.dat"]}': "bad_message",
    '{"bucket": "B", "key": "y.zip/headers.dat"}': "no_archive",
    '{"bucket": "b", "key": "y.ZIP/headers.dat"}': "no_archive",
    '{"bucket": "b", "key": "y.zip"}': "no_archive",
    '{"bucket": "b", "key": "y.zip/HEADERS.dat"}': "no_data_file",
    '{"bucket": "b", "key": "y.zip/notes.txt"}': "no_data_file",
    '{"bucket": "b", "key": "y.zip/W.ZIP"}': "no_data_file",
    '{"bucket": "b", "key": "broken.zip/a.dat"}': "no_data_file",
}


def test_dead_letters_have_reason_and_expiry(spark, warehouse):
    yearly_zip = make_zip(
        {"W.ZIP": make_zip({"é.dat": "B;1"}), "headers.dat": "A;only", "notes.txt": "B"}
    )
    now = datetime(2024, 7, 1)
    sent_times = [
        now - timedelta(days=14, microseconds=-(i % 2))
        for i in range(len(EXPECTED_REJECT_REASONS))
    ]
    messages = make_df(
        spark,
        tables.QUEUE_MESSAGES,
        [(i, sent_times[i], body) for i, body in enumerate(EXPECTED_REJECT_REASONS)]
        * 2,
    )
    landed_df = make_landed_df(spark, {"y.zip": yearly_zip, "broken.zip": b""})
    failed_df = acquire.collect_dead_letters(warehouse, messages, landed_df, now)

    expected = [
        (body, reason, i % 2 == 0)
        for i, (body, reason) in enumerate(EXPECTED_REJECT_REASONS.items())
        if reason
    ]
    assert_same_rows(
        collect_rows(failed_df, "message_body", "reason", "expired"), expected
    )
    unexpired = [(body,) for body, _, expired in expected if not expired]
    assert_same_rows(
        collect_rows(warehouse.read(tables.DEAD_LETTERS), "message_body"), unexpired
    )


def test_scan_requests_every_data_file(spark, medium_dir, warehouse):
    entries = brute_force.entries(read_input_rows(medium_dir, tables.LANDED_ARCHIVES))
    requests = collect_rows(
        loading.scan_archives(spark, medium_dir, warehouse.location)
    )
    expected = [
        (entry.path, entry.archive_key, entry.bucket)
        for entry in entries
        if entry.is_data
    ]
    assert_same_rows([request[:3] for request in requests], expected)
    assert all(
        json.loads(body) == {"bucket": bucket, "key": path}
        for path, _, bucket, body in requests
    )
    corrupt_archives = [
        (entry.path,) for entry in entries if entry.damaged and not entry.is_data
    ]
    assert_same_rows(
        collect_rows(warehouse.read(tables.QUARANTINE), "damaged_path"),
        corrupt_archives,
    )


def test_unrequested_files_returns_files_without_queue_message(spark, medium_dir):
    requested_files = {
        brute_force.parse_requested_file(body)
        for *_, body in read_input_rows(medium_dir, tables.QUEUE_MESSAGES)
    }
    entries = brute_force.entries(read_input_rows(medium_dir, tables.LANDED_ARCHIVES))
    expected = [
        (entry.path,)
        for entry in entries
        if entry.is_data and entry.source_file not in requested_files
    ]
    assert expected
    assert_same_rows(
        collect_rows(loading.unrequested_files(spark, medium_dir), "member_path"),
        expected,
    )
