"""Tests for exports to external systems. Synthetic edge-case strings exercise quoting and encoding."""

import csv
from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError

from deedbook.operators.records import RECORD_KEY
from deedbook.queries import loading
from deedbook.sources import tables
from deedbook.sources.database import RawDatabaseTable, embedded_database
from tests import brute_force
from tests.support import assert_same_rows, read_input_rows, make_raw_df, collect_rows

EDGE_CASE_STRINGS = [
    '"',
    '""',
    'a "b", c',
    "\\",
    '\\"',
    "ends\\",
    " padded ",
    " ",
    "\t",
    "null",
    "\\N",
    "#x",
    "é😀",
]
EDGE_CASE_STRINGS += [
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\ufeffmark",
    "nul\x00byte",
    "it's",
    "x" * 70_000,
]


def test_database_append_preserves_text_and_duplicates(spark):
    lines = make_raw_df(spark, EDGE_CASE_STRINGS).select(*RECORD_KEY)
    with embedded_database(spark) as url:
        table = RawDatabaseTable(spark, url)
        table.create_if_absent()
        assert collect_rows(table.read()) == []
        table.append(lines)
        table.append(lines)
        stored_rows = collect_rows(table.read(), "id", *RECORD_KEY)
        with pytest.raises(Py4JJavaError, match="NULL"):
            table.append(
                lines.selectExpr(
                    "source_file", "line_number", "string(NULL) AS raw_line"
                )
            )
    assert_same_rows([row[1:] for row in stored_rows], collect_rows(lines) * 2)
    assert len({row[0] for row in stored_rows}) == len(stored_rows)


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        RawDatabaseTable(spark, "jdbc:derby:memory:unused", "raw; DROP TABLE raw")


def test_database_totals_match_brute_force(spark, medium_dir):
    lines_by_file = defaultdict(list)
    for source_file, line_number, text, _ in brute_force.extract_member_lines(
        read_input_rows(medium_dir, tables.MEMBER_FILES)
    ):
        lines_by_file[source_file].append((line_number, text))
    expected = [
        (name, len(rows), len(set(rows)), sum(len(text) for _, text in rows))
        for name, rows in lines_by_file.items()
    ]
    assert_same_rows(loading.database_append(spark, medium_dir), expected)
