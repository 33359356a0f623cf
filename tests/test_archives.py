"""Tests for archive extraction and line splitting. The archives are synthetic and some are deliberately corrupt."""

import zipfile
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.operators import archives, lines
from deedbook.queries import loading
from deedbook.sources import tables
from tests import brute_force
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_df,
    read_input_rows,
    make_landed_df,
    collect_rows,
    make_zip,
)

LINE_SEPARATORS = [
    "\r\n",
    "\n",
    "\r",
    "\v",
    "\f",
    "\x1c",
    "\x1d",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
]
BYTE_FRAGMENTS = [
    text.encode()
    for text in (*LINE_SEPARATORS, "B", "B;1", "b", " ", "é", "\x1f", "\x00", "\ufeff")
]
BYTE_FRAGMENTS += [b"\xff", b"\x85", b"\xe2\x80", b"\xed\xa0\x80", b"\xf0\x9f"]


def unpack_objects(spark, objects, **options):
    return archives.unpack_archives(make_landed_df(spark, objects), **options)


def collect_sale_lines(entries):
    return sorted(collect_rows(lines.sale_lines(archives.select_data_blocks(entries))))


def test_lists_nested_entries_with_case_insensitive_extensions(spark):
    weekly_zip = make_zip(
        {"a.DAT": "B;a", "notes.pdf": "", "deep.zip": make_zip({"é.dat": "B;é"})}
    )
    yearly_zip = make_zip(
        {
            "docs/": "",
            "docs/top.dat": "",
            "w1.zip": weekly_zip,
            "W2.ZIP": make_zip({}),
            "x.dat.bak": "B",
        }
    )
    entries = unpack_objects(
        spark,
        {"y.ZIP": yearly_zip, "y.zip.tmp": yearly_zip, "folder/": b""},
        read_data=False,
    )
    assert sorted(
        collect_rows(
            archives.list_entries(entries), "entry_path", "nesting_depth", "kind"
        )
    ) == [
        ("y.ZIP/W2.ZIP", 1, "zip"),
        ("y.ZIP/docs/", 1, "folder"),
        ("y.ZIP/docs/top.dat", 1, "data"),
        ("y.ZIP/w1.zip", 1, "zip"),
        ("y.ZIP/w1.zip/a.DAT", 2, "data"),
        ("y.ZIP/w1.zip/deep.zip", 2, "zip"),
        ("y.ZIP/w1.zip/deep.zip/é.dat", 3, "data"),
        ("y.ZIP/w1.zip/notes.pdf", 2, "other"),
        ("y.ZIP/x.dat.bak", 1, "other"),
    ]


def test_corrupt_entries_do_not_block_valid_entries(spark):
    inner_zip = make_zip({"inside.dat": "B;spoil me"})
    members = {
        "good.dat": "B;good",
        "bad.dat": "B;spoil me",
        "bad.txt": "spoil me",
        "text.zip": "no",
        "crc.zip": inner_zip,
    }
    objects = {
        "mixed.zip": make_zip(members).replace(b"spoil me", b"spoiled!"),
        "empty.zip": b"",
        "entryless.zip": make_zip({}),
        "cut.zip": make_zip({"week.zip": inner_zip, "last.dat": "B;lost"})[:-40],
    }
    entries = unpack_objects(spark, objects)
    assert sorted(
        collect_rows(
            archives.damaged(entries).filter("error_text != ''"), "damaged_path", "kind"
        )
    ) == [
        ("cut.zip", "archive"),
        ("empty.zip", "archive"),
        ("mixed.zip/bad.dat", "data_file"),
        ("mixed.zip/crc.zip", "inner_zip"),
        ("mixed.zip/text.zip", "inner_zip"),
    ]
    assert collect_sale_lines(entries) == [("s3://b/mixed.zip/good.dat", 1, "B;good")]
    assert sorted(collect_rows(archives.audit_archives(entries))) == [
        ("cut.zip", False, 0, 0, 0, 0),
        ("empty.zip", False, 0, 0, 0, 0),
        ("entryless.zip", True, 0, 0, 0, 0),
        ("mixed.zip", True, 5, 2, 3, 1),
    ]


def test_large_file_with_corrupt_tail_loads_no_lines(spark):
    content = make_zip({"big.dat": "B;fine\n" * 5000 + "B;spoil me"}).replace(
        b"spoil me", b"spoiled!"
    )
    entries = unpack_objects(spark, {"a.zip": content}, block_bytes=64)
    assert collect_sale_lines(entries) == []
    assert archives.damaged(entries).count() == 1


@pytest.mark.parametrize("line_break", ["\r\n", "\r", "\u2028"])
def test_large_file_is_split_into_small_blocks_across_partitions(
    spark, tiny_tasks, line_break
):
    entries = unpack_objects(
        spark,
        {"a.zip": make_zip({"big.dat": f"B;line{line_break}" * 2000})},
        block_bytes=100,
    )
    blocks = archives.select_data_blocks(entries).selectExpr(
        "spark_partition_id() AS task", "length(content) AS size"
    )
    num_partitions, max_block_size = blocks.selectExpr(
        "count(DISTINCT task)", "max(size)"
    ).first()
    assert num_partitions == 4
    assert max_block_size < 200
    assert collect_rows(archives.audit_archives(entries)) == [
        ("a.zip", True, 1, 1, 0, 2000)
    ]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_duplicate_paths_keep_last_entry(spark):
    weekly_zip = make_zip({"a.dat": "B;nested", "b.dat": "B;nested"})
    members = [("x.dat", "B;old"), ("w.zip/a.dat", "B;flat"), ("w.zip", weekly_zip)]
    members += [("w.zip/b.dat", "B;flat"), ("x.dat", "B;new")]
    assert collect_sale_lines(unpack_objects(spark, {"y.zip": make_zip(members)})) == [
        ("s3://b/y.zip/w.zip/a.dat", 1, "B;nested"),
        ("s3://b/y.zip/w.zip/b.dat", 1, "B;flat"),
        ("s3://b/y.zip/x.dat", 1, "B;new"),
    ]


def test_lines_are_numbered_before_filtering(spark):
    content = "\ufeffB;hidden\nB;1\n\nC;x\n B;2\nb;3\nBAD\n".encode() + b"B\xffC"
    numbered_lines = [
        row[1:]
        for row in collect_sale_lines(
            unpack_objects(spark, {"a.zip": make_zip({"a.dat": content})})
        )
    ]
    assert numbered_lines == [(2, "B;1"), (7, "BAD"), (8, "B\ufffdC")]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    files=st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=20).map(b"".join),
        min_size=15,
    ),
    block_bytes=st.integers(1, 24),
)
def test_blockwise_line_splitting_matches_whole_file_splitting(
    spark, files, block_bytes
):
    contents = {f"{i}.dat": content for i, content in enumerate(files)}
    expected = [
        row
        for name in contents
        for row in brute_force.sale_lines(f"s3://b/a.zip/{name}", contents[name])
    ]
    entries = unpack_objects(
        spark,
        {"a.zip": make_zip(contents, zipfile.ZIP_DEFLATED)},
        block_bytes=block_bytes,
    )
    assert collect_sale_lines(entries) == sorted(expected)
    members = make_df(
        spark,
        tables.MEMBER_FILES,
        [(f"a.zip/{name}", "b", LOADED_AT, contents[name]) for name in contents],
    )
    assert_same_rows(
        lines.extract_member_lines(members, block_bytes),
        [(*row, LOADED_AT) for row in expected],
    )


def test_archive_queries_match_brute_force(spark, medium_dir):
    entries = brute_force.entries(read_input_rows(medium_dir, tables.LANDED_ARCHIVES))
    expected_entries = [
        (entry.path, entry.archive_key, entry.depth, entry.size)
        for entry in entries
        if entry.depth
    ]
    assert_same_rows(
        loading.archive_entries(spark, medium_dir).drop("kind"), expected_entries
    )

    expected_corrupt = [
        (entry.path, entry.archive_key) for entry in entries if entry.damaged
    ]
    assert_same_rows(
        collect_rows(
            loading.archive_quarantine(spark, medium_dir), "damaged_path", "archive_key"
        ),
        expected_corrupt,
    )

    expected_audits = []
    for archive in (entry for entry in entries if not entry.depth):
        members = [
            entry
            for entry in entries
            if entry.depth and entry.archive_key == archive.path
        ]
        data_files = [entry for entry in members if entry.is_data]
        line_count = sum(
            len(brute_force.sale_lines("", entry.content or b""))
            for entry in data_files
        )
        expected_audits.append(
            (
                archive.path,
                not archive.damaged,
                len(members),
                len(data_files),
                len(members) - len(data_files),
                line_count,
            )
        )
    assert_same_rows(loading.archive_audit(spark, medium_dir), expected_audits)


def test_member_audit_matches_brute_force(spark, medium_dir):
    edge_cases = [b"", b"\n", b"B\n\n", b"B\xff\r\nB", None, b"B\xfe\r\nB"]
    members = read_input_rows(medium_dir, tables.MEMBER_FILES)
    members += [
        (path, "b", LOADED_AT, content)
        for path in ("a.DAT", "a.dat ", "a.dat\n")
        for content in edge_cases
    ]
    deliveries = defaultdict(list)
    for path, _, _, content in members:
        deliveries[path].append(content)
    expected = []
    for path, contents in deliveries.items():
        is_data, non_null_contents = path.lower().endswith(".dat"), [
            content for content in contents if content is not None
        ]
        decoded_lines = [
            text
            for content in non_null_contents
            for text in content.decode(errors="replace").splitlines()
            if is_data
        ]
        counts = (
            len(decoded_lines),
            sum(text[:1] == "B" for text in decoded_lines),
            sum("\ufffd" in text for text in decoded_lines),
        )
        expected.append(
            (
                path,
                is_data,
                len(contents),
                contents.count(None),
                len(set(non_null_contents)),
                *counts,
            )
        )
    assert_same_rows(
        lines.audit_members(make_df(spark, tables.MEMBER_FILES, members)), expected
    )
