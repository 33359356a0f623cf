"""Tests for the shuffles and writes that determine the disk usage of loads and refreshes."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from deedbook.operators import records, rollups
from deedbook.plans import load, refresh
from deedbook.sources import tables
from tests.support import (
    RUN_DATE,
    make_archived_line,
    assert_same_rows,
    make_line,
    get_physical_plan,
    make_raw_df,
    collect_rows,
)


@pytest.fixture
def writes(monkeypatch):
    """Capture the output path and DataFrame of every Parquet write."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        captured_writes.append((Path(path), writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


def get_table_writes(writes, table):
    return [df for path, df in writes if path.parent.name == table.name]


def test_refresh_shuffles_once_before_parsing(spark, warehouse, writes):
    raw_df = make_raw_df(
        spark,
        [
            make_line(),
            make_archived_line(),
            make_line(price="POA"),
            make_line(signed=""),
        ],
    )
    edition = refresh.refresh_warehouse(
        warehouse, RUN_DATE, raw_df.union(raw_df), derived=()
    )
    [snapshot] = get_table_writes(writes, tables.SALES)
    post_shuffle, *pre_shuffle = get_physical_plan(snapshot).split("Exchange")
    assert len(pre_shuffle) == 1
    assert "full_address" in post_shuffle and "full_address" not in pre_shuffle[0]
    assert [
        edition.read(table).count()
        for table in (tables.SALES, tables.REJECTS, tables.WITHHELD)
    ] == [2, 1, 1]


def test_large_single_year_file_is_split_across_partitions_and_deduplicated(spark):
    lines = [
        *(make_line(price=price) for price in range(2000)),
        make_line(signed=""),
        make_line(signed="soon"),
        "B",
    ]
    raw_df = make_raw_df(spark, lines).union(
        make_raw_df(spark, [make_line(), *lines[1:]], loaded_at=datetime(2023, 1, 2))
    )
    clustered_df = records.deduplicate_and_cluster(raw_df, lines_per_task=200)
    assert_same_rows(clustered_df, records.deduplicate_records(raw_df))
    assert (
        max(
            Counter(
                collect_rows(clustered_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        <= 200
    )


def test_raw_and_sales_tables_use_zstd_compression(spark, warehouse):
    load.import_raw(warehouse, make_raw_df(spark, [make_line()]))
    edition = refresh.refresh_warehouse(warehouse, RUN_DATE, derived=())
    for table in (tables.RAW_RECORDS, tables.SALES):
        [file] = [
            file
            for directory in edition.paths(table.name)
            for file in Path(directory).glob("*.parquet")
        ]
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_extend_raw_pushes_down_id_range_filter(spark, warehouse, writes):
    raw_df = make_raw_df(spark, [make_line(price=price) for price in range(9)])
    for predicate in ("raw_id IN (1, 2, 5, 9)", "raw_id BETWEEN 4 AND 7", "false"):
        load.extend_raw(warehouse, raw_df.filter(predicate))
    assert sorted(collect_rows(warehouse.read(tables.RAW_RECORDS), "raw_id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
        (9,),
    ]
    plan = get_physical_plan(get_table_writes(writes, tables.RAW_RECORDS)[1])
    assert "GreaterThanOrEqual(raw_id,4),LessThanOrEqual(raw_id,7)" in plan


def test_rollup_writes_value_counts_sorted_within_partitions(spark, writes):
    raw_df = make_raw_df(
        spark, [make_line(postcode=2000 + i % 3, price=90 - i) for i in range(90)]
    )
    result = rollups.build_rollup(records.to_sales(raw_df, RUN_DATE), ["post_code"])
    assert_same_rows(
        result,
        [("2000", 30, 1395, 46.5), ("2001", 30, 1365, 45.5), ("2002", 30, 1335, 44.5)],
    )
    [(_, value_counts)] = writes
    stored_rows = collect_rows(
        value_counts.selectExpr("spark_partition_id()", "post_code", "value")
    )
    assert stored_rows == sorted(stored_rows)


def test_strict_refresh_fails_on_malformed_records_before_writing(
    spark, warehouse, writes
):
    raw_df = make_raw_df(
        spark,
        [
            make_line(),
            make_line(area="big", signed="20990101"),
            make_line(price="POA", signed=""),
            make_line(signed=""),
        ],
    )
    with pytest.raises(
        refresh.MalformedRecordsError,
        match="2 malformed .* line 2 of .*: area is 'big'",
    ):
        refresh.refresh_warehouse(
            warehouse, RUN_DATE, raw_df.union(raw_df), strict=True
        )
    assert writes == []
