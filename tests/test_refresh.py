from datetime import date, datetime

import pytest

from deedbook.operators import deals, records
from deedbook.plans import load, maintenance, merge, refresh, weekly
from deedbook.sources import tables
from deedbook.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    make_df,
    make_landed_df,
    make_line,
    make_raw_df,
    collect_rows,
    make_sales_df,
    make_zip,
)

REFRESHED_TABLES = (
    tables.SALES,
    tables.REJECTS,
    tables.WITHHELD,
    *refresh.DERIVED_TABLES,
)


def stop(*arguments):
    raise InterruptedError


def test_refresh_overwrites_tables_and_exposes_them_by_name(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        [make_line(price=5, settled="20240201"), make_line(price=7, signed="20240701")],
    )
    initial_totals = collect_rows(
        refresh.compute_control_totals(
            refresh.refresh_warehouse(warehouse, RUN_DATE, raw_df)
        )
    )
    assert {row[1:] for row in initial_totals} == {(1, 1, 5)}
    assert_same_rows(
        refresh.compute_control_totals(
            refresh.refresh_warehouse(warehouse, RUN_DATE, raw_df)
        ),
        initial_totals,
    )

    new_version = refresh.refresh_warehouse(
        warehouse, date(2024, 7, 1), raw_df, derived=[tables.ROLLUP_STATS]
    )
    assert collect_rows(
        spark.sql(
            "SELECT sales_count, (SELECT count(*) FROM sales_snapshot) FROM rollup_stats"
        )
    ) == [(2, 2)]
    assert collect_rows(new_version.read(tables.ROLLUP_SUBURB), "sales_count") == [(2,)]
    assert spark.read.parquet(f"{warehouse.location}/{tables.SALES.name}").count() == 2


def test_strict_refresh_reports_malformed_record_and_preserves_snapshot(
    spark, warehouse
):
    refresh.refresh_warehouse(
        warehouse,
        RUN_DATE,
        make_raw_df(spark, [make_line(), make_line(signed="")]),
        derived=(),
        strict=True,
    )
    malformed_df = make_raw_df(
        spark,
        [make_line(), make_line(), make_line(price="POA")],
        source_file="s3://b/spoilt.dat",
    )
    with pytest.raises(
        refresh.MalformedRecordsError,
        match="1 malformed .* line 3 of s3://b/spoilt.dat.*'POA'",
    ):
        refresh.refresh_warehouse(
            warehouse, RUN_DATE, malformed_df.union(malformed_df), strict=True
        )
    assert warehouse.read(tables.SALES).count() == 1


@pytest.mark.parametrize("incremental", [False, True])
def test_interrupted_weekly_refresh_preserves_tables_and_rerun_does_not_double_count(
    spark, warehouse, monkeypatch, incremental
):
    landed_df = make_landed_df(
        spark,
        {
            f"f/Download/weekly/202406{day}.zip": make_zip({"a.dat": make_line()})
            for day in (17, 24)
        },
    )

    def get_raw_and_sales_counts():
        return (
            warehouse.read(tables.RAW_RECORDS).count(),
            warehouse.read(tables.ROLLUP_STATS).first().sales_count,
        )

    weekly.load_and_refresh(
        warehouse, landed_df, date(2024, 6, 17), incremental=incremental
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.rollups, "recent_sales", stop)
        weekly.load_and_refresh(warehouse, landed_df, RUN_DATE, incremental=incremental)
    assert get_raw_and_sales_counts() == (2, 1)
    weekly.load_and_refresh(warehouse, landed_df, RUN_DATE, incremental=incremental)
    assert get_raw_and_sales_counts() == (3, 2)
    weekly.load_and_refresh(warehouse, landed_df, RUN_DATE, incremental=incremental)
    assert get_raw_and_sales_counts() == (4, 2)


def test_snapshot_includes_feed_landed_between_load_and_refresh(spark, warehouse):
    def make_landed_feeds(feeds):
        weekly_zip = make_zip({"a.dat": make_line()})
        return make_landed_df(
            spark,
            {f"{feed}/Download/weekly/20240624.zip": weekly_zip for feed in feeds},
        )

    load.load_archives(warehouse, make_landed_feeds("f"), RUN_DATE)
    assert (
        weekly.load_and_refresh(warehouse, make_landed_feeds("fg"), RUN_DATE)
        .read(tables.SALES)
        .count()
        == 2
    )


def test_merge_is_idempotent_and_matches_full_refresh(spark, warehouse, tmp_path):
    rows = sorted(awkward.make_raw_records(500), key=lambda row: row[4])
    full_df, initial_df, incremental_df = (
        make_df(spark, tables.RAW_RECORDS, batch)
        for batch in (rows, rows[:560], rows[560:])
    )
    expected = refresh.refresh_warehouse(
        Warehouse(spark, tmp_path / "whole"), RUN_DATE, full_df
    )
    refresh.refresh_warehouse(warehouse, date(2024, 3, 31), initial_df)
    with warehouse.holding():
        first_merge, second_merge = (
            merge.merge_records(warehouse, RUN_DATE, incremental_df) for _ in range(2)
        )
        assert merge.get_rollup_changes(first_merge, second_merge).isEmpty()
    for table in REFRESHED_TABLES:
        assert_same_rows(second_merge.read(table), expected.read(table))


def test_merge_requires_existing_snapshot(spark, warehouse):
    with pytest.raises(ValueError, match="refresh first"):
        merge.merge_records(warehouse, RUN_DATE, make_raw_df(spark, [make_line()]))


def test_deal_upsert_is_independent_of_batching(spark, warehouse):
    def parse_sales(batch):
        return records.to_sales(make_df(spark, tables.RAW_RECORDS, batch), RUN_DATE)

    rows = awkward.make_raw_records(400)
    newer, older = (
        [row for row in rows if (row[4] > datetime(2024, 1, 1)) == is_new]
        for is_new in (True, False)
    )
    for batch in (newer, older, newer):
        current_deals = merge.upsert_deals(warehouse, parse_sales(batch))
    assert_same_rows(
        current_deals,
        deals.get_current_deals(deals.get_deal_reports(parse_sales(rows))),
    )


def test_amended_deal_rewrites_only_its_partition(spark, warehouse):
    merge.upsert_deals(
        warehouse, make_sales_df(spark, [make_line(dealing=f"D{i}") for i in range(30)])
    )
    paths_before = set(warehouse.current().paths(tables.CURRENT_DEALS.name))
    assert (
        merge.upsert_deals(
            warehouse, make_sales_df(spark, [make_line(dealing="D7", price=1)])
        ).count()
        == 30
    )
    assert (
        len(paths_before) > 5
        and len(
            paths_before - set(warehouse.current().paths(tables.CURRENT_DEALS.name))
        )
        == 1
    )


def test_raw_table_compaction_preserves_sales(spark, warehouse):
    raw_df = make_df(spark, tables.RAW_RECORDS, awkward.make_raw_records(200))
    assert_same_rows(
        records.to_sales(maintenance.compact_raw_table(warehouse, raw_df), RUN_DATE),
        records.to_sales(raw_df, RUN_DATE),
    )
