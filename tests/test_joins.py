import pytest
from pyspark.sql import functions as F

from deedbook.operators import joins
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, tiny_tasks, how):
    assert_same_rows(
        joins.lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_hot_keys_are_distributed_across_partitions(skewed, lookup, tiny_tasks):
    joined_df = joins.lookup_join(skewed, lookup, ["key"], "left")
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 3000 / 3


def test_find_hot_keys_returns_none_without_skew(lookup, tiny_tasks):
    assert joins.find_hot_keys(lookup, ["key"]) is None


def test_find_hot_keys_detects_skew_in_small_table(spark, tiny_tasks):
    assert (
        joins.find_hot_keys(spark.range(20).selectExpr("0 AS key"), ["key"]) is not None
    )


def test_salting_uses_key_counts_from_lookup(skewed, tiny_tasks):
    df = skewed.selectExpr("*", "map(id, id) AS `a.map`", "id AS _salt")
    joined_df = joins.lookup_join(
        df, skewed.groupBy("key").count(), ["key"], counted="count"
    )
    assert joined_df.columns == ["key", "id", "a.map", "_salt", "count"]
    assert (
        max(
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_broadcasts_only_below_size_threshold(skewed, lookup, monkeypatch):
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(joins.broadcast_if_small(lookup), "key")
    )
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        skewed.join(joins.broadcast_if_small(lookup), "key")
    )


def test_prefilter_is_null_safe_with_and_without_broadcast(
    spark, skewed, monkeypatch, tiny_tasks
):
    batch = spark.sql("VALUES (2L), (NULL) AS batch(key)")
    assert joins.prefilter_by_keys(skewed, batch, ["key"]).count() == 1001
    assert joins.null_safe_anti_join(skewed, batch, ["key"]).count() == 1999
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 1)
    assert joins.prefilter_by_keys(skewed, batch, ["key"]).count() == 1001
    assert "Broadcast" not in get_physical_plan(
        joins.prefilter_by_keys(skewed, batch, ["key"])
    )
