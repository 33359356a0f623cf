import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deedbook.llm import queries, sharding
from tests.llm.corpus import (
    assert_columns_pass_through,
    make_df,
    make_prose,
    with_edge_case_rows,
    write_tables,
)
from tests.support import get_physical_plan, collect_rows


def compute_shard_assignments(spark, *trees, n_keys=40_000):
    return collect_rows(
        spark.range(n_keys).select(
            *(sharding.shard_for_key(F.col("id"), tree) for tree in trees)
        )
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        shard._replace(weight=shard.number) for shard in sharding.build_uniform_tree(7)
    ]
    counts = Counter(shard for (shard,) in compute_shard_assignments(spark, tree))
    assert counts == pytest.approx(
        {shard_id: 40_000 * shard_id / 21 for shard_id in range(1, 7)}, rel=0.08
    )


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_add_shard_moves_proportional_share_of_keys_to_new_shard_only(spark, shards):
    tree = sharding.build_uniform_tree(shards)
    destinations = [
        after
        for before, after in compute_shard_assignments(
            spark, tree, sharding.add_shard(tree)
        )
        if before != after
    ]
    assert set(destinations) == {shards}
    assert len(destinations) == pytest.approx(40_000 / (shards + 1), rel=0.05)


def test_rebalancing_moves_keys_only_into_reweighted_subtrees(spark):
    tree = sharding.build_uniform_tree(12)
    reweighted_within_rack = [
        tree[0]._replace(weight=0.5),
        tree[1]._replace(weight=1.5),
        *tree[2:],
    ]
    upweighted = [tree[0]._replace(weight=3.0), *tree[1:]]
    assignments = compute_shard_assignments(
        spark, tree, reweighted_within_rack, upweighted
    )
    assert {(before, after) for before, after, _ in assignments if before != after} == {
        (0, 1)
    }
    assert {after for before, _, after in assignments if before != after} <= {
        0,
        1,
        2,
        3,
    }


def test_assigns_slots_to_edge_case_rows_without_python_udfs(
    spark, tmp_path, tiny_tasks
):
    rows = with_edge_case_rows(
        [make_prose(seed, 5) for seed in range(200)] + ["long " * 500_000]
    )
    sharded_df = queries.hash_tree_shards(spark, write_tables(tmp_path, documents=rows))
    assert sharded_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert Counter(collect_rows(sharded_df, "doc_id", "size", "text_crc32")) == expected
    assert len(set(collect_rows(sharded_df, "doc_id", "shard"))) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous_slots(sharded_df)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_slot_assignment_is_independent_of_partitioning_and_handles_hot_key(
    spark, tiny_tasks
):
    def shard_skewed_input(n_partitions):
        df = spark.range(0, 900, 1, n_partitions).selectExpr(
            "if(id % 2 = 0, NULL, id) AS doc_id"
        )
        return sharding.assign_shards(df, sharding.build_uniform_tree(3))

    assert_contiguous_slots(shard_skewed_input(7))
    assert Counter(collect_rows(shard_skewed_input(1))) == Counter(
        collect_rows(shard_skewed_input(7))
    )


def test_write_shards_round_trips_through_parquet(spark, tmp_path):
    sharded_df = sharding.assign_shards(
        make_df(spark, with_edge_case_rows(["a", "b"])), sharding.build_uniform_tree(2)
    )
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    assert Counter(
        collect_rows(spark.read.parquet(str(tmp_path / "out")), *sharded_df.columns)
    ) == Counter(collect_rows(sharded_df))


def test_handles_empty_tables_extra_columns_and_invalid_trees(spark):
    tree = sharding.build_uniform_tree(4)
    assert sharding.assign_shards(make_df(spark, []), tree).isEmpty()
    assert_columns_pass_through(
        lambda docs: sharding.assign_shards(docs, tree),
        make_df(spark, [(1, "a"), (2, None)]),
    )
    for invalid_tree in (
        [],
        [tree[0], tree[0]],
        [tree[0]._replace(weight=-1.0), tree[1]],
    ):
        with pytest.raises(ValueError):
            sharding.shard_for_key(F.col("doc_id"), invalid_tree)
