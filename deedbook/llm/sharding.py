"""Assign rows to a weighted tree of regions, racks and shards using only built-in Spark functions.

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score from a hash of the
row's key and the child's name, with its weight as the rate, and the lowest score wins (Schindelhauer and Schomaker,
"Weighted Distributed Hash Tables", 2005). A child's score is independent of its siblings, so when weights change,
a row is rerouted only at a level where its old or new subtree has changed. Adding a region only moves rows into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.frames import unique_column_name, checkpoint

_LEVELS = ("region", "rack", "number")
_UNIFORM_BITS = 52

# `monotonically_increasing_id` stores the row number within a partition in its lowest bits.
_ROW_NUMBER_BITS = 33


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add one shard in its own region, so that no rows move between existing shards."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"annex-{number}", "rack-0", weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError(
            "Shards need distinct numbers and weights that are not negative"
        )
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards:
        raise ValueError("At least one shard needs a positive weight")
    return _select_shard(F.xxhash64(key.cast("string")), active_shards, ())


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based position within that shard.

    Slots are ordered by a hash of the key, giving a reproducible pseudorandom order. Rows with the same key,
    including null, share a shard and get consecutive slots, ordered by the `ties` columns. Empty input gives empty
    output, and existing `shard` or `slot` columns are replaced.

    No task has to hold an entire shard or key. Rows are range-partitioned, sorted and numbered within each
    partition, and the slot offset of each (shard, partition) group is broadcast. The number of groups is less than
    the partition count plus the shard count.
    """
    source_partition_col, position_col, group_col, offset_col = (
        unique_column_name(df, prefix)
        for prefix in ("origin", "position", "run", "shift")
    )
    sort_keys = [
        "shard",
        F.xxhash64(F.col(key).cast("string")),
        key,
        *ties,
        source_partition_col,
    ]
    numbered = checkpoint(
        df.withColumns(
            {
                "shard": shard_for_key(F.col(key), tree),
                source_partition_col: F.spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(position_col, F.monotonically_increasing_id())
        .drop(source_partition_col)
    ).withColumn(
        group_col,
        F.struct(
            "shard", F.shiftright(position_col, _ROW_NUMBER_BITS).alias("partition")
        ),
    )
    shard_window = Window.partitionBy(f"{group_col}.shard").orderBy("first")
    offsets = (
        numbered.groupBy(group_col)
        .agg(F.min(position_col).alias("first"), F.count("*").alias("rows"))
        .select(
            group_col,
            (F.sum("rows").over(shard_window) - F.col("rows") - F.col("first")).alias(
                offset_col
            ),
        )
    )
    sharded = numbered.join(F.broadcast(offsets), group_col).withColumn(
        "slot", F.col(position_col) + F.col(offset_col)
    )
    return sharded.drop(group_col, position_col, offset_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _select_shard(
    key_hash: Column, shards: Sequence[Shard], path: tuple[str, ...]
) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[(*path, str(getattr(shard, _LEVELS[len(path)])))].append(shard)
    names = sorted(children)
    scores = F.array(
        *(
            _rendezvous_score(
                key_hash, name, sum(shard.weight for shard in children[name])
            )
            for name in names
        )
    )
    best_index = F.array_position(scores, F.array_min(scores)).cast("int")
    # `elt` evaluates only the selected branch, so each row is hashed along one path rather than the whole tree.
    return F.elt(
        best_index,
        *(
            _select_shard(key_hash, children[name], name).cast("string")
            for name in names
        ),
    ).cast("int")


def _rendezvous_score(key_hash: Column, path: tuple[str, ...], weight: float) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(key_hash, *map(F.lit, path)), 64 - _UNIFORM_BITS
    )
    return -F.ln((hash_bits + 0.5) / float(1 << _UNIFORM_BITS)) / weight
