"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot: its rows are spread over several tasks.
HOT_KEY_ROWS_SETTING = "spark.deedbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the 10,000 most frequent holds less than 0.01% of the table's rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 65_536
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_BROADCAST_HASH = 64


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which the session treats a key as hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for a materialized table's hot keys, or None if it has none. Scans the key columns once."""
    hot_key_counts = _hottest(_count_by_key_hash(df, keys))
    return F.expr(_key_hash_in_sql(keys, hot_key_counts)) if hot_key_counts else None


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join a materialized table to a lookup table with unique keys; `how` is inner, left, semi or anti.

    Each hot key is salted in proportion to its row count, and its lookup row is replicated for each salt.
    The salt is a hash of the row's content, so task retries are deterministic; rows must therefore differ
    in some column to be spread out. If `lookup` already has the row count per key, pass that column's name
    as `counted` to avoid recounting.
    """
    threshold = get_hot_key_threshold(df)
    hashes_by_salt_count = defaultdict(list)
    sizes = (
        lookup.select(F.xxhash64(*keys), F.col(counted).alias("count"))
        if counted
        else _count_by_key_hash(df, keys)
    )
    for key_hash, count in _hottest(sizes).items():
        hashes_by_salt_count[4 ** math.ceil(math.log(count / threshold, 4) + 1)].append(
            key_hash
        )
    if not hashes_by_salt_count:
        return df.join(lookup, list(keys), how)
    when_clauses = " ".join(
        f"WHEN {_key_hash_in_sql(keys, hashes)} THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    salt_count = F.expr(f"least(CASE {when_clauses} ELSE 1 END, {_MAX_SALTS})")
    salt_col = "_salt".ljust(max(map(len, df.columns + lookup.columns)) + 1, "_")
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if not _UNHASHABLE.search(dtype)
    ]
    salted = df.withColumn(salt_col, F.pmod(F.hash(*hashable_cols), salt_count))
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small when serialized as JSON, and a sort-merge join otherwise."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return df.hint("broadcast" if size_bytes <= _MAX_BROADCAST_BYTES else "merge")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a materialized batch, using a null-safe semi join.

    A key's rows are either all kept or all dropped. Keys are compared by hash, so false positives are
    possible. The hashes are broadcast if they fit the size limit, and shuffle-joined otherwise.
    """
    batch_hashes = batch.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
    can_broadcast = (
        batch_hashes.count() * _BYTES_PER_BROADCAST_HASH <= _MAX_BROADCAST_BYTES
    )
    return table.join(
        F.broadcast(batch_hashes) if can_broadcast else batch_hashes,
        F.xxhash64(*keys) == F.col("_key_hash"),
        "left_semi",
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`. Null keys compare equal."""
    right_keys = right.select(F.struct(*keys).alias("_other_key"))
    return left.join(right_keys, F.struct(*keys) == F.col("_other_key"), "left_anti")


def _count_by_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(F.xxhash64(*keys)).count()


def _hottest(sizes: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its row count. A colliding key is also treated as hot, which is harmless."""
    hot_keys = sizes.filter(f"count > {get_hot_key_threshold(sizes)}")
    return dict(hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect())


def _key_hash_in_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
