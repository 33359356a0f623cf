"""Near-duplicate detection with SuperMinHash signatures and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node's signature (Ertl, "SuperMinHash", 2017) is split into bands, and matching bands form LSH buckets.
3. Each bucket member is verified against one member, the pivot, and the resulting edges are merged into connected
   components. This costs a few comparisons per member, however large the group of near duplicates is.
4. Buckets whose non-pivot members still span several groups are resolved exactly. Groups that share too few shingles
   with any other are pruned, which removes boilerplate-only matches. The rest are compared in bounded-size block
   pairs (*tiles*), which return a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    run_offsets,
)
from deedbook.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    join_as_struct,
    compact_partitions,
    map_batches,
    row_key,
    unique_column_name,
    checkpoint,
    checkpoint_small,
    checkpoint_result,
    text_bytes,
    flatten_struct,
)
from deedbook.llm.texts import WordBatch
from deedbook.operators.components import connected_components
from deedbook.operators.joins import broadcast_if_small, lookup_join

# A signature value stores a rank in its high bits and a uniform random fraction in this many low bits.
_FRACTION_BITS = np.uint64(40)
_UNSET = np.iinfo(np.uint64).max

# Fixed overhead added to each member's shingle count, so the block size also bounds the number of members.
_MEMBER_WEIGHT = 32


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 4,
    block_shingles: int = 16_384,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Adds `n_shingles`; `component_id`, the smallest `doc_id` in the connected component; and `kept`, true when that is
    the row's own id. Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    `shingle_words` forms a single shingle. A null or blank text matches nothing. Rows with duplicate ids are each
    evaluated on their own text. A row with a null id is matched as usual, but is kept only if every id in its group
    is null.

    Candidate pairs are verified on the full shingle sets. With the default bands, a pair with a similarity of exactly
    0.8 shares no bucket with probability 5e-8. `block_shingles` bounds the tile size and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    group_col = unique_column_name(docs, "group")
    threshold_ratio = Fraction(threshold).limit_denominator()
    groups_df = _find_duplicate_groups(
        docs, shingle_words, threshold_ratio, bands, band_size, block_shingles
    )
    grouped_df = flatten_struct(join_as_struct(docs, groups_df, group_col), group_col)
    return grouped_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
    words = WordBatch(texts, fold_case=True)
    starts, hashes = words.window_hashes(shingle_words)
    offsets = np.searchsorted(starts, words.offsets)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(words.owners[starts], hashes)[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of `signature_size` values for each set.

    Each element seeds its own permutation of the slots and gives the slot of rank j the candidate value j plus a
    random fraction. The permutations advance one Fisher-Yates step per rank, and a set stops early once all its slots
    are filled, since later ranks cannot lower a minimum. Each step's slot is recovered by undoing the earlier swaps,
    so no permutation is stored.
    """
    signatures = np.full((len(offsets) - 1, signature_size), _UNSET, np.uint64)
    set_ids, swaps = offsets_to_sequence_ids(offsets), []
    for rank in range(signature_size):
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix64(elements)
        slots = rank + (
            (random_bits >> _FRACTION_BITS).astype(np.int64) * (signature_size - rank)
            >> 64 - int(_FRACTION_BITS)
        )
        swaps.append(slots.astype(np.min_scalar_type(signature_size)))
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        values = np.uint64(rank) << _FRACTION_BITS | random_bits & (
            np.uint64(1) << _FRACTION_BITS
        ) - np.uint64(1)
        np.minimum.at(signatures.ravel(), set_ids * signature_size + slots, values)
        is_active = (signatures == _UNSET).any(axis=1)[set_ids]
        if not is_active.any():
            break
        if not is_active.all():
            elements, set_ids, swaps = (
                elements[is_active],
                set_ids[is_active],
                [swap[is_active] for swap in swaps],
            )
    return signatures


@checkpoint_result
def _find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    bands: int,
    band_size: int,
    block_shingles: int,
) -> DataFrame:
    """Return `n_shingles` and `component_id` for each distinct `row` key."""
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    compute_sketches = partial(
        _compute_minhash_sketches, shingle_words, bands, band_size
    )
    sketches_df = checkpoint(
        map_batches(
            texts,
            compute_sketches,
            f"row {ROW_KEY_TYPE}, size long, digest binary, buckets array<long>",
        )
    )
    deduplicated_df = (
        sketches_df.filter("size > 0")
        .groupBy("digest", "size", "buckets")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    nodes_df = checkpoint(
        compact_partitions(deduplicated_df).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    members_df = _bucket_members(nodes_df)
    candidates_df = _join_to_keys(
        texts,
        nodes_df.join(members_df.select("node").distinct(), "node").select(
            "row", "node"
        ),
        "row",
    )
    shingles_df = map_batches(
        candidates_df,
        partial(_build_shingle_batch, shingle_words),
        "node long, shingles array<long>",
    )
    shingles_df = checkpoint_small(shingles_df.distinct())

    parents_df = connected_components(
        _find_pivot_edges(members_df, shingles_df, threshold)
    )
    cross_edges_df = _find_cross_group_edges(
        members_df, shingles_df, parents_df, threshold, block_shingles
    )
    if not cross_edges_df.isEmpty():
        parents_df = connected_components(parents_df.unionByName(cross_edges_df))

    node_roots_df = checkpoint_small(
        nodes_df.join(parents_df, "node", "left").select(
            "digest", "doc_id", "copies", _root_node()
        )
    )
    components_df = checkpoint_small(
        node_roots_df.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("nodes")
        )
    )
    labeled_nodes_df = checkpoint_small(
        lookup_join(node_roots_df, components_df, ["root"], counted="nodes").drop(
            "root", "doc_id", "nodes"
        )
    )
    doc_digests_df = sketches_df.select(
        "row", "digest", F.col("size").alias("n_shingles")
    )
    non_blank_df = lookup_join(
        doc_digests_df.filter("n_shingles > 0"),
        labeled_nodes_df,
        ["digest"],
        counted="copies",
    )
    blank_df = doc_digests_df.filter("n_shingles = 0").withColumn(
        "component_id", F.col("row.doc_id")
    )
    return compact_partitions(
        non_blank_df.drop("copies").unionByName(blank_df).drop("digest").distinct()
    )


def _join_to_keys(large_df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Join texts or shingle sets to `keys_df`, broadcasting it to avoid a shuffle if its measured size is small."""
    return large_df.join(broadcast_if_small(checkpoint_small(keys_df)), join_key)


def _root_node() -> Column:
    return F.coalesce("parent", "node").alias("root")


def _meets_jaccard_threshold(intersection_size, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity reaches the threshold, using integer arithmetic. Accepts columns or arrays."""
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return (bucket, node, size, pivot) rows for buckets that contain more than one node."""
    exploded_df = nodes_df.select(F.explode("buckets").alias("bucket"), "node", "size")
    buckets_df = exploded_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    multi_node_df = checkpoint_small(buckets_df.filter("nodes > 1"))
    return checkpoint_small(
        lookup_join(exploded_df, multi_node_df, ["bucket"], counted="nodes").drop(
            "nodes"
        )
    )


def _find_pivot_edges(
    members_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_df = checkpoint_small(
        members_df.filter("node != pivot")
        .select("node", F.col("pivot").alias("parent"))
        .distinct()
    )
    pivots_df = _join_to_keys(
        shingles_df.toDF("parent", "theirs"),
        pairs_df.groupBy("parent").count(),
        "parent",
    )
    joined_df = lookup_join(
        shingles_df.join(broadcast_if_small(pairs_df), "node"),
        pivots_df,
        ["parent"],
        counted="count",
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("theirs")
    return joined_df.filter(
        _meets_jaccard_threshold(intersection_size, size_sum, threshold)
    ).select("node", "parent")


def _find_cross_group_edges(
    members_df: DataFrame,
    shingles_df: DataFrame,
    parents_df: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find edges between the roots of different groups that have similar members in the same bucket."""
    non_pivot_df = (
        members_df.filter("node != pivot")
        .join(parents_df, "node", "left")
        .select("bucket", "node", "size", _root_node())
    )
    unresolved_df = _filter_multi_group_buckets(checkpoint_small(non_pivot_df))

    group_shingles_df = _join_to_keys(
        shingles_df, unresolved_df.select("node", "root").distinct(), "node"
    )
    shared_counts_df = _count_shared_shingles(
        group_shingles_df.select("root", F.explode("shingles").alias("shingle"))
    )
    max_overlap = F.least("shared", "size")
    can_match = _meets_jaccard_threshold(
        max_overlap, F.col("size") + F.greatest("smallest", max_overlap), threshold
    )
    candidates_df = (
        lookup_join(unresolved_df, shared_counts_df, ["root"])
        .filter(can_match)
        .select("bucket", "node", "size", "root")
    )
    tiles = _build_block_pairs(
        shingles_df.join(
            broadcast_if_small(
                _filter_multi_group_buckets(checkpoint_small(candidates_df))
            ),
            "node",
        ),
        block_shingles,
    )
    return checkpoint_small(
        map_batches(
            tiles, partial(_compare_block_pairs, threshold), "node long, parent long"
        ).distinct()
    )


def _filter_multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several groups.

    Adds each bucket's `smallest` set size, total `weight` and `main` group (the one with the highest weight).
    """
    weight = F.sum(F.col("size") + _MEMBER_WEIGHT).alias("weight")
    bucket_stats_df = (
        members_df.groupBy("bucket", "root")
        .agg(weight, F.min("size").alias("smallest"), F.count("*").alias("nodes"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("smallest").alias("smallest"),
            F.sum("nodes").alias("nodes"),
            F.max(F.struct("weight", "root")).alias("main"),
        )
    )
    multi_group_df = checkpoint_small(bucket_stats_df.filter("weight > main.weight"))
    return checkpoint_small(
        lookup_join(members_df, multi_group_df, ["bucket"], counted="nodes")
    )


def _count_shared_shingles(group_shingles_df: DataFrame) -> DataFrame:
    """Count each group's shingles that also occur in another group, an upper bound on cross-group member overlap."""
    group_shingles_df = checkpoint_small(group_shingles_df.distinct())
    shingle_stats_df = group_shingles_df.groupBy("shingle").agg(
        F.min("root").alias("root"), F.count("*").alias("groups")
    )
    exclusive_df = shingle_stats_df.filter("groups = 1").select(
        "root", F.lit(-1).alias("shared")
    )
    deltas_df = group_shingles_df.select("root", F.lit(1).alias("shared")).unionByName(
        exclusive_df
    )
    return checkpoint_small(
        deltas_df.groupBy("root").agg(F.sum("shared").alias("shared"))
    )


def _build_block_pairs(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Build the (`left`, `right`) block pairs that cover each bucket, skipping pairs within its main group."""
    n_minor_blocks = F.ceil((F.col("weight") - F.col("main.weight")) / block_shingles)
    n_main_blocks = F.ceil(F.col("main.weight") / block_shingles)
    node_hash = F.xxhash64("node")
    block_id = F.when(
        F.col("root") == F.col("main.root"),
        n_minor_blocks + F.pmod(node_hash, n_main_blocks),
    ).otherwise(F.pmod(node_hash, n_minor_blocks))
    blocks_df = checkpoint_small(
        members_df.groupBy(
            "bucket",
            block_id.alias("block"),
            n_minor_blocks.alias("minor"),
            (n_minor_blocks + n_main_blocks).alias("blocks"),
        ).agg(
            F.sort_array(F.collect_list(F.struct("root", "shingles"))).alias("members")
        )
    )
    left_df = blocks_df.filter("block < minor").selectExpr(
        "bucket",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "members AS left",
    )
    right_df = blocks_df.selectExpr(
        "bucket",
        "explode(sequence(0, least(block, minor - 1))) AS i",
        "block AS j",
        "members AS right",
    )
    return left_df.join(right_df.hint("merge"), ["bucket", "i", "j"]).select(
        "left", "right"
    )


def _compute_minhash_sketches(
    shingle_words: int, bands: int, band_size: int, texts: pa.RecordBatch
) -> Columns:
    shingles, offsets = compute_shingle_sets(texts["text"], shingle_words)
    signature_bands = super_minhash(shingles, offsets, bands * band_size).reshape(
        len(texts), bands, band_size
    )
    buckets = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for band_row in range(band_size):
        buckets = mix64(buckets + signature_bands[:, :, band_row])
    return {
        "row": texts["row"],
        "size": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "buckets": list_array(
            np.arange(len(texts) + 1) * bands, buckets.ravel().view(np.int64)
        ),
    }


def _build_shingle_batch(shingle_words: int, texts: pa.RecordBatch) -> Columns:
    shingles, offsets = compute_shingle_sets(texts["text"], shingle_words)
    return {
        "node": texts["node"],
        "shingles": list_array(offsets, shingles.view(np.int64)),
    }


def _compare_block_pairs(threshold: Fraction, tiles: pa.RecordBatch) -> Columns:
    """Compare the two blocks of each tile, using union-find to keep only edges that merge separate components."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for (left_roots, *left), (right_roots, *right) in zip(
        _iter_blocks(tiles["left"]), _iter_blocks(tiles["right"])
    ):
        common_shingles = np.intersect1d(left[0], right[0])
        intersection_sizes = (
            _incidence_matrix(*left, common_shingles)
            @ _incidence_matrix(*right, common_shingles).T
        ).astype(np.int64)
        is_match = _meets_jaccard_threshold(
            intersection_sizes, left[1][:, None] + right[1], threshold
        ) & (left_roots[:, None] != right_roots)
        left_indices, right_indices = np.nonzero(is_match)
        for edge in set(
            zip(left_roots[left_indices].tolist(), right_roots[right_indices].tolist())
        ):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    return {"node": list(parents), "parent": [find(node) for node in parents]}


def _iter_blocks(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the member roots, concatenated shingles and shingle set sizes of each block."""
    members, block_offsets = flatten(column)
    shingles, shingle_offsets = flatten(members.field("shingles"))
    roots = members.field("root").to_numpy()
    shingles = shingles.to_numpy()
    sizes = np.diff(shingle_offsets)
    for start, end in zip(block_offsets, block_offsets[1:]):
        yield roots[start:end], shingles[
            shingle_offsets[start] : shingle_offsets[end]
        ], sizes[start:end]


def _incidence_matrix(
    shingles: np.ndarray, sizes: np.ndarray, common_shingles: np.ndarray
) -> np.ndarray:
    """Build a binary member-by-shingle matrix over `common_shingles`, which must be sorted."""
    matrix = np.zeros((len(sizes), len(common_shingles)))
    if len(common_shingles):
        indices = np.searchsorted(common_shingles, shingles)
        is_common = common_shingles.take(indices, mode="clip") == shingles
        matrix[
            offsets_to_sequence_ids(lengths_to_offsets(sizes))[is_common],
            indices[is_common],
        ] = 1
    return matrix
