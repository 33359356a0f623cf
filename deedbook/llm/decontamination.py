"""Detect benchmark contamination in documents using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The benchmark is indexed and broadcast in
bounded-size chunks and the corpus is scanned map-side, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    Spans,
    chunks,
    list_array,
    lengths_to_offsets,
    sequence_ids_at,
)
from deedbook.llm.frames import (
    Columns,
    with_arrow_columns,
    broadcast_model,
    unique_column_name,
    checkpoint,
    text_bytes,
)
from deedbook.llm.texts import NON_ALPHANUMERIC, WordBatch

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)

# The scan is vectorized by splitting each batch into lanes of this many words, with one cursor per lane.
_LANE_WORDS = 128
_BUCKETS_PER_CHUNK = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Flag the words in each document covered by an n-gram of `window` words that also occurs in a benchmark item.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII characters,
    with ASCII letters lowercased. An item shorter than `window` must match in full; one with no words never matches.
    Adds `n_words`, `n_hit`, `hit_spans` (half-open word ranges), `item_ids` (distinct, sorted as strings) and
    `contaminated`. Items with a null id still match but are omitted from `item_ids`. Null text has no words, and an
    empty benchmark produces no matches.

    A benchmark larger than roughly `part_bytes` is split into chunks, with one corpus scan per chunk.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    prev_ids_col = unique_column_name(docs, "item_ids")
    result_df = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(
        _collect_benchmark_chunks(benchmark, part_bytes)
    ):
        search_fn = partial(
            _search_batch, broadcast_model(docs.sparkSession, ItemIndex(items, window))
        )
        result_df = (
            checkpoint(result_df) if chunk_index else result_df
        ).withColumnRenamed("item_ids", prev_ids_col)
        result_df = with_arrow_columns(
            result_df, search_fn, _HITS_SCHEMA, text_bytes(), F.col("hit_spans")
        )
        result_df = result_df.withColumn(
            "item_ids", F.sort_array(F.array_union("item_ids", prev_ids_col))
        ).drop(prev_ids_col)
    return result_df.withColumn("contaminated", F.col("n_hit") > 0)


class WuManber:
    """Wu-Manber shift table and hash buckets for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = min(24, (4 * patterns.size).bit_length())
        ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        last_offset = self.length - self.block
        self.shifts = np.full(
            1 << self.bits, last_offset + 1, np.min_scalar_type(last_offset + 1)
        )
        for offset in range(last_offset + 1):
            self.shifts[self._block_hash(ids, starts + offset)] = last_offset - offset
        keys = self._bucket_key(ids, starts)
        self.members = np.argsort(keys)
        self.keys = keys[self.members]

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in a sequence of word ids."""
        starts = self._unskipped(ids)
        keys = self._bucket_key(ids, starts)
        bucket_pos = np.searchsorted(self.keys, keys)
        bucket_end = np.searchsorted(self.keys, keys, "right")
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(bucket_pos < bucket_end)
        while len(pending):
            pattern_ids = self.members[bucket_pos[pending]]
            is_match = (
                ids[starts[pending, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _unskipped(self, ids: np.ndarray) -> np.ndarray:
        """Return candidate match positions: window starts whose suffix block has a shift of zero."""
        limit = len(ids) - self.length + 1
        cursors = np.arange(0, limit, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hash(ids, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket_key(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build a sort key: the suffix block hash selects the bucket, and the prefix block hash orders within it."""
        return self._block_hash(
            ids, starts + self.length - self.block
        ) << self.bits | self._block_hash(ids, starts)

    def _block_hash(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + ids[starts + offset].astype(np.uint64)) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


class ItemIndex:
    """N-gram index of benchmark items, with one matcher per length so that short items do not reduce every shift."""

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch(
            items["text"].combine_chunks(), NON_ALPHANUMERIC, fold_case=True
        )
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].combine_chunks()
        self.searchers: list[tuple[WuManber, pa.ListArray]] = []
        ids, (starts, lengths) = words.ids.astype(np.int32), words.windows(window)
        for length in np.unique(lengths):
            ngram_starts = starts[lengths == length]
            ngrams = np.lib.stride_tricks.sliding_window_view(ids, length)[ngram_starts]
            patterns, inverse = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_ids, item_indices = np.divmod(
                np.unique(inverse.ravel() * len(items) + words.owners[ngram_starts]),
                len(items),
            )
            self.searchers.append(
                (
                    WuManber(patterns),
                    list_array(
                        lengths_to_offsets(np.bincount(pattern_ids)), item_indices
                    ),
                )
            )


def _collect_benchmark_chunks(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct benchmark items to the driver in one or more chunks, whose sizes are computed up front."""
    items_df = checkpoint(
        benchmark.select(
            F.col("item_id").cast("string"), text_bytes().alias("text")
        ).distinct()
    )
    total_bytes = F.sum(
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    )
    n_buckets = _BUCKETS_PER_CHUNK * math.ceil(
        (items_df.agg(total_bytes).first()[0] or 1) / part_bytes
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_buckets))
    bucket_sizes = dict(items_df.groupBy(bucket).agg(total_bytes).collect())
    for chunk in chunks(
        np.array([bucket_sizes.get(bucket_id, 0) for bucket_id in range(n_buckets)]),
        part_bytes,
    ):
        yield items_df.filter(bucket.between(chunk.start, chunk.stop - 1)).toArrow()


def _search_batch(
    shipped: Broadcast, texts: pa.Array, earlier_spans: pa.ListArray
) -> Columns:
    index: ItemIndex = shipped.value
    words = WordBatch(texts, NON_ALPHANUMERIC, fold_case=True)
    ids = words.places_in(index.vocabulary)
    spans = Spans.from_column(words.offsets, earlier_spans)
    stride = len(index.item_ids) + 1
    doc_item_keys = [np.empty(0, np.int64)]
    for searcher, pattern_items in index.searchers:
        starts, pattern_ids = searcher.search(ids)
        doc_indices = sequence_ids_at(words.offsets, starts)
        within_doc = starts + searcher.length <= words.offsets[doc_indices + 1]
        spans = spans.union(starts[within_doc], starts[within_doc] + searcher.length)
        doc_indices, pattern_ids = np.divmod(
            np.unique((doc_indices * len(pattern_items) + pattern_ids)[within_doc]),
            len(pattern_items),
        )
        item_indices = pattern_items.take(pattern_ids)
        doc_item_keys.append(
            doc_indices[pc.list_parent_indices(item_indices).to_numpy()] * stride
            + item_indices.flatten().to_numpy()
        )
    doc_indices, item_indices = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), stride
    )
    item_ids = index.item_ids.take(item_indices)
    doc_indices = doc_indices[item_ids.is_valid().to_numpy(zero_copy_only=False)]
    return {
        "n_words": words.counts,
        "n_hit": spans.covered(),
        "hit_spans": spans.to_column(),
        "item_ids": list_array(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            item_ids.drop_null(),
        ),
    }
