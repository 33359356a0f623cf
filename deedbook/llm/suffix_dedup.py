"""Exact substring deduplication using suffix arrays and the Burrows-Wheeler transform (BWT).

`segments` partitions the corpus so that identical substrings land in the same shard. Within each shard, the longest
common prefix (LCP) array is computed in increasing order of length by breadth-first backward search (Beller, Gog,
Ohlebusch and Schnattinger, "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler Transform", 2013).
The search stops at the minimum length: adjacent suffixes that still match at that depth start a repeated substring.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    SPANS_TYPE,
    Spans,
    lengths_to_offsets,
    sequence_ids_at,
    offsets_to_sequence_ids,
    concat_ranges,
    run_offsets,
)
from deedbook.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    with_arrow_columns,
    join_as_struct,
    compact_partitions,
    map_batches,
    row_key,
    unique_column_name,
    checkpoint_small,
    checkpoint_result,
    text_bytes,
)
from deedbook.llm.segments import apply_spans, find_candidates, find_repeated_spans
from deedbook.llm.texts import ByteBatch, WordBatch, binary_array

_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)
_RESULT_WITH_PASSAGES_SCHEMA = (
    f"{_RESULT_SCHEMA}, n_passage_words long, passage_spans {SPANS_TYPE}"
)
_MAX_CONTINUATION_BYTES = 3


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    whole_characters: bool = False,
    shard_bytes: int = 256 << 10,
    crowd: int = 128,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; matches never cross text
    boundaries. Duplicate rows count as repeats. Null texts are treated as empty, and texts shorter than `min_length`
    are unchanged. Adds `n_bytes`, `n_removed`, `removed_spans` (maximal half-open ranges) and `kept_bytes`. With
    `whole_characters`, spans are expanded to character boundaries so that valid UTF-8 stays valid.

    A passage of many words can still be shorter than `min_length`. If `passage_words` is set, a second, word-level
    search reports every repeated sequence of that many words, ignoring differences in ASCII whitespace. It removes
    no additional text, and adds `n_passage_words` and `passage_spans` (maximal half-open word ranges).

    `shard_bytes` and `crowd` limit the size of each index and do not affect the result.
    """
    spans = _find_byte_spans(docs, min_length, shard_bytes, crowd)
    if passage_words is None:
        return apply_spans(
            docs, spans, partial(_remove_byte_spans, whole_characters), _RESULT_SCHEMA
        )
    passages = _find_word_spans(
        docs, passage_words, shard_bytes, crowd
    ).withColumnRenamed("spans", "passages")
    repeats_col = unique_column_name(docs, "repeats")
    joined = join_as_struct(docs, spans.join(passages, "row", "full"), repeats_col)
    span_cols = (
        F.col(repeats_col)[field].cast(SPANS_TYPE) for field in ("spans", "passages")
    )
    remove_fn = partial(_remove_and_report, whole_characters)
    return with_arrow_columns(
        joined, remove_fn, _RESULT_WITH_PASSAGES_SCHEMA, text_bytes(), *span_cols
    ).drop(repeats_col)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int,
    min_length: int,
    shard_bytes: int = 256 << 10,
    crowd: int = 128,
) -> DataFrame:
    """Like `remove_repeated_bytes` with `whole_characters`, but also remove shorter repeats of `min_words` words.

    Words are split on ASCII whitespace. Regions where `min_words` words span fewer than `min_length` bytes are
    deduplicated against each other in a second pass, using the smallest possible byte length of that many words as
    the threshold. Applying that threshold to all text would cost more and would remove single sentences from prose.
    """
    spans = _find_passages(docs, min_words, min_length, shard_bytes, crowd)
    return apply_spans(docs, spans, partial(_remove_byte_spans, True), _RESULT_SCHEMA)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting rotations with prefix doubling. The text must end in a unique sentinel.

    Each pass packs as many successive ranks as fit in a 64-bit key, so early passes more than double the prefix length.
    """
    size = len(symbols)
    prefix_length = 1
    max_rank = int(symbols.max())
    rank = symbols.astype(np.int32)
    sorted_rank = np.zeros(size, np.int32)
    indices = np.arange(size)
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = max((63 - size.bit_length()) // rank_bits, 2)
        keys = rank.astype(np.int64)
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(rank, -i * prefix_length)
        order, keys = _sort_with_indices(keys, indices, ranks_per_key * rank_bits)
        np.cumsum(keys[1:] != keys[:-1], dtype=np.int32, out=sorted_rank[1:])
        prefix_length = prefix_length * ranks_per_key
        max_rank = int(sorted_rank[-1])
        if max_rank == size - 1:
            return order
        rank[order] = sorted_rank


class BurrowsWheeler:
    """A run-length encoded BWT with the last-to-first (LF) mapping offset of each run."""

    def __init__(self, last_column: np.ndarray):
        self.size = len(last_column)
        self.bounds = run_offsets(last_column)
        lengths = np.diff(self.bounds)
        self.symbols = last_column[self.bounds[:-1]].astype(np.int64)
        runs = np.arange(len(lengths))
        self.run_at = np.repeat(runs, lengths)
        by_symbol, _ = _sort_with_indices(
            self.symbols, runs, int(self.symbols.max()).bit_length()
        )
        self.jumps = np.empty_like(runs)
        self.jumps[by_symbol] = (
            lengths_to_offsets(lengths[by_symbol])[:-1] - self.bounds[by_symbol]
        )

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP array, with one entry per row boundary, capped at `limit`.

        The intervals at depth d + 1 are the backward extensions of those at depth d. An interval with an unvisited end
        sets the LCP there to d. Only those are extended further, so the search visits at most one interval per row.
        """
        lcp = np.full(self.size + 1, limit, np.int32)
        lcp[[0, -1]] = 0
        low, high = np.array([0]), np.array([self.size])
        for depth in range(limit):
            low, high = self.extend(low, high)
            unvisited = lcp[high] == limit
            low, high = low[unvisited], high[unvisited]
            lcp[high] = depth
            if not len(high):
                break
        return lcp

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step: map disjoint row intervals to those of all one-symbol left extensions."""
        first_run = self.run_at[low]
        last_run = self.run_at[high - 1]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        lf_offsets = self.jumps[first_run[single_run]]
        run_counts = last_run[multi_run] - first_run[multi_run] + 1
        runs = concat_ranges(first_run[multi_run], run_counts)
        parents = np.repeat(multi_run, run_counts)
        starts = np.maximum(self.bounds[runs], low[parents]) + self.jumps[runs]
        order, starts = _sort_with_indices(
            starts, np.arange(len(runs)), self.size.bit_length()
        )
        runs, parents = runs[order], parents[order]
        group_offsets = run_offsets(parents, self.symbols[runs])
        runs = runs[group_offsets[1:] - 1]
        parents = parents[group_offsets[1:] - 1]
        ends = np.minimum(self.bounds[runs + 1], high[parents]) + self.jumps[runs]
        return np.concatenate(
            [low[single_run] + lf_offsets, starts[group_offsets[:-1]]]
        ), np.concatenate([high[single_run] + lf_offsets, ends])


def search_shard_bytes(min_length: int, shard: pa.RecordBatch) -> Spans:
    """Find the repeated byte substrings in a shard's segments."""
    texts = ByteBatch(shard["text"])
    return _repeats(texts.codes, texts.offsets, 256, min_length)


def prefilter_shard(min_length: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the candidate segments whose core (the bytes shared by all their windows) recurs under the same anchor."""
    texts = ByteBatch(shard["text"])
    group_offsets = run_offsets(shard["anchor"].to_numpy())
    group_bounds = texts.offsets[group_offsets]
    group_ids = offsets_to_sequence_ids(group_offsets)

    def is_repeated(start: int, end: int, group_start: int, group_end: int) -> bool:
        core = texts.data[start:end]
        return (
            texts.data.find(core, group_start, group_end) < start
            or texts.data.find(core, start + 1, group_end) >= 0
        )

    bounds = (
        texts.offsets[1:] - min_length,
        texts.offsets[:-1] + min_length,
        group_bounds[group_ids],
        group_bounds[group_ids + 1],
    )
    return shard.filter([is_repeated(*row) for row in np.column_stack(bounds).tolist()])


def _search_shard_words(min_words: int, shard: pa.RecordBatch) -> Spans:
    words = WordBatch(shard["text"])
    return _repeats(words.ids, words.offsets, len(words.vocabulary), min_words)


def _repeats(
    codes: np.ndarray, offsets: np.ndarray, alphabet_size: int, min_length: int
) -> Spans:
    """Find repeats in sequences of codes below `alphabet_size`. Unique sentinels keep matches within one sequence."""
    symbols = np.insert(
        codes.astype(np.int32), offsets[1:], alphabet_size + np.arange(len(offsets) - 1)
    )
    suffix_array = build_suffix_array(symbols)
    is_match = (
        BurrowsWheeler(symbols[suffix_array - 1]).common_prefixes(min_length)
        == min_length
    )
    starts = np.sort(suffix_array[is_match[:-1] | is_match[1:]])
    starts -= sequence_ids_at(offsets + np.arange(len(offsets)), starts)
    return Spans(offsets, starts, starts + min_length)


@checkpoint_result
def _find_byte_spans(
    docs: DataFrame, min_length: int, shard_bytes: int, crowd: int
) -> DataFrame:
    candidates = find_candidates(docs, ByteBatch, min_length, crowd)
    return find_repeated_spans(
        candidates,
        partial(search_shard_bytes, min_length),
        shard_bytes,
        partial(prefilter_shard, min_length),
    )


@checkpoint_result
def _find_word_spans(
    docs: DataFrame, min_words: int, shard_bytes: int, crowd: int
) -> DataFrame:
    candidates = find_candidates(
        docs, WordBatch, min_words, crowd, first_spread=min_words * 3 // 4
    )
    return find_repeated_spans(
        candidates, partial(_search_shard_words, min_words), shard_bytes
    )


@checkpoint_result
def _find_passages(
    docs: DataFrame, min_words: int, min_length: int, shard_bytes: int, crowd: int
) -> DataFrame:
    spans = _find_byte_spans(docs, min_length, shard_bytes, crowd)
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    extract_fn = partial(_extract_short_word_regions, min_words, min_length)
    regions = checkpoint_small(
        map_batches(texts, extract_fn, f"row {ROW_KEY_TYPE}, origin int, text binary")
    )
    if regions.isEmpty():
        return spans
    regions = regions.withColumn("doc_id", F.xxhash64("row", "origin"))
    joined = join_as_struct(
        regions,
        _find_byte_spans(regions, 2 * min_words - 1, shard_bytes, crowd),
        "found",
    )
    short_spans = joined.select("row", "origin", F.inline("found.spans"))
    short_spans = short_spans.select(
        "row",
        *((F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )
    all_spans = spans.select("row", F.inline("spans")).unionByName(short_spans)
    return compact_partitions(
        all_spans.groupBy("row").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )


def _extract_short_word_regions(
    min_words: int, min_length: int, texts: pa.RecordBatch
) -> Columns:
    """Extract the regions that cover every window of `min_words` words shorter than `min_length` bytes."""
    words = WordBatch(texts["text"])
    first_word = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    last_word = first_word + min_words - 1
    # A repeat may include as little as one byte each of its first and last words.
    is_short = words.starts[last_word] - words.ends[first_word] + 2 < min_length
    first_word = first_word[is_short]
    last_word = last_word[is_short]
    spans = Spans(words.source.offsets, words.starts[first_word], words.ends[last_word])
    return {
        "row": texts["row"].take(spans.owners),
        "origin": spans.local()[0],
        "text": words.source.excerpts(spans.starts, spans.ends),
    }


def _sort_with_indices(
    values: np.ndarray, indices: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort and the sorted values. Sorting packed 64-bit keys, if they fit, is several times faster."""
    index_bits = len(values).bit_length()
    if value_bits + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return order, values[order]
    keys = values << index_bits
    keys |= indices
    keys.sort()
    order = keys & (1 << index_bits) - 1
    keys >>= index_bits
    return order, keys


def _remove_byte_spans(
    whole_characters: bool, texts: pa.Array, found: pa.ListArray
) -> Columns:
    source = ByteBatch(texts)
    spans = Spans.from_column(source.offsets, found)
    for _ in range(
        _MAX_CONTINUATION_BYTES if whole_characters and len(spans.owners) else 0
    ):
        starts, ends = spans.starts, spans.ends
        starts_mid_char = (starts > source.offsets[spans.owners]) & (
            source.codes[starts] & 0xC0 == 0x80
        )
        ends_mid_char = (ends < source.offsets[spans.owners + 1]) & (
            source.codes.take(ends, mode="clip") & 0xC0 == 0x80
        )
        spans = Spans(source.offsets, starts - starts_mid_char, ends + ends_mid_char)
    n_bytes = np.diff(source.offsets)
    n_removed = spans.covered()
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": spans.to_column(),
        "kept_bytes": binary_array(
            source.codes[spans.outside()], lengths_to_offsets(n_bytes - n_removed)
        ),
    }


def _remove_and_report(
    whole_characters: bool, texts: pa.Array, found: pa.ListArray, passages: pa.ListArray
) -> Columns:
    # A text never has more words than bytes, so byte offsets also keep the word ranges of different texts disjoint.
    spans = Spans.from_column(ByteBatch(texts).offsets, passages)
    passage_columns = {
        "n_passage_words": spans.covered(),
        "passage_spans": spans.to_column(),
    }
    return {**_remove_byte_spans(whole_characters, texts, found), **passage_columns}
