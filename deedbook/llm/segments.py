"""Co-locate identical windows of a corpus in bounded-size shards so that an index can find the duplicates.

A text is a sequence of *units*: bytes or words. A window's *anchor* is its minimizer, the substring selected by the
smallest hash as in winnowing (Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so
identical windows have identical anchors. Consecutive windows that share an anchor form a *segment*. Each window
belongs to exactly one segment, so only segments with the same anchor need to be compared. No repeat is missed, and:

- a segment whose anchor occurs only once is not indexed, and its text is never shuffled;
- identical segments are indexed once, with a count, so duplicates cannot skew a shard;
- an anchor with too many distinct segments has them re-split using longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    Spans,
    chunks,
    flatten,
    mix64,
    sequence_ids_at,
    offsets_to_sequence_ids,
    run_offsets,
)
from deedbook.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    with_arrow_columns,
    join_as_struct,
    compact_partitions,
    map_batches,
    map_partitions,
    row_key,
    unique_column_name,
    checkpoint,
    checkpoint_small,
    text_bytes,
)
from deedbook.llm.texts import ByteBatch, WordBatch
from deedbook.operators.joins import lookup_join

SplitType = type[ByteBatch] | type[WordBatch]

# `start` is the segment's offset in its document, and `origin` is the offset of the piece it was extracted from. For
# periodic text, one row represents several consecutive `copies`, and `end` is the end offset of the last one.
_SEGMENT_SCHEMA = f"row {ROW_KEY_TYPE}, origin int, start int, length int, end int, copies long, anchor long, digest binary"
_EXCERPT_SCHEMA = f"row {ROW_KEY_TYPE}, start int, copies long, anchor long, route string, text binary"

_REFINEMENT_FACTOR = 12
_STRIDE = 1 << 15


class RepeatCandidates(NamedTuple):
    """Segments that may contain repeated windows. Identical windows are always routed the same way."""

    copies: DataFrame
    """(row, start, end) of segments that are exact duplicates."""
    contested: DataFrame
    """(row, start, copies, anchor, text) of distinct segments that share an anchor with a different segment."""
    popular: DataFrame
    """Same schema as `contested`, for the most frequent anchors. These are excluded from the other two DataFrames."""


def find_candidates(
    docs: DataFrame,
    split: SplitType,
    window: int,
    crowd: int,
    popular_units: int = 0,
    first_spread: int | None = None,
) -> RepeatCandidates:
    """Split documents into segments and classify the repeat candidates.

    At most `crowd` contested segments share an anchor, and popular segments total at most `popular_units` units.
    `first_spread` is the initial number of candidate anchor positions per window and defaults to half the window.
    A larger spread gives fewer segments with shorter anchors.
    """
    if window < 1:
        raise ValueError("A window needs at least one unit")
    pieces = docs.select(
        row_key().alias("row"), F.lit(0).alias("origin"), text_bytes().alias("text")
    )
    duplicate_spans = []
    excerpts = [docs.sparkSession.createDataFrame([], _EXCERPT_SCHEMA).limit(0)]
    for level, spread in enumerate(_anchor_spread_levels(first_spread or window // 2)):
        segments = _filter_shared_anchors(
            checkpoint(
                map_batches(
                    pieces,
                    partial(_split_into_segments, split, window, spread),
                    _SEGMENT_SCHEMA,
                )
            )
        )
        distinct_segments = checkpoint_small(
            segments.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("row", "origin", "start", "length")).alias("first"),
            )
        )
        # A window-length anchor covers the whole segment, so distinct segments cannot share it and need no routing.
        routes = _route_anchors(
            distinct_segments if spread > 1 else distinct_segments.limit(0),
            crowd,
            window,
            0 if level else popular_units,
        )
        popular = F.broadcast(routes.filter("route = 'popular'").select("anchor"))
        duplicate_segments = distinct_segments.filter("copies > 1").join(
            popular, "anchor", "left_anti"
        )
        duplicate_spans.append(
            lookup_join(
                segments, duplicate_segments, ["digest"], "left_semi", "copies"
            ).select("row", "start", "end")
        )
        route_names = {row.route for row in routes.select("route").distinct().collect()}
        if route_names:
            excerpts.append(
                _fetch_segment_texts(
                    pieces,
                    lookup_join(distinct_segments, routes, ["anchor"], counted="kinds"),
                    split,
                )
            )
        if "crowded" not in route_names:
            break
        pieces = (
            excerpts[-1]
            .filter("route = 'crowded'")
            .select("row", F.col("start").alias("origin"), "text")
        )
    all_excerpts = reduce(DataFrame.unionByName, excerpts)
    contested, popular = (
        all_excerpts.filter(F.col("route") == route).drop("route")
        for route in ("contested", "popular")
    )
    return RepeatCandidates(
        reduce(DataFrame.unionByName, duplicate_spans), contested, popular
    )


def find_repeated_spans(
    candidates: RepeatCandidates,
    search: Callable[[pa.RecordBatch], Spans],
    shard_bytes: int,
    prefilter: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Run `search` on each shard of contested segments and return the repeated `spans` of each `row` that has any.

    If given, `prefilter` first drops segments that cannot contain a repeat, and the rest are repacked into full shards.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if prefilter:
            batches = filter(len, map(prefilter, iter_shards(batches, shard_bytes)))
        for shard in iter_shards(batches, shard_bytes):
            spans = search(shard)
            (starts, ends), segment_starts = (
                spans.local(),
                shard["start"].to_numpy()[spans.owners],
            )
            yield {
                "row": shard["row"].take(spans.owners),
                "start": segment_starts + starts,
                "end": segment_starts + ends,
            }

    by_anchor = candidates.contested.repartition("anchor").sortWithinPartitions(
        "anchor"
    )
    spans = map_partitions(
        by_anchor, search_partition, f"row {ROW_KEY_TYPE}, start int, end int"
    ).unionByName(candidates.copies)
    return compact_partitions(
        spans.groupBy("row").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )


def apply_spans(
    docs: DataFrame, spans: DataFrame, remove_fn: Callable[..., Columns], schema: str
) -> DataFrame:
    """Add the columns that `remove_fn` computes from each document's text and its spans from `find_repeated_spans`."""
    repeats_col = unique_column_name(docs, "repeats")
    joined = join_as_struct(docs, spans, repeats_col)
    return with_arrow_columns(
        joined,
        remove_fn,
        schema,
        text_bytes(),
        F.col(repeats_col)["spans"].cast(SPANS_TYPE),
    ).drop(repeats_col)


def iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into shards of about `shard_bytes`, never splitting an anchor across shards."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        [batch] = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        sizes = np.diff(ByteBatch(batch["text"]).offsets[group_offsets])
        *complete, last = (
            batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in chunks(sizes, shard_bytes)
        )
        yield from complete
        pending = [last]
    yield from pending


def _anchor_spread_levels(spread: int) -> Iterator[int]:
    """Yield the number of candidate anchor positions at each refinement level. Fewer positions mean longer anchors."""
    while spread > 1:
        yield spread
        spread //= _REFINEMENT_FACTOR
    yield 1


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = checkpoint_small(
        segments.groupBy("anchor").agg(F.sum("copies").alias("uses")).filter("uses > 1")
    )
    return checkpoint_small(
        lookup_join(segments, shared_anchors, ["anchor"], "left_semi", "uses")
    )


def _route_anchors(
    distinct_segments: DataFrame, crowd: int, window: int, popular_units: int
) -> DataFrame:
    """Assign a `route` to each anchor whose text is needed, skipping non-popular ones with only exact duplicates."""
    anchors = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("kinds"),
        F.min("copies").alias("rarest"),
        F.sum("copies").alias("uses"),
        F.sum("first.length").alias("units"),
    )
    route = F.when(
        F.col("rarest") == 1,
        F.when(F.col("kinds") > crowd, "crowded").otherwise("contested"),
    )
    if popular_units:
        anchors = checkpoint_small(anchors)
        ranked = anchors.filter(F.col("kinds") <= crowd).orderBy(
            F.desc(F.col("uses") / F.col("units")), "anchor"
        )
        top = ranked.limit(popular_units // window).toArrow()
        popular_anchors = top["anchor"].to_numpy()[
            np.cumsum(top["units"].to_numpy()) <= popular_units
        ]
        if len(popular_anchors):
            route = F.when(
                F.expr(f"anchor IN ({', '.join(map(str, popular_anchors))})"), "popular"
            ).otherwise(route)
    return checkpoint_small(
        anchors.select("anchor", "kinds", route.alias("route")).filter(
            "route IS NOT NULL"
        )
    )


def _fetch_segment_texts(
    pieces: DataFrame, routed_segments: DataFrame, split: SplitType
) -> DataFrame:
    """Extract the text of each routed segment from its source piece, deduplicating results from duplicate rows."""
    request = F.struct("first.start", "first.length", "copies", "anchor", "route")
    requests = routed_segments.groupBy("first.row", "first.origin").agg(
        F.sort_array(F.collect_list(request)).alias("requests")
    )
    excerpts = map_batches(
        pieces.join(checkpoint_small(requests), ["row", "origin"]),
        partial(_extract_excerpts, split),
        _EXCERPT_SCHEMA,
    )
    return checkpoint_small(excerpts.distinct())


def _extract_excerpts(split: SplitType, pieces: pa.RecordBatch) -> Columns:
    units = split(pieces["text"])
    requests, request_offsets = flatten(pieces["requests"])
    piece_indices = offsets_to_sequence_ids(request_offsets)
    starts = (
        units.offsets[piece_indices]
        + requests.field("start").to_numpy()
        - pieces["origin"].to_numpy()[piece_indices]
    )
    return {
        "row": pieces["row"].take(piece_indices),
        "text": units.excerpts(starts, starts + requests.field("length").to_numpy()),
        **{
            name: requests.field(name)
            for name in ("start", "copies", "anchor", "route")
        },
    }


def _split_into_segments(
    split: SplitType, window: int, spread: int, pieces: pa.RecordBatch
) -> Columns:
    units = split(pieces["text"])
    change_points, minimizers = _find_minimizers(units.codes, window, spread)
    starts = np.union1d(
        change_points, units.offsets[:-1][np.diff(units.offsets) >= window]
    )
    piece_ends = units.offsets[sequence_ids_at(units.offsets, starts) + 1]
    ends = np.minimum(
        np.append(starts[1:], len(units.codes))[: len(starts)] + window - 1, piece_ends
    )
    starts, ends = starts[ends - starts >= window], ends[ends - starts >= window]
    piece_indices = sequence_ids_at(units.offsets, starts)
    digests = np.array(
        _hash_ranges(xxhash.xxh3_128_digest, units.codes, starts, ends), object
    )
    runs = run_offsets(piece_indices, digests)
    first, last = runs[:-1], runs[1:] - 1
    anchor_starts = minimizers[
        np.searchsorted(change_points, starts[first], "right") - 1
    ]
    anchor_hashes = _hash_ranges(
        xxhash.xxh3_64_digest,
        units.codes,
        anchor_starts,
        anchor_starts + window - spread + 1,
    )
    shift = (pieces["origin"].to_numpy() - units.offsets[:-1])[piece_indices[first]]
    return {
        "row": pieces["row"].take(piece_indices[first]),
        "origin": pieces["origin"].take(piece_indices[first]),
        "start": starts[first] + shift,
        "length": (ends - starts)[first],
        "end": ends[last] + shift,
        "copies": np.diff(runs),
        "anchor": np.frombuffer(b"".join(anchor_hashes), np.int64),
        "digest": digests[first],
    }


def _find_minimizers(
    codes: np.ndarray, window: int, spread: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new positions, ignoring text boundaries.

    Each position is ranked by a hash of up to eight units of the anchor starting there. Ties go to the leftmost.
    """
    gram_steps = [step for step in (1, 2, 4) if 2 * step <= window - spread + 1]
    multipliers = mix64(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
    position_mask = np.uint64((1 << (_STRIDE + window).bit_length()) - 1)
    change_points = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    for base in range(0, len(codes) - window + 1, _STRIDE):
        keys = codes[base : base + _STRIDE + window - 1].astype(np.uint64)
        num_windows = len(keys) - window + 1
        for step, multiplier in zip(gram_steps, multipliers):
            keys = keys[:-step] * multiplier + keys[step:]
        keys = keys * GOLDEN_RATIO_64 & ~position_mask | np.arange(
            len(keys), dtype=np.uint64
        )
        width = 1
        while step := min(width, spread - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        run_starts = run_offsets(keys[:num_windows])[:-1]
        change_points.append(base + run_starts)
        minimizers.append(base + (keys[run_starts] & position_mask).astype(np.int64))
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)
    distinct = run_offsets(minimizers)[:-1]
    return change_points[distinct], minimizers[distinct]


def _hash_ranges(
    hash_fn: Callable, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    view = memoryview(codes)
    return [
        hash_fn(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
