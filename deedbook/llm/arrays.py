"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus sequence offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_sequence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds `target_size` by at most one item."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


class Spans:
    """Merged half-open intervals over a batch of sequences. Positions are relative to the start of the batch."""

    def __init__(self, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        sequence_ids = sequence_ids_at(offsets, starts)
        runs = run_offsets(sequence_ids, np.cumsum(starts > np.roll(max_ends, 1)))
        self.offsets = offsets
        self.owners = sequence_ids[runs[:-1]]
        self.starts = starts[runs[:-1]]
        self.ends = max_ends[runs[1:] - 1]

    @classmethod
    def from_column(cls, offsets: np.ndarray, column: pa.ListArray) -> Spans:
        spans, span_offsets = flatten(column)
        base = offsets[offsets_to_sequence_ids(span_offsets)]
        return cls(
            offsets,
            base + spans.field("start").to_numpy(),
            base + spans.field("end").to_numpy(),
        )

    def union(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            self.offsets,
            np.concatenate([self.starts, starts]),
            np.concatenate([self.ends, ends]),
        )

    def covered(self) -> np.ndarray:
        """Return the number of covered positions in each sequence."""
        return sum_by_sequence(self.ends - self.starts, self._bounds())

    def outside(self) -> np.ndarray:
        """Return a boolean mask of the positions not covered by any span."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), self.offsets[-1:]]
        )
        return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    def local(self) -> tuple[np.ndarray, np.ndarray]:
        """Return span starts and ends relative to the start of their own sequence."""
        base = self.offsets[self.owners]
        return self.starts - base, self.ends - base

    def to_column(self) -> pa.ListArray:
        starts, ends = self.local()
        return list_array(self._bounds(), struct_array(start=starts, end=ends))

    def _bounds(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(len(self.offsets)))
