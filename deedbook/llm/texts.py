"""Flat byte-level and word-level array representations of a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class ByteBatch:
    """Concatenated non-null texts: `codes` has one element per byte, and `offsets` delimits the texts."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        self.data = (
            data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
        )
        self.offsets = offsets - offsets[0]
        self.codes = np.frombuffer(self.data, np.uint8)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


class WordBatch:
    """Concatenated tokenized texts: `codes` has one hash per word, and `offsets` delimits the texts.

    `starts` and `ends` are each word's byte offsets in `source`. `fold_case` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        self.source = ByteBatch(texts)
        in_word = np.frombuffer(
            self.source.data.translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.source.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.source.offsets)
        self.counts = np.diff(self.offsets)
        word_bytes = self.source.data.translate(
            bytes(range(256)).lower() if fold_case else None, separators
        )
        self.spellings = binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's index in `vocabulary`."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def codes(self) -> np.ndarray:
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_sequence_ids(self.offsets)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given vocabulary, or `len(vocabulary)` for out-of-vocabulary words."""
        indices = pc.index_in(
            self.vocabulary, vocabulary.cast(pa.large_binary())
        ).fill_null(len(vocabulary))
        return indices.to_numpy().astype(np.int64)[self.ids]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the source text of each word range. Ranges must be non-empty."""
        return self.source.excerpts(self.starts[starts], self.ends[ends - 1])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each sliding window of `width` words. A shorter non-empty text yields one."""
        window_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return concat_ranges(self.offsets[:-1], window_counts), np.repeat(
            np.minimum(self.counts, width), window_counts
        )

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and 64-bit hash of each window from `windows`."""
        starts, lengths = self.windows(width)
        hashes = np.zeros(len(starts), np.uint64)
        for step in range(width):
            hashes = hashes * GOLDEN_RATIO_64 + self.codes.take(
                starts + step, mode="clip"
            ) * (step < lengths)
        return starts, mix64(hashes)
