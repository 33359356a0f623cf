"""SentencePiece encoding and decoding through a weighted finite-state transducer.

The normaliser, vocabulary and byte fallback are compiled into a single transducer that is broadcast to executors.
Each text is composed with it on the fly, and the shortest path in the tropical semiring gives the token ids.

In a unigram model, the weight of a piece is its negated score. A BPE model has no such weights, but its encoding is
the only one in which every pair of adjacent pieces would also result from encoding that pair alone (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). A BPE piece therefore has zero weight after a compatible piece
and infinite weight otherwise, so the shortest path matches the SentencePiece library's ids exactly.
"""

from __future__ import annotations

import math
import re
import struct
from collections import defaultdict
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import flatten, list_array
from deedbook.llm.frames import Columns, with_arrow_columns, broadcast_model, text_bytes
from deedbook.llm.texts import ByteBatch, binary_array

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_SURFACE, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0
_TOKEN_ID_DTYPE = np.dtype("<i4")
_MAX_MODEL_BYTES = 64 << 20
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_WORD_BYTES = 48

# The input label of the arc that emits a piece and returns to the start state.
_EPSILON = ""


def load_transducer(model_path: str) -> Transducer:
    """Load and compile a model file. The file is read on the driver, so executors do not need a copy."""
    path = Path(model_path)
    if path.stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of more than {_MAX_MODEL_BYTES} bytes is too large to broadcast"
        )
    return Transducer(path.read_bytes())


def encode_texts(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Tokenize each text, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the input).

    Null and empty texts produce no ids, and no BOS or EOS tokens are added. The output depends only on the text, so
    duplicate rows get identical results. The round trip fails when normalisation is lossy, e.g. for a literal
    U+2581, which is treated as a space. Ties between unigram paths go to the one with the longer last piece.
    """
    schema = "n_tokens long, token_ids array<int>, round_trip boolean"
    return with_arrow_columns(
        docs,
        partial(_encode_batch, broadcast_model(docs.sparkSession, transducer)),
        schema,
        text_bytes(),
    )


def decode_tokens(
    df: DataFrame, transducer: Transducer, column: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids into a `decoded` text column.

    A null array is treated as empty, control tokens produce no text, and null or out-of-range ids decode as the
    unknown piece. Each byte that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    ids = F.col(column).cast("array<long>")
    return with_arrow_columns(
        df,
        partial(_decode_batch, broadcast_model(df.sparkSession, transducer)),
        "decoded string",
        ids,
    )


class Transducer:
    """A compiled unigram or BPE model with byte fallback. Each state is a dict from input character to next state."""

    def __init__(self, model_file: bytes):
        model = _parse_proto_fields(model_file)
        trainer, normaliser = (
            _parse_proto_settings(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER)
        )
        self.merges = trainer.get(_ALGORITHM, _UNIGRAM) == _BPE
        self.dummy_prefix = normaliser.get(_DUMMY_PREFIX, 1)
        self.collapse_spaces = normaliser.get(_COLLAPSE_SPACES, 1)
        self.start = {}
        self.ids = {}
        self.costs = {}
        self.byte_ids = {}
        surfaces = []
        for token_id, entry in enumerate(map(_parse_proto_settings, model[_PIECES])):
            piece, piece_type = entry[_SURFACE].decode(), entry.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                self.ids[piece], self.costs[piece] = (
                    token_id,
                    -struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                )
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = token_id
            elif piece_type == _UNKNOWN:
                surfaces.append(
                    trainer.get(_UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode())
                )
                self.unknown_id = token_id
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    "Models with user-defined or unused pieces are not supported"
                )
        if (
            trainer.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or len(self.byte_ids) < 256
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported"
            )
        if (
            normaliser.get(_CHARACTER_MAP)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "Only normalisers that keep characters and mark spaces before words are supported"
            )
        for piece, cost in self.costs.items():
            if not self.merges:
                self._add_path(piece, cost)
            elif self._history(piece)[-1][0] == piece:
                self._add_path(piece, 0.0)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.opens_word = np.isin(
            range(len(surfaces)),
            [self.ids[token] for token in self.ids if token[0] == _SPACE_MARKER],
        )
        self.fallback_weight = (
            0.0 if self.merges else max(self.costs.values()) + _FALLBACK_PENALTY
        )
        self.words_stand_alone = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self.ids
        )

    @cached_property
    def encode(self):
        """Return a function that encodes UTF-8 text as packed ids. Short words use a per-worker LRU cache."""
        cached_encode = lru_cache(_MAX_CACHE_ENTRIES)(self._shortest_path)
        return lambda utf8: (
            cached_encode(utf8)
            if len(utf8) <= _MAX_CACHED_WORD_BYTES
            else self._shortest_path(utf8)
        )

    @cached_property
    def may_follow(self):
        return lru_cache(_MAX_CACHE_ENTRIES)(
            partial(
                _is_stable_bpe_boundary,
                self.costs,
                lru_cache(_MAX_CACHE_ENTRIES)(self._history),
            )
        )

    def _add_path(self, piece: str, weight: float) -> None:
        state = self.start
        for character in piece:
            next_state = state.setdefault(character, {})
            # After composition with the normaliser, the space marker's arc also accepts a plain space.
            state[character.replace(_SPACE_MARKER, " ")] = state = next_state
        state[_EPSILON] = (piece, weight)

    def _shortest_path(self, utf8: bytes) -> bytes:
        """Return the packed ids on the shortest path, relaxing arcs by text position (a topological order)."""
        text = utf8.decode(errors="replace")
        is_bpe = self.merges
        may_follow = self.may_follow
        distance = [0.0] + [math.inf] * len(text)
        best_piece = [""] * (len(text) + 1)
        for start, character in enumerate(text):
            prefix_cost = distance[start]
            prev_piece = best_piece[start]
            state = self.start.get(character, {})
            if _EPSILON not in state:
                state = {
                    **state,
                    _EPSILON: (
                        character.replace(" ", _SPACE_MARKER),
                        self.fallback_weight,
                    ),
                }
            for end in range(start + 1, len(text) + 1):
                if (arc := state.get(_EPSILON)) and prefix_cost + arc[1] < distance[
                    end
                ]:
                    if not (is_bpe and prev_piece) or may_follow(prev_piece, arc[0]):
                        distance[end], best_piece[end] = prefix_cost + arc[1], arc[0]
                if end == len(text) or not (state := state.get(text[end])):
                    break
        ids, end = [], len(text)
        while end:
            piece = best_piece[end]
            ids += (
                [self.ids[piece]]
                if piece in self.ids
                else [self.byte_ids[byte] for byte in piece.encode()[::-1]]
            )
            end -= len(piece)
        return struct.pack(f"<{len(ids)}i", *ids[::-1])

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge cost) for each step of applying BPE merges to a piece."""
        symbols, steps = list(piece), []
        while True:
            costs = [
                self.costs.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], min_cost := min(costs, default=math.inf))
            )
            if min_cost == math.inf:
                return steps
            idx = costs.index(min_cost)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _is_stable_bpe_boundary(
    costs: dict[str, float], history, left: str, right: str
) -> bool:
    """Return True if BPE never merges across the boundary between two pieces. Ties go to the leftmost merge."""
    left_steps = iter(history(left))
    right_steps = iter(history(right))
    (_, left_edge, left_cost), (right_edge, _, right_cost) = next(left_steps), next(
        right_steps
    )
    while True:
        boundary_cost = costs.get(left_edge + right_edge, math.inf)
        if boundary_cost < left_cost and boundary_cost <= right_cost:
            return False
        if left_cost == right_cost == math.inf:
            return True
        if left_cost <= right_cost:
            _, left_edge, left_cost = next(left_steps)
        else:
            right_edge, _, right_cost = next(right_steps)


def _encode_batch(shipped: Broadcast, texts: pa.Array) -> Columns:
    """Encode a batch of texts. If no piece spans a word and the spaces after it, encode each distinct word once."""
    transducer, normalised = shipped.value, texts
    if transducer.collapse_spaces:
        normalised = pc.replace_substring_regex(
            pc.replace_substring_regex(normalised, " +", " "), "^ | $", ""
        )
    if transducer.dummy_prefix:
        normalised = pc.if_else(
            pc.equal(pc.binary_length(normalised), 0),
            normalised,
            pc.binary_replace_slice(normalised, 0, 0, " "),
        )
    source = ByteBatch(normalised)
    boundaries = np.zeros(len(source.codes) + 1, bool)
    if transducer.words_stand_alone:
        is_space = source.codes == ord(" ")
        boundaries[1:-1] = (
            is_space[1:]
            & ~is_space[:-1]
            & (source.codes[:-1] != _SPACE_MARKER.encode()[-1])
        )
    boundaries[source.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = binary_array(source.data, boundaries).dictionary_encode()
    encoded_words = pa.array(
        list(map(transducer.encode, words.dictionary.to_numpy(zero_copy_only=False))),
        pa.large_binary(),
    )
    packed = ByteBatch(encoded_words.take(words.indices))
    ids = packed.codes.view(_TOKEN_ID_DTYPE)
    offsets = (
        packed.offsets[np.searchsorted(boundaries, source.offsets)]
        // _TOKEN_ID_DTYPE.itemsize
    )
    round_trip = pc.equal(_ids_to_bytes(transducer, ids, offsets), texts)
    return {
        "n_tokens": np.diff(offsets),
        "token_ids": list_array(offsets, ids),
        "round_trip": round_trip,
    }


def _decode_batch(shipped: Broadcast, token_ids: pa.ListArray) -> Columns:
    transducer, (ids, offsets) = shipped.value, flatten(token_ids)
    ids = ids.fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(transducer.surfaces)), ids, transducer.unknown_id
    )
    # A control token terminates a byte sequence, so replace a continuation byte after it with the invalid byte 0xFF.
    after_control = np.roll(
        pc.binary_length(transducer.surfaces).to_numpy()[ids] == 0, 1
    )
    is_continuation = np.isin(
        ids, [transducer.byte_ids[byte] for byte in range(0x80, 0xC0)]
    )
    ids[after_control & is_continuation] = transducer.byte_ids[0xFF]
    texts = (
        raw.decode(errors="surrogateescape")
        for raw in _ids_to_bytes(transducer, ids, offsets).to_pylist()
    )
    return {
        "decoded": [
            re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
            for text in texts
        ]
    }


def _ids_to_bytes(
    transducer: Transducer, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert token ids back to bytes and strip the leading space added by the normaliser."""
    token_bytes = ByteBatch(transducer.surfaces.take(ids))
    texts = binary_array(token_bytes.data, token_bytes.offsets[offsets])
    if not transducer.dummy_prefix or not len(ids):
        return texts
    first_nonempty_ids = ids.take(
        np.searchsorted(token_bytes.offsets, token_bytes.offsets[offsets[:-1]], "right")
        - 1,
        mode="clip",
    )
    return pc.if_else(
        transducer.opens_word[first_nonempty_ids],
        pc.binary_replace_slice(texts, 0, 1, ""),
        texts,
    )


def _parse_proto_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _parse_proto_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        pos += 1
        return (
            message[pos - 1]
            if message[pos - 1] < 0x80
            else message[pos - 1] - 0x80 + (read_varint() << 7)
        )

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields
