"""Parse plain-text transcripts into role-labelled turns and render them in a canonical chat format.

Parsing uses a hidden Markov model (HMM). Each line's hidden state is its role and whether it starts or continues a
turn. The observations are the line's candidate speaker marker, if any, and a few other line features. Parameters are
estimated from counts over labelled transcripts. Viterbi decoding then resolves ambiguities that need context, such as
the role of an unknown speaker or whether "Note:" is a speaker marker at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import lengths_to_offsets
from deedbook.llm.frames import (
    Columns,
    with_arrow_columns,
    map_batches,
    collect_most_frequent,
    broadcast_model,
    checkpoint_small,
    text_bytes,
)
from deedbook.llm.markov import viterbi
from deedbook.sources.scratch import scratch_scope

ROLES = ("user", "assistant", "system")

# Matches "Name:", "### Name:", "**Name**:", "[Name]", "<Name>" or "<|name|>", with an optional leading timestamp.
_TURN_MARKER_PATTERN = re.compile(
    r" {0,3}(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?P<open>#{1,4} ?|\*\*|\[|<\|?|)"
    r"(?P<name>[^\W\d]\w{0,19}(?: \w{1,20})?)(?P<close>:\*\*|\*\*:|\|>|\]:?|>|:)(?: |$)"
)
_LINE_BREAK_PATTERN = re.compile(r"\r\n|\r|\n")
_FEATURES = ("speaker", "marker", "length", "ending", "gap")

# Interpolation weight of the distribution pooled over all states, so that unseen values favour no state.
_SMOOTHING_WEIGHT = 0.01

# Transitions are counted as a pseudo-feature with this id, whose value is the previous state.
_PREVIOUS_STATE = -1


class TranscriptModel(NamedTuple):
    """HMM log probabilities. State r continues a turn of role r, and state r + len(roles) starts one."""

    roles: tuple[str, ...]
    initial: np.ndarray
    transition: np.ndarray
    emissions: list[tuple[dict[str, int], np.ndarray]]
    """Per feature, a vocabulary and a (state, value) matrix whose last column is for out-of-vocabulary values."""


class _LineFeatures(NamedTuple):
    text: str
    without_marker: str
    features: tuple[str, ...]


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES, max_values: int = 20_000
) -> TranscriptModel:
    """Fit the HMM from state and feature counts over transcripts with `text` and `turn_starts`.

    `turn_starts` is an array of (line, role), with 0-based line numbers. Transcripts with no turns, or with a role
    that is null or not in `roles`, are skipped. The `max_values` most frequent feature values are kept, and the rest
    share one out-of-vocabulary bucket per feature. A model fitted on no data parses each text as a single turn of
    the first role.
    """
    n_states = 2 * len(roles)
    with scratch_scope(labelled_df.sparkSession):
        transcripts = labelled_df.select(text_bytes().alias("text"), "turn_starts")
        counts_df = map_batches(
            transcripts,
            partial(_count_features, tuple(roles)),
            "feature int, value string, state int, n long",
        )
        counts_by_state = F.array(
            *(
                F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0))
                for state in range(n_states)
            )
        )
        counts_df = counts_df.groupBy("feature", "value").agg(
            F.sum("n").alias("count"), counts_by_state.alias("states")
        )
        checkpointed_df = checkpoint_small(counts_df)
        transition_rows = checkpointed_df.filter(
            F.col("feature") == _PREVIOUS_STATE
        ).collect()
        vocab_rows = collect_most_frequent(
            checkpointed_df.filter(f"feature != {_PREVIOUS_STATE} AND count > 1"),
            max_values,
        ).to_pylist()
        state_totals = (
            checkpointed_df.filter("feature = 0")
            .agg(*(F.sum(F.col("states")[state]) for state in range(n_states)))
            .first()
        )

    transitions = np.zeros((n_states + 1, n_states))
    for transition_row in transition_rows:
        transitions[int(transition_row.value)] = transition_row.states
    transitions = _smoothed_log_probs(transitions)
    # Mask invalid transitions: a line can only continue the previous line's role, and the first line must start a turn.
    transitions[:, : len(roles)][
        np.vstack([np.eye(len(roles))] * 2 + [np.zeros(len(roles))]) == 0
    ] = -np.inf

    emissions = []
    for feature in range(len(_FEATURES)):
        feature_rows = [row for row in vocab_rows if row["feature"] == feature]
        counts = (
            np.array([row["states"] for row in feature_rows]).reshape(-1, n_states).T
        )
        counts = np.column_stack(
            [
                counts,
                np.array([total or 0 for total in state_totals]) - counts.sum(axis=1),
            ]
        )
        emissions.append(
            (
                {row["value"]: i for i, row in enumerate(feature_rows)},
                _smoothed_log_probs(counts),
            )
        )
    return TranscriptModel(tuple(roles), transitions[-1], transitions[:-1], emissions)


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse the `text` column and add `turns`, an array of (role, text).

    Only turn-start markers and the whitespace around each turn are removed, and line breaks are normalized to LF.
    Null or blank text yields no turns. Ties between equally likely parses favour the earlier role and the longer turn.
    """
    parse_fn = partial(_parse_batch, broadcast_model(transcripts.sparkSession, model))
    return with_arrow_columns(
        transcripts,
        parse_fn,
        "turns array<struct<role: string, text: string>>",
        text_bytes(),
    )


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML. Control tokens in the text have their pipes removed to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return F.concat_ws(
            "",
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    state_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled_counts = counts.sum(axis=0) + 1
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * state_probs
        + _SMOOTHING_WEIGHT * pooled_counts / pooled_counts.sum()
    )


def _featurize_lines(transcript: bytes) -> Iterator[tuple[int, _LineFeatures]]:
    """Yield (line number, features) for each line, skipping leading blank lines."""
    first_style = None
    recent_speakers = ["", ""]
    in_code_block = False
    prev_line = None
    for line_number, text in enumerate(
        _LINE_BREAK_PATTERN.split(transcript.decode(errors="replace"))
    ):
        if prev_line is None and not text.strip():
            continue
        speaker, marker, body = "", "", text
        if not in_code_block and (match := _TURN_MARKER_PATTERN.match(text)):
            speaker = match["name"].lower()
            style = match.group("open", "close")
            body = text[match.end() :]
            first_style = first_style or style
            marker = f"{style == first_style} {recent_speakers.index(speaker) if speaker in recent_speakers else 'new'}"
            recent_speakers = [speaker, recent_speakers[0]]
        in_code_block ^= body.startswith("```") and body.count("```") == 1
        last_char = body.rstrip()[-1:]
        shape_features = (
            str(len(body).bit_length()),
            "a" if last_char.isalnum() else last_char,
            str(not (prev_line or "").strip()),
        )
        yield line_number, _LineFeatures(text, body, (speaker, marker, *shape_features))
        prev_line = text


def _count_features(roles: tuple[str, ...], transcripts: pa.RecordBatch) -> Columns:
    counts = Counter()
    for text, turn_starts in zip(
        transcripts["text"].to_pylist(), transcripts["turn_starts"].to_pylist()
    ):
        role_by_line = {
            turn["line"]: turn["role"] for turn in turn_starts or [] if turn
        }
        if not set(role_by_line.values()) <= set(roles):
            continue
        prev_state = start_state = 2 * len(roles)
        for line_number, line in _featurize_lines(text):
            if line_number in role_by_line or prev_state != start_state:
                state = (
                    len(roles) + roles.index(role_by_line[line_number])
                    if line_number in role_by_line
                    else prev_state % len(roles)
                )
                counts.update(
                    (feature, value, state)
                    for feature, value in enumerate(line.features)
                )
                counts[_PREVIOUS_STATE, str(prev_state), state] += 1
                prev_state = state
    key_columns = {
        name: [key[i] for key in counts]
        for i, name in enumerate(("feature", "value", "state"))
    }
    return key_columns | {"n": list(counts.values())}


def _parse_batch(shipped: Broadcast, texts: pa.Array) -> Columns:
    model: TranscriptModel = shipped.value
    transcripts = [
        [line for _, line in _featurize_lines(text)] for text in texts.to_pylist()
    ]
    lines = [line for transcript in transcripts for line in transcript]
    offsets = lengths_to_offsets([len(transcript) for transcript in transcripts])
    emission_log_probs = sum(
        log_probs[:, [vocab.get(line.features[feature], -1) for line in lines]]
        for feature, (vocab, log_probs) in enumerate(model.emissions)
    )
    is_turn_start, roles = np.divmod(
        viterbi(model.initial, model.transition, emission_log_probs, offsets),
        len(model.roles),
    )

    def build_turn(start: int, end: int) -> tuple[str, str]:
        body = [
            lines[start].without_marker,
            *(line.text for line in lines[start + 1 : end]),
        ]
        return model.roles[roles[start]], "\n".join(body).strip()

    turn_bounds = (
        [*(low + np.flatnonzero(is_turn_start[low:high])), high]
        for low, high in pairwise(offsets)
    )
    return {
        "turns": [
            [build_turn(*pair) for pair in pairwise(bounds)] for bounds in turn_bounds
        ]
    }
