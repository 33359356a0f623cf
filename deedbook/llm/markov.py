"""Forward-backward and Viterbi algorithms for hidden Markov models over a batch of sequences (Rabiner, 1989).

Each time step is vectorised across all sequences. Arrays have one row per state and one column per observation.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from deedbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    sum_by_sequence,
)

# Longer sequences are split into chunks that are processed in parallel and chained exactly via transfer matrices.
CHUNK_LENGTH = 1024

_STEPS_BETWEEN_RESCALING = 4


class HmmParameters(NamedTuple):
    """Probabilities or expected counts, indexed by initial state, (state, next state) and (state, symbol)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalised(self, smoothing: float) -> HmmParameters:
        return HmmParameters(
            *(
                (param + smoothing) / (param + smoothing).sum(axis=-1, keepdims=True)
                for param in self
            )
        )


class PackedSequences:
    """Non-empty sequences packed in time-major order, longest first, so each time step is a contiguous slice."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        step_offsets = lengths_to_offsets(
            np.searchsorted(-lengths[self.order], -np.arange(lengths.max(initial=0)))
        )
        step_ids = offsets_to_sequence_ids(step_offsets)
        self.positions = (
            starts[self.order][np.arange(len(step_ids)) - step_offsets[step_ids]]
            + step_ids
        )
        self.steps = [
            (slice(start, end), end - start)
            for start, end in pairwise(step_offsets.tolist())
        ]
        self.last = step_offsets[lengths[self.order] - 1] + np.arange(len(lengths))


class ForwardPass:
    """The scaled forward algorithm over non-empty symbol sequences."""

    def __init__(
        self,
        model: HmmParameters,
        symbols: np.ndarray,
        offsets: np.ndarray,
        chunk_length: int = CHUNK_LENGTH,
    ):
        self.model, self.offsets = model, offsets
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // chunk_length))
        sequence_ids = offsets_to_sequence_ids(chunk_offsets)
        starts = (
            offsets[sequence_ids]
            + (np.arange(len(sequence_ids)) - chunk_offsets[sequence_ids])
            * chunk_length
        )
        lengths = np.minimum(chunk_length, offsets[sequence_ids + 1] - starts)
        self.continues = starts > offsets[sequence_ids]
        chained_chunks = np.flatnonzero(np.diff(chunk_offsets)[sequence_ids] > 1)
        self.transfers = dict(
            zip(
                chained_chunks,
                _transfer_matrices(
                    model, symbols, starts[chained_chunks], lengths[chained_chunks]
                ),
            )
        )
        initial_probs = np.tile(model.initial, (len(starts), 1))
        for chunk in np.flatnonzero(self.continues):
            initial_probs[chunk] = _normalize(
                initial_probs[chunk - 1] @ self.transfers[chunk - 1]
            )

        self.lanes = PackedSequences(starts, lengths)
        self.symbols = symbols[self.lanes.positions].astype(np.int64)
        self.filtered = np.empty((len(model.initial), len(symbols)))
        self.scales = np.empty(len(symbols))
        predicted = initial_probs[self.lanes.order].T
        for step, batch_size in self.lanes.steps:
            joint = predicted[:, :batch_size] * model.emission.take(
                self.symbols[step], axis=1
            )
            self.scales[step] = scale = joint.sum(axis=0)
            self.filtered[:, step] = filtered = joint / scale
            predicted = model.transition.T @ filtered

    def log10_likelihoods(self) -> np.ndarray:
        log_scales = np.empty_like(self.scales)
        log_scales[self.lanes.positions] = np.log10(self.scales)
        return sum_by_sequence(log_scales, self.offsets)

    def expected_counts(self) -> HmmParameters:
        """Run the backward pass and return the expected counts for one Baum-Welch iteration."""
        model, packed = self.model, self.lanes
        boundary_beta = np.ones((len(self.continues), len(model.initial)))
        for chunk in np.flatnonzero(self.continues)[::-1]:
            boundary_beta[chunk - 1] = _normalize(
                self.transfers[chunk] @ boundary_beta[chunk]
            )
        final_filtered = self.filtered[:, packed.last]
        beta = model.transition @ boundary_beta[packed.order].T
        beta /= (final_filtered * beta).sum(axis=0)
        posterior = np.empty_like(self.filtered)
        transition_weights = np.zeros_like(model.transition)
        weighted_beta = beta[:, :0]
        for step, batch_size in reversed(packed.steps):
            filtered = self.filtered[:, step]
            transition_weights += (
                filtered[:, : weighted_beta.shape[1]] @ weighted_beta.T
            )
            posterior[:, step] = filtered * beta[:, :batch_size]
            weighted_beta = (
                beta[:, :batch_size]
                * model.emission.take(self.symbols[step], axis=1)
                / self.scales[step]
            )
            beta[:, :batch_size] = model.transition @ weighted_beta
        inverse_order = np.argsort(packed.order)
        continuation_chunks = np.flatnonzero(self.continues)
        transition_weights += (
            final_filtered[:, inverse_order[continuation_chunks - 1]]
            @ weighted_beta[:, inverse_order[continuation_chunks]].T
        )
        return HmmParameters(
            posterior[:, inverse_order[~self.continues]].sum(axis=1),
            transition_weights * model.transition,
            np.stack(
                [
                    np.bincount(self.symbols, weights, model.emission.shape[1])
                    for weights in posterior
                ]
            ),
        )


def viterbi(
    log_initial: np.ndarray,
    log_transition: np.ndarray,
    log_emission: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Decode the most likely state path of each sequence from log probabilities. Ties go to the lower state index."""
    lengths = np.diff(offsets)
    packed = PackedSequences(offsets[:-1][lengths > 0], lengths[lengths > 0])
    scores = log_emission[:, packed.positions]
    incoming_scores = log_initial[:, None]
    for step, batch_size in packed.steps:
        scores[:, step] += incoming_scores[:, :batch_size]
        incoming_scores = (scores[:, None, step] + log_transition[:, :, None]).max(
            axis=0
        )
    states = np.empty(log_emission.shape[1], np.int64)
    next_states = np.empty(0, np.int64)
    for step, _ in reversed(packed.steps):
        scores[:, step][:, : len(next_states)] += log_transition[:, next_states]
        states[packed.positions[step]] = next_states = scores[:, step].argmax(axis=0)
    return states


def _transfer_matrices(
    model: HmmParameters, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return P(chunk symbols, state after the chunk | first state) for each chunk, up to a scale factor."""
    packed = PackedSequences(starts, lengths)
    symbols = symbols[packed.positions].astype(np.int64)
    products = np.repeat(np.eye(len(model.initial))[:, :, None], len(starts), axis=2)
    for step_index, (step, batch_size) in enumerate(packed.steps):
        joint = products[:, :, :batch_size] * model.emission.take(symbols[step], axis=1)
        if step_index % _STEPS_BETWEEN_RESCALING == 0:
            joint /= joint.sum(axis=(0, 1))
        np.matmul(model.transition.T, joint, out=products[:, :, :batch_size])
    return products.transpose(2, 0, 1)[np.argsort(packed.order)]


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / vector.sum()
