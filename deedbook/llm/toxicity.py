"""Detect toxic passages as the maximal scoring segments of a text.

A word's score is its log-odds of appearing in a toxic rather than a clean document, averaged over the word and its
stem, minus a small penalty. A single scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text the best
segment score follows an extreme value distribution (Karlin and Altschul, 1990), which is fitted to the clean examples
and gives the E-value: the expected number of segments scoring at least as high in a clean text of the same length.
The significant passages are summed into an evidence score, which is calibrated by logistic regression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    flatten,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    run_offsets,
    struct_array,
)
from deedbook.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    with_arrow_columns,
    join_as_struct,
    map_batches,
    collect_most_frequent,
    row_key,
    broadcast_model,
    unique_column_name,
    checkpoint,
    checkpoint_small,
    text_bytes,
)
from deedbook.llm.texts import NON_ALPHANUMERIC, WordBatch
from deedbook.sources.scratch import new_scratch_path, scratch_scope

_RESULT_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, e_value: double>>"
_TAIL_TERM_TYPE = (
    "struct<word: binary, score: long, less_clean: long, less_toxic: long>"
)

# Word scores are fixed-point integers (thousandths of a nat), so sums do not depend on the rest of the batch.
_UNITS_PER_NAT = 1000

_MINHASH_COLUMNS = ("family_0", "family_1", "family_2")
_MINHASH_SHINGLE_WORDS = 5
_MIN_DOCUMENT_FREQUENCY = 2
_MAX_WORD_BYTES = 64
_STEM_BYTES = 5

# The maximum term length, plus 8 bytes each for its offset and three scores.
_BYTES_PER_BROADCAST_TERM = _MAX_WORD_BYTES + 4 * 8


class ExtremeValueDistribution(NamedTuple):
    """Null model: a clean text of n words averages n * exp(`log_density` - `decay` * s) segments scoring s or more."""

    decay: float
    log_density: float

    def surprise(self, nats: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score."""
        return self.decay * nats - self.log_density - np.log(np.maximum(word_counts, 1))


class ToxicityModel(NamedTuple):
    vocabulary: pa.Array
    word_scores: np.ndarray
    """One score per word or stem in the vocabulary, followed by the score for out-of-vocabulary terms."""
    law: ExtremeValueDistribution
    max_e_value: float
    calibration: tuple[float, float] = (0.0, 0.0)
    tail: DataFrame | None = None
    """Long-tail terms that do not fit in the broadcast `vocabulary`, with their full and leave-one-out scores."""


class Passages(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    nats: np.ndarray
    surprises: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    broadcast_bytes: int = 64 << 20,
    prior_strength: float = 30.0,
    toll: float = 0.5,
    max_e_value: float = 0.01,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled in `labels` (doc_id, toxic), sampled by id hash.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Exact and near duplicates
    are approximately deduplicated so that their ordinary words do not look toxic. The Dirichlet prior adds
    `prior_strength` pseudo-documents to each word, split in the class proportions of the corpus. `toll` is the per-word
    penalty in nats. Both calibration steps use leave-one-out scores. With no toxic examples, nothing is predicted toxic.

    Every word and stem that occurs in at least two examples gets a score; words over 64 bytes are represented by their
    stem only. The most frequent terms are broadcast, up to `broadcast_bytes`. The rest are stored in a table and joined
    to the texts, which costs a shuffle but does not affect the result.
    """
    tail = None
    tail_path = new_scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        batch_counts = map_batches(
            examples.drop("doc_id"),
            _count_document_frequencies,
            "word binary, count long, toxic long",
        )
        counts = checkpoint_small(
            batch_counts.groupBy("word").agg(
                F.sum("count").alias("count"), F.sum("toxic").alias("toxic")
            )
        )
        total_count, toxic_count = (
            value or 0 for value in counts.agg(F.sum("count"), F.sum("toxic")).first()
        )
        is_eligible = (F.col("count") >= _MIN_DOCUMENT_FREQUENCY) & (
            F.length("word") <= _MAX_WORD_BYTES
        )
        terms = counts.filter(is_eligible & F.lit(0 < toxic_count < total_count))
        head_terms = collect_most_frequent(
            terms, broadcast_bytes // _BYTES_PER_BROADCAST_TERM
        )
        in_toxic = np.append(head_terms["toxic"].to_numpy(), 0)
        in_clean = np.append(head_terms["count"].to_numpy(), 0) - in_toxic
        score_fn = partial(
            _compute_word_scores,
            (toxic_count + 1) / (total_count + 2),
            prior_strength,
            toll,
        )
        leave_one_out_scores = np.stack(
            [score_fn(in_toxic, in_clean - 1), score_fn(in_toxic - 1, in_clean)]
        )
        vocabulary = head_terms["word"].combine_chunks()
        model = ToxicityModel(
            vocabulary,
            score_fn(in_toxic, in_clean),
            ExtremeValueDistribution(1.0, 0.0),
            max_e_value,
        )
        tail_terms = (
            terms.filter(F.col("count") < pc.min(head_terms["count"]).as_py())
            if len(head_terms)
            else terms
        )
        if not tail_terms.isEmpty():
            map_batches(
                tail_terms, partial(_score_terms, score_fn), _TAIL_TERM_TYPE
            ).write.parquet(tail_path)
            tail = docs.sparkSession.read.parquet(tail_path)
        examples = _with_tail_terms(examples, model._replace(tail=tail), "tail").drop(
            "doc_id"
        )

        def score_leave_one_out(
            df: DataFrame, candidate: ToxicityModel
        ) -> dict[str, np.ndarray]:
            score_batch = partial(
                _score_examples,
                broadcast_model(docs.sparkSession, (candidate, leave_one_out_scores)),
            )
            table = map_batches(
                df, score_batch, "toxic int, words long, best double, evidence double"
            ).toArrow()
            return {name: table[name].to_numpy() for name in table.column_names}

        clean_results = score_leave_one_out(examples.filter("toxic = 0"), model)
        model = model._replace(
            law=fit_extreme_value_distribution(
                clean_results["best"], clean_results["words"]
            )
        )
        results = score_leave_one_out(examples, model)
    return model._replace(
        calibration=_fit_logistic(results["evidence"], results["toxic"]), tail=tail
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability of toxicity), `predicted` (1 if `score` >= 0.5) and the significant `passages`.

    Each passage has a half-open byte range, its log-odds and its E-value. Results depend only on the text, so duplicate
    rows score the same. A null or empty text has no passages and scores no higher than any other text.
    """
    score_fn = partial(
        _score_texts, broadcast_model(docs.sparkSession, model._replace(tail=None))
    )
    tail_col = unique_column_name(docs, "tail")
    scored = with_arrow_columns(
        _with_tail_terms(docs, model, tail_col),
        score_fn,
        _RESULT_SCHEMA,
        text_bytes(),
        F.col(tail_col),
    ).drop(tail_col)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_maximal_segments(scores: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return the start, end and sum of every maximal scoring segment, in linear time (Ruzzo-Tompa)."""
    candidates, total = [], 0
    for i, score in enumerate(scores):
        low, total = total, total + score
        if score <= 0:
            continue
        # Each candidate links to the nearest earlier one with a lower starting prefix sum, and merges if it ends higher.
        start, prev_index = i, len(candidates) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, prev_link = candidates[prev_index]
            if prev_low < low:
                if prev_high >= total:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_index:]
            prev_index = prev_link
        candidates.append((start, i + 1, low, total, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


def fit_extreme_value_distribution(
    best_scores: np.ndarray, word_counts: np.ndarray
) -> ExtremeValueDistribution:
    """Fit the best segment scores of clean texts by maximum likelihood, left-censored at the median.

    A pseudo-observation one nat above the median keeps the fit defined when the scores barely vary.
    """
    best_scores, word_counts = best_scores[word_counts > 0], np.append(
        word_counts[word_counts > 0], 1
    )
    median = float(np.median(best_scores)) if len(best_scores) else 0.0
    excess = np.append(np.maximum(best_scores - median, 0), 1.0)
    n_uncensored = np.count_nonzero(excess)
    decays = np.geomspace(0.05, 50, 400) * n_uncensored / excess.sum()
    densities = np.array(
        [
            n_uncensored / (word_counts * np.exp(-decay * excess)).sum()
            for decay in decays
        ]
    )
    best_index = np.argmax(
        n_uncensored * np.log(decays * densities) - decays * excess.sum()
    )
    return ExtremeValueDistribution(
        float(decays[best_index]),
        float(np.log(densities[best_index]) + decays[best_index] * median),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a sample of (doc_id, text, toxic) rows, deduplicated by MinHash within each label."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled = docs.select(
        "doc_id", row_key().alias("row"), text_bytes().alias("text")
    ).join(sampled_labels, "doc_id")
    sample = with_arrow_columns(
        labelled,
        _compute_minhashes,
        ", ".join(f"{name} long" for name in _MINHASH_COLUMNS),
        F.col("text"),
    )
    sample = checkpoint(sample.withColumn("number", F.monotonically_increasing_id()))
    deduped = sample.select("row", "toxic", *_MINHASH_COLUMNS, "number")
    for minhash_col in _MINHASH_COLUMNS:
        deduped = (
            deduped.groupBy("toxic", minhash_col)
            .agg(F.min(F.struct(*deduped.columns)).alias("first"))
            .select("first.*")
        )
    deduped = checkpoint(
        deduped.orderBy(F.xxhash64("row")).limit(limit).select("number")
    )
    return sample.join(F.broadcast(deduped), "number").select("doc_id", "text", "toxic")


def _tokenize(texts: pa.Array) -> WordBatch:
    return WordBatch(texts, NON_ALPHANUMERIC, fold_case=True)


def _build_terms(words: WordBatch) -> pa.Array:
    """Return the distinct words, then their stems (leading bytes, prefixed with a hyphen to avoid word collisions)."""
    stems = pc.binary_replace_slice(
        pc.binary_slice(words.vocabulary, 0, _STEM_BYTES), 0, 0, "-"
    )
    return pa.concat_arrays([words.vocabulary, stems])


def _lookup_term_indices(
    words: WordBatch, model: ToxicityModel, tail: pa.StructArray
) -> np.ndarray:
    """Return the score index of each word (row 0) and its stem (row 1). `tail` indices start after `word_scores`."""
    terms = _build_terms(words)
    oov_index = len(model.vocabulary)
    head_indices = pc.index_in(terms, model.vocabulary.cast(pa.large_binary()))
    tail_indices = pc.index_in(terms, tail.field("word").cast(pa.large_binary()))
    indices = pc.coalesce(head_indices, pc.add(tail_indices, oov_index + 1)).fill_null(
        oov_index
    )
    return indices.to_numpy().reshape(2, -1).take(words.ids, axis=1)


def _distinct_terms(words: WordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's distinct words and stems, and the distinct (text id, term id) pairs as two arrays."""
    terms = _build_terms(words).dictionary_encode()
    n_terms = len(terms.dictionary)
    pairs = np.sort(
        words.owners * n_terms
        + terms.indices.to_numpy().reshape(2, -1).take(words.ids, axis=1),
        axis=None,
    )
    return terms.dictionary, *np.divmod(pairs[run_offsets(pairs)[:-1]], max(n_terms, 1))


def _with_tail_terms(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    """Add `output_col`, an array of the `model.tail` rows whose term occurs in the text."""
    if model.tail is None:
        return docs.withColumn(
            output_col, F.lit(None).cast(f"array<{_TAIL_TERM_TYPE}>")
        )
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    extract_fn = partial(
        _extract_oov_terms, broadcast_model(docs.sparkSession, model.vocabulary)
    )
    matched_terms = map_batches(
        texts, extract_fn, f"row {ROW_KEY_TYPE}, word binary"
    ).join(model.tail, "word")
    terms_by_row = matched_terms.groupBy("row").agg(
        F.collect_set(F.struct(*model.tail.columns)).alias("terms")
    )
    return join_as_struct(docs, terms_by_row, output_col).withColumn(
        output_col, F.col(output_col)["terms"]
    )


def _extract_oov_terms(vocabulary: Broadcast, texts: pa.RecordBatch) -> Columns:
    terms, text_ids, term_ids = _distinct_terms(_tokenize(texts["text"]))
    is_oov = ~pc.is_in(terms, vocabulary.value.cast(pa.large_binary())).to_numpy(
        zero_copy_only=False
    )[term_ids]
    return {
        "row": texts["row"].take(text_ids[is_oov]),
        "word": terms.take(term_ids[is_oov]),
    }


def _compute_minhashes(texts: pa.Array) -> Columns:
    words = _tokenize(texts)
    starts, hashes = words.window_hashes(_MINHASH_SHINGLE_WORDS)
    text_ids = words.owners[starts]
    minhashes = {
        name: np.full(len(texts), np.iinfo(np.int64).max) for name in _MINHASH_COLUMNS
    }
    for values in minhashes.values():
        hashes = mix64(hashes)
        np.minimum.at(values, text_ids, hashes.view(np.int64))
    return minhashes


def _count_document_frequencies(examples: pa.RecordBatch) -> Columns:
    """Count the documents that contain each word or stem, both overall and among the toxic examples."""
    terms, text_ids, term_ids = _distinct_terms(_tokenize(examples["text"]))
    toxic_counts = np.bincount(
        term_ids[examples["toxic"].to_numpy()[text_ids] == 1], minlength=len(terms)
    )
    return {
        "word": terms,
        "count": np.bincount(term_ids, minlength=len(terms)),
        "toxic": toxic_counts,
    }


def _compute_word_scores(
    share: float,
    strength: float,
    toll: float,
    in_toxic: np.ndarray,
    in_clean: np.ndarray,
) -> np.ndarray:
    toxic_log_odds = np.log1p(np.maximum(in_toxic, 0) / (strength * share))
    clean_log_odds = np.log1p(np.maximum(in_clean, 0) / (strength * (1 - share)))
    return np.rint((toxic_log_odds - clean_log_odds - toll) * _UNITS_PER_NAT).astype(
        np.int64
    )


def _score_terms(
    scores: Callable[[np.ndarray, np.ndarray], np.ndarray], counts: pa.RecordBatch
) -> Columns:
    in_toxic = counts["toxic"].to_numpy()
    in_clean = counts["count"].to_numpy() - in_toxic
    return {
        "word": counts["word"],
        "score": scores(in_toxic, in_clean),
        "less_clean": scores(in_toxic, in_clean - 1),
        "less_toxic": scores(in_toxic - 1, in_clean),
    }


def _scan_passages(
    model: ToxicityModel, scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Passages]:
    """Return each text's best segment score in nats, each text's evidence, and all significant passages.

    A maximal segment lies within a run where the maximum sum ending at each word is positive, and cannot score above
    that run's peak. Only runs with a significant peak therefore need to be split into segments.
    """
    text_ids = offsets_to_sequence_ids(offsets)
    word_counts = np.diff(offsets)
    min_significance = -math.log(model.max_e_value)
    prefix_sums = lengths_to_offsets(scores)[:-1] - text_ids * (
        np.abs(scores).sum() + 1
    )
    max_suffix_sums = prefix_sums + scores - np.minimum.accumulate(prefix_sums)
    run_bounds = run_offsets(text_ids, max_suffix_sums > 0)
    peaks = np.maximum.reduceat(max_suffix_sums, run_bounds[:-1]) / _UNITS_PER_NAT
    run_text_ids = text_ids[run_bounds[:-1]]
    best_scores = np.full(len(word_counts), -np.inf)
    np.maximum.at(best_scores, run_text_ids, peaks)

    is_candidate = (peaks > 0) & (
        model.law.surprise(peaks, word_counts[run_text_ids]) >= min_significance
    )
    segments = [
        (run_start + start, run_start + end, total)
        for run_start, run_end in zip(
            run_bounds[:-1][is_candidate].tolist(),
            run_bounds[1:][is_candidate].tolist(),
        )
        for start, end, total in find_maximal_segments(
            scores[run_start:run_end].tolist()
        )
    ]
    starts, ends, totals = np.array(segments, np.int64).reshape(-1, 3).T
    nats = totals / _UNITS_PER_NAT
    significance = model.law.surprise(nats, word_counts[text_ids[starts]])
    passages = Passages(
        *(
            values[significance >= min_significance]
            for values in (text_ids[starts], starts, ends, nats, significance)
        )
    )

    # Texts with no significant passage are ranked by their best segment. Only texts with no words have zero evidence.
    best_segment_evidence = np.logaddexp(
        0, model.law.surprise(best_scores, word_counts)
    )
    evidence = np.maximum(
        best_segment_evidence,
        np.bincount(passages.owners, passages.surprises, len(word_counts)),
    )
    return best_scores, np.log1p(evidence), passages


def _score_examples(shipped: Broadcast, examples: pa.RecordBatch) -> Columns:
    (model, leave_one_out_scores), words, labels = (
        shipped.value,
        _tokenize(examples["text"]),
        examples["toxic"].to_numpy(),
    )
    tail, _ = flatten(examples["tail"])
    leave_one_out_scores = np.hstack(
        [
            leave_one_out_scores,
            [tail.field(name).to_numpy() for name in ("less_clean", "less_toxic")],
        ]
    )
    scores = (
        leave_one_out_scores[
            labels[words.owners], _lookup_term_indices(words, model, tail)
        ].sum(axis=0)
        // 2
    )
    best_scores, evidence, _ = _scan_passages(model, scores, words.offsets)
    return {
        "toxic": labels,
        "words": words.counts,
        "best": best_scores,
        "evidence": evidence,
    }


def _score_texts(shipped: Broadcast, texts: pa.Array, tails: pa.ListArray) -> Columns:
    model, words, (tail, _) = shipped.value, _tokenize(texts), flatten(tails)
    scores = np.append(model.word_scores, tail.field("score").to_numpy())
    _, evidence, passages = _scan_passages(
        model,
        scores[_lookup_term_indices(words, model, tail)].sum(axis=0) // 2,
        words.offsets,
    )
    text_starts = words.source.offsets[passages.owners]
    starts = words.starts[passages.starts] - text_starts
    ends = words.ends[passages.ends - 1] - text_starts
    passage_structs = struct_array(
        start=starts,
        end=ends,
        log_odds=passages.nats,
        e_value=np.exp(-passages.surprises),
    )
    intercept, slope = model.calibration
    return {
        "score": _sigmoid(intercept + slope * evidence),
        "passages": list_array(
            np.searchsorted(passages.owners, np.arange(len(texts) + 1)), passage_structs
        ),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. Targets are smoothed (Platt, 1999) as the classes may be separable."""
    n_positive = int(labels.sum())
    n_negative = int((1 - labels).sum())
    intercept_only = (math.log((n_positive + 0.5) / (n_negative + 1.5)), 0.0)
    if not n_positive or not n_negative:
        return intercept_only
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design @ weights)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return (float(weights[0]), float(weights[1])) if weights[1] > 0 else intercept_only
