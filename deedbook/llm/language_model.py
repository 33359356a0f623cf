"""Text scoring with a hidden Markov language model trained on the full corpus.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. Each hidden state emits a
*symbol*: either one of the most frequent tokens or a suffix-based class of the remaining ones. Within a class, tokens
have Witten-Bell probabilities, which reserve mass for unseen tokens. This keeps the number of parameters per state
small while giving every corpus token its own probability. Token counts remain a distributed table: a bounded head of
frequent tokens is broadcast and the long tail is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import mix64, offsets_to_sequence_ids, sum_by_sequence
from deedbook.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    with_arrow_columns,
    join_as_struct,
    map_batches,
    map_partitions,
    collect_most_frequent,
    row_key,
    broadcast_model,
    unique_column_name,
    checkpoint,
    checkpoint_small,
    text_bytes,
)
from deedbook.llm.markov import ForwardPass, HmmParameters
from deedbook.llm.texts import ByteBatch, WordBatch, binary_array
from deedbook.sources.scratch import scratch_scope

_NUM_TOKEN_CLASSES = 256
_SYMBOL_DTYPE = np.dtype("<u2")
_SMOOTHING = 0.01
_MAX_BROADCAST_TOKEN_BYTES = 64

# Sized so the forward and backward passes process about half a million tokens per batch.
_TEXT_CHUNK_BYTES = 3 << 20
_SYMBOL_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    """(token, ending, count) of all training tokens. The end token is the empty one."""
    head: pa.Table
    """The most frequent of them in descending order. The first few are symbols themselves."""
    train_tokens: int
    distinct_tokens: int
    class_tokens: np.ndarray
    class_types: np.ndarray
    parameters: HmmParameters
    log10_likelihoods: list[float]
    """Of the training symbols, before each iteration."""


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    symbol_tokens: int = 2048,
    broadcast_tokens: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in `docs` and train the HMM with Baum-Welch on the full text of every document.

    Each iteration accumulates expected counts per partition and sums them in Spark. A null text contributes only the
    end token. Duplicate rows are each counted. Empty input produces a uniform model with an empty vocabulary.
    """
    if not 0 <= symbol_tokens <= np.iinfo(_SYMBOL_DTYPE).max - _NUM_TOKEN_CLASSES:
        raise ValueError(
            f"Between 0 and {np.iinfo(_SYMBOL_DTYPE).max - _NUM_TOKEN_CLASSES} tokens can be symbols"
        )
    texts = docs.select(text_bytes().alias("text"))
    batch_counts_df = map_batches(
        texts, _count_tokens, "token binary, ending int, count long", _TEXT_CHUNK_BYTES
    )
    counts_df = checkpoint_small(
        batch_counts_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    head = collect_most_frequent(
        counts_df.filter(F.length("token") <= _MAX_BROADCAST_TOKEN_BYTES),
        broadcast_tokens,
    )
    head = head.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()

    class_tokens, class_types = np.zeros((2, _NUM_TOKEN_CLASSES), np.int64)
    for suffix_class, n_tokens, n_types in (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_tokens[suffix_class], class_types[suffix_class] = n_tokens, n_types
    totals = int(class_tokens.sum()), int(class_types.sum())
    symbol_vocab = head.take(np.arange(min(symbol_tokens, len(head))))
    np.subtract.at(
        class_tokens,
        symbol_vocab["ending"].to_numpy(),
        symbol_vocab["count"].to_numpy(),
    )
    np.subtract.at(class_types, symbol_vocab["ending"].to_numpy(), 1)

    parameters = _init_parameters(
        np.concatenate([class_tokens, symbol_vocab["count"].to_numpy()]), states, seed
    )
    log_likelihoods = []
    with scratch_scope(docs.sparkSession):
        encoded_df = checkpoint(
            map_batches(
                texts,
                partial(_encode_symbols, symbol_vocab["token"].combine_chunks()),
                "symbols binary",
            )
        )
        for _ in range(iterations):
            parameters, log_likelihood = _baum_welch_step(encoded_df, parameters)
            log_likelihoods.append(log_likelihood)
    return LanguageModel(
        counts_df, head, *totals, class_tokens, class_types, parameters, log_likelihoods
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score`, the exact log10 probability of each full text, marginalised over all state paths.

    Also adds `n_tokens`; `n_known`, the number of tokens seen in training; per-token `perplexity`; and `base_score`,
    the log10 probability under a unigram model with add-one smoothing. A null or empty text is scored as the end token
    alone. Identical texts get identical scores, even when their ids are null or duplicated.
    """
    model_broadcast = broadcast_model(
        docs.sparkSession,
        (model.head, model.class_tokens, model.class_types, model.parameters),
    )
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    schema = f"row {ROW_KEY_TYPE}, token binary, uses long, unseen_count long"
    term_freq = F.col("uses")
    train_count = F.col("count")
    tail_scores_df = (
        map_batches(
            texts,
            partial(_extract_tail_tokens, model_broadcast),
            schema,
            _TEXT_CHUNK_BYTES,
        )
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            # Use per-token means because duplicate rows share a key and each emit their own tokens.
            (
                F.sum(term_freq * train_count.isNotNull().cast("long"))
                / F.sum(term_freq)
            ).alias("known"),
            (
                F.sum(term_freq * F.log10(F.coalesce(train_count, F.lit(0)) + 1))
                / F.sum(term_freq)
            ).alias("base"),
            (
                F.sum(term_freq * F.log10(F.coalesce(train_count, "unseen_count")))
                / F.sum(term_freq)
            ).alias("score"),
        )
    )
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored_df = with_arrow_columns(
        docs,
        partial(_score_head_tokens, model_broadcast),
        schema,
        text_bytes(),
        chunk_bytes=_TEXT_CHUNK_BYTES,
    )
    tail_col = unique_column_name(docs, "tail")
    n_tail_tokens = F.col("n_tokens") - F.col("n_known")
    tail_known, tail_base, tail_score = (
        n_tail_tokens * F.coalesce(F.col(tail_col)[field], F.lit(0))
        for field in ("known", "base", "score")
    )
    base_denominator = math.log10(model.train_tokens + model.distinct_tokens + 1)
    totals = {
        "n_known": F.col("n_known") + F.round(tail_known).cast("long"),
        "base_score": F.col("base_score")
        + tail_base
        - F.col("n_tokens") * base_denominator,
        "score": F.col("score") + tail_score,
    }
    scored_df = (
        join_as_struct(scored_df, tail_scores_df, tail_col)
        .withColumns(totals)
        .drop(tail_col)
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class TokenBatch:
    """A tokenized batch of texts: `ids` index into `vocabulary`, and `offsets` mark the text boundaries."""

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts, fold_case=True)
        self.vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([b""], pa.large_binary())]
        )
        self.ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        self.offsets = words.offsets + np.arange(len(words.offsets))
        vocab_bytes = ByteBatch(words.vocabulary)
        last_indices = vocab_bytes.offsets[1:] - 1
        suffixes = vocab_bytes.codes[last_indices] + 256 * vocab_bytes.codes[
            last_indices - 1
        ].astype(np.uint64) * (np.diff(vocab_bytes.offsets) > 1)
        self.endings = np.append(
            1 + (mix64(suffixes) % np.uint64(_NUM_TOKEN_CLASSES - 1)).astype(np.int64),
            0,
        )

    def places_in(self, tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each vocabulary entry in `tokens`, or `len(tokens)` if it is missing."""
        return (
            pc.index_in(self.vocabulary, tokens.cast(pa.large_binary()))
            .fill_null(len(tokens))
            .to_numpy()
        )

    def symbols(self, indices: np.ndarray, symbol_tokens: int) -> np.ndarray:
        return np.where(
            indices < symbol_tokens, _NUM_TOKEN_CLASSES + indices, self.endings
        ).astype(_SYMBOL_DTYPE)[self.ids]


def _init_parameters(
    symbol_counts: np.ndarray, states: int, seed: int
) -> HmmParameters:
    """Initialise the HMM with a bias towards self-transitions and randomly perturbed emissions for each state."""
    rng = np.random.default_rng(seed)
    transition = 2 * np.eye(states) + rng.dirichlet(np.ones(states), states)
    emission = symbol_counts * rng.lognormal(size=(states, len(symbol_counts)))
    return HmmParameters(np.ones(states), transition, emission).normalised(_SMOOTHING)


def _baum_welch_step(
    encoded_df: DataFrame, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Return the updated parameters and the log10 likelihood under the input parameters.

    Only one value per parameter is collected to the driver.
    """
    param_offsets = np.cumsum([param.size for param in parameters])

    def accumulate_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        totals = np.zeros(param_offsets[-1] + 1)
        for batch in batches:
            symbol_bytes = ByteBatch(batch["symbols"])
            forward = ForwardPass(
                parameters,
                symbol_bytes.codes.view(_SYMBOL_DTYPE),
                symbol_bytes.offsets // _SYMBOL_DTYPE.itemsize,
            )
            totals += np.concatenate(
                [*forward.expected_counts(), np.log10(forward.scales).sum()], axis=None
            )
        yield {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}

    stats = map_partitions(
        encoded_df,
        accumulate_expected_counts,
        "cell int, total double",
        _SYMBOL_CHUNK_BYTES,
    )
    stats = stats.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    *flat_counts, [log_likelihood] = np.split(
        np.bincount(stats["cell"], stats["total"], param_offsets[-1] + 1), param_offsets
    )
    counts = HmmParameters(
        *(values.reshape(param.shape) for values, param in zip(flat_counts, parameters))
    )
    return counts.normalised(_SMOOTHING), float(log_likelihood)


def _count_tokens(texts: pa.RecordBatch) -> Columns:
    tokens = TokenBatch(texts["text"])
    return {
        "token": tokens.vocabulary,
        "ending": tokens.endings,
        "count": np.bincount(tokens.ids),
    }


def _encode_symbols(own_tokens: pa.Array, texts: pa.RecordBatch) -> Columns:
    tokens = TokenBatch(texts["text"])
    symbols = tokens.symbols(tokens.places_in(own_tokens), len(own_tokens))
    return {"symbols": binary_array(symbols, tokens.offsets * _SYMBOL_DTYPE.itemsize)}


def _score_head_tokens(shipped: Broadcast, texts: pa.Array) -> Columns:
    """Compute partial scores from the broadcast model, omitting the terms that need tail token counts."""
    head, class_tokens, class_types, parameters = shipped.value
    tokens = TokenBatch(texts)
    symbol_tokens = parameters.emission.shape[1] - _NUM_TOKEN_CLASSES
    head_indices = tokens.places_in(head["token"])
    counts = np.append(head["count"].to_numpy(), 0)[head_indices]
    in_class_log_probs = np.log10(
        np.maximum(counts, 1) / (class_tokens + class_types + 1)[tokens.endings]
    )
    in_class_log_probs[head_indices < symbol_tokens] = 0
    hmm_log_likelihoods = ForwardPass(
        parameters, tokens.symbols(head_indices, symbol_tokens), tokens.offsets
    ).log10_likelihoods()
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": sum_by_sequence((counts > 0)[tokens.ids], tokens.offsets),
        "base_score": sum_by_sequence(np.log10(counts + 1)[tokens.ids], tokens.offsets),
        "score": hmm_log_likelihoods
        + sum_by_sequence(in_class_log_probs[tokens.ids], tokens.offsets),
    }


def _extract_tail_tokens(shipped: Broadcast, texts: pa.RecordBatch) -> Columns:
    """Return each text's distinct tail tokens with their frequency and a fallback count for unseen tokens."""
    head, _, class_types, _ = shipped.value
    tokens = TokenBatch(texts["text"])
    is_tail = (tokens.places_in(head["token"]) == len(head))[tokens.ids]
    doc_token_keys, term_freqs = np.unique(
        (offsets_to_sequence_ids(tokens.offsets) * len(tokens.vocabulary) + tokens.ids)[
            is_tail
        ],
        return_counts=True,
    )
    doc_indices, token_ids = np.divmod(doc_token_keys, len(tokens.vocabulary))
    return {
        "row": texts["row"].take(doc_indices),
        "token": tokens.vocabulary.take(token_ids),
        "uses": term_freqs,
        "unseen_count": class_types[tokens.endings[token_ids]] + 1,
    }
