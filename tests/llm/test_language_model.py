import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import queries
from deedbook.llm.arrays import lengths_to_offsets
from deedbook.llm.language_model import TokenBatch, score_texts, train_language_model
from deedbook.llm.markov import ForwardPass, HmmParameters, viterbi
from tests.llm.corpus import (
    assert_columns_pass_through,
    make_df,
    make_prose,
    with_edge_case_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCES = [[0], [1, 2, 3, 3, 0, 1, 2], [2, 2], [3, 0, 1, 1]]
MODEL = HmmParameters(
    *(np.random.default_rng(1).random(shape) for shape in (3, (3, 3), (3, 4)))
).normalised(0)


def paths(symbols):
    """Yield every hidden state path and its joint probability with the observed symbols."""
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(MODEL.transition[pair] for pair in pairwise(states))
        yield states, MODEL.initial[states[0]] * transition_prob * MODEL.emission[
            states, symbols
        ].prod()


def tokenize_text(text):
    return [*split_words(text, lower=True), ""]


@pytest.mark.parametrize("piece_length", [1, 3, 100])
def test_likelihoods_and_expected_counts_match_brute_force(piece_length):
    expected = HmmParameters(*map(np.zeros_like, MODEL))
    likelihoods = []
    for symbols in SEQUENCES:
        likelihoods.append(sum(prob for _, prob in paths(symbols)))
        for states, prob in paths(symbols):
            expected.initial[states[0]] += prob / likelihoods[-1]
            for matrix, pairs in (
                (expected.transition, pairwise(states)),
                (expected.emission, zip(states, symbols)),
            ):
                for pair in pairs:
                    matrix[pair] += prob / likelihoods[-1]
    forward = ForwardPass(
        MODEL,
        np.concatenate(SEQUENCES),
        lengths_to_offsets(list(map(len, SEQUENCES))),
        piece_length,
    )
    assert forward.log10_likelihoods() == pytest.approx(np.log10(likelihoods))
    for actual_counts, expected_counts in zip(forward.expected_counts(), expected):
        assert actual_counts == pytest.approx(expected_counts)


def test_viterbi_finds_most_likely_path():
    initial, transition, emission = map(np.log, MODEL)
    states = viterbi(
        initial,
        transition,
        emission[:, np.concatenate(SEQUENCES)],
        lengths_to_offsets([0, 1, 7, 0, 2, 4]),
    )
    assert states.tolist() == [
        state
        for symbols in SEQUENCES
        for state in max(paths(symbols), key=lambda path: path[1])[0]
    ]


def test_token_counts_and_base_scores_match_reference(spark, tmp_path):
    rows = with_edge_case_rows(
        [make_prose(seed, 50) for seed in range(60)]
        + [make_prose("long", 200_000), "y" * 100_000]
    )
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for (_, text), is_held_out in zip(rows, held_out)
        if not is_held_out
        for token in tokenize_text(text)
    )
    expected, total = [], counts.total()
    for (doc_id, text), is_held_out in zip(rows, held_out):
        frequencies = [counts[token] for token in tokenize_text(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                base_score,
            )
        )
    result = collect_rows(
        queries.language_model_scores(spark, write_tables(tmp_path, documents=rows))
    )
    assert_same_rows([row[:6] for row in result], expected)
    assert all(-math.inf < row[6] < 0 for row in result)


def test_scores_match_reference_forward_pass_for_broadcast_and_joined_tokens(
    spark, tiny_tasks
):
    train_rows = [
        (seed, make_prose(seed, 40, vocabulary=seed + 1)) for seed in range(40)
    ]
    model = train_language_model(
        make_df(spark, train_rows),
        states=3,
        iterations=2,
        symbol_tokens=5,
        broadcast_tokens=20,
    )
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    top_tokens = [token.decode() for token in model.head["token"].to_pylist()[:5]]

    def get_suffix_class(token):
        return TokenBatch(pa.array([token])).endings[0]

    def compute_score(text):
        initial, transition, emission = model.parameters
        state_probs, log_likelihood = initial, 0.0
        for token in tokenize_text(text):
            class_counts = [
                count
                for other, count in counts.items()
                if other not in top_tokens
                and get_suffix_class(other) == get_suffix_class(token)
            ]
            in_class_prob = (
                1
                if token in top_tokens
                else (counts[token] or len(class_counts) + 1)
                / (sum(class_counts) + len(class_counts) + 1)
            )
            joint = (
                state_probs
                * emission[
                    :,
                    (
                        256 + top_tokens.index(token)
                        if token in top_tokens
                        else get_suffix_class(token)
                    ),
                ]
                * in_class_prob
            )
            state_probs = joint / joint.sum() @ transition
            log_likelihood = log_likelihood + math.log10(joint.sum())
        return log_likelihood

    rows = [
        train_rows[30],
        train_rows[30],
        (30, "w1 unseen w1 w39"),
        (None, make_prose(1, 20, vocabulary=80)),
        (None, None),
    ]
    expected = [
        (
            doc_id,
            sum(token in counts for token in tokenize_text(text)),
            compute_score(text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(
            score_texts(make_df(spark, rows), model), "doc_id", "n_known", "score"
        ),
        expected,
    )


def test_learned_topics_generalize_to_unseen_text(spark):
    def make_topic_text(seed):
        return " ".join(
            f"{'ab'[seed % 2]}{word_id}"
            for word_id in random.Random(seed).choices(range(20), k=100)
        )

    model = train_language_model(
        make_df(spark, [(seed, make_topic_text(seed)) for seed in range(100)]), states=4
    )
    assert all(before < after for before, after in pairwise(model.log10_likelihoods))
    mixed_text = " ".join(
        word
        for pair in zip(make_topic_text(200).split()[:50], make_topic_text(201).split())
        for word in pair
    )
    single_topic, mixed_topic = (
        score_texts(make_df(spark, [(1, make_topic_text(200)), (2, mixed_text)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        single_topic.score > single_topic.base_score + 15
        and mixed_topic.score < mixed_topic.base_score
    )


def test_handles_empty_tables_and_extra_columns(spark):
    model = train_language_model(make_df(spark, []), iterations=1)
    assert score_texts(make_df(spark, []), model).isEmpty()
    docs = make_df(spark, [(1, "a b"), (2, None)])
    assert sorted(
        collect_rows(score_texts(docs, model), "n_tokens", "n_known", "base_score")
    ) == [(1, 0, 0.0), (3, 0, 0.0)]
    assert_columns_pass_through(lambda df: score_texts(df, model), docs)
