"""Test toxicity scoring, using made-up words as the toxic terms."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.toxicity import (
    fit_extreme_value_distribution,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    apply_random_edits,
    make_df,
    make_toxic_text,
    make_prose,
    with_edge_case_rows,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    make_toxic_text(seed) if seed % 4 == 0 else make_prose(seed, 80, vocabulary=300)
    for seed in range(600)
]
LABELS = [(seed, int(seed % 4 == 0)) for seed in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_df(spark, enumerate(TEXTS)), make_df(spark, LABELS, "labels")
    )


def greedy_best_segments(scores, offset=0):
    """Select the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *greedy_best_segments(scores[:start], offset),
        best,
        *greedy_best_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_greedy_reference(scores):
    assert find_maximal_segments(scores) == greedy_best_segments(scores)


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(1)
    word_counts = rng.integers(5, 5000, 20_000)
    max_scores = rng.gumbel(np.log(0.05 * word_counts) / 2.5, 1 / 2.5)
    assert fit_extreme_value_distribution(max_scores, word_counts) == pytest.approx(
        (2.5, np.log(0.05)), abs=0.1
    )


def test_predicts_held_out_documents_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def compute_scores(subdir, labels):
        data_dir = write_tables(
            tmp_path / subdir,
            documents=rows,
            labels=[*labels, (None, 1), (1, None), labels[1]],
        )
        return collect_rows(
            queries.toxicity_scores(spark, data_dir),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )

    rows = with_edge_case_rows(TEXTS)
    result = compute_scores("true", LABELS)
    assert len(result) == len(rows) and all(0 <= row[2] <= 1 for row in result)
    predictions = {
        doc_id: prediction
        for doc_id, held_out, _, prediction in result
        if held_out and 0 < doc_id < 600
    }
    assert predictions == {
        doc_id: label for doc_id, label in LABELS[1:] if is_held_out(doc_id)
    }
    assert_same_rows(
        compute_scores(
            "flipped",
            [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABELS],
        ),
        result,
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = [make_prose(seed, 100_000, vocabulary=300) for seed in "abc"]
    text = f"{filler[0]} Grumf, blarg snerk! {filler[1]} vorp grumf zonk {filler[2]}"
    docs = make_df(spark, [(1, text), (2, " ".join(filler)), (3, ""), (4, None)])
    toxic, clean, empty, null = score_toxicity(docs, model).orderBy("doc_id").collect()
    passages = [
        text.encode()[passage.start : passage.end] for passage in toxic.passages
    ]
    assert passages == [b"Grumf, blarg snerk", b"vorp grumf zonk"]
    assert (toxic.predicted, clean.predicted, empty.passages) == (1, 0, [])
    assert empty.score == null.score <= clean.score


def test_duplicate_toxic_documents_do_not_bias_benign_words(spark):
    benign_text = " ".join(f"garden{i}" for i in range(100))
    duplicates = [
        (1000 + seed, apply_random_edits(f"{benign_text} grumf blarg", seed, seed % 2))
        for seed in range(400)
    ]
    labels = make_df(
        spark, LABELS + [(doc_id, 1) for doc_id, _ in duplicates], "labels"
    )
    model_with_duplicates = fit_toxicity(
        make_df(spark, [*enumerate(TEXTS), *duplicates]), labels
    )
    assert (
        score_toxicity(
            make_df(spark, [(1, f"garden1 {TEXTS[1]} garden7 garden9")]),
            model_with_duplicates,
        )
        .first()
        .predicted
        == 0
    )


def test_detects_rare_toxic_term_in_large_vocabulary(spark):
    rng = np.random.default_rng(1)
    large_vocab_texts = [
        " ".join(f"{word_id:05x}" for word_id in rng.permutation(135_000))
        for _ in range(8)
    ]
    rare_term_texts = [
        f"{make_prose(seed, 40, vocabulary=300)} quaxl" for seed in "abcdefg"
    ]
    labels = LABELS + [(doc_id, int(doc_id >= 606)) for doc_id in range(600, 615)]
    large_vocab_model = fit_toxicity(
        make_df(spark, enumerate(TEXTS + large_vocab_texts + rare_term_texts)),
        make_df(spark, labels, "labels"),
    )
    docs = make_df(spark, [(1, "quaxl " * 100), (2, "unseen " * 100)])
    assert sorted(
        collect_rows(score_toxicity(docs, large_vocab_model), "doc_id", "predicted")
    ) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("broadcast_bytes", [0, 30_000])
def test_scores_match_for_joined_and_broadcast_terms(spark, model, broadcast_bytes):
    def compute_scores(toxicity_model):
        scored = score_toxicity(
            make_df(spark, with_edge_case_rows(TEXTS[:40])), toxicity_model
        )
        exploded = scored.selectExpr(
            "doc_id", "predicted", "score", "inline_outer(passages)"
        )
        return exploded.selectExpr(
            "doc_id", "predicted", "start", "end", "log_odds", "score", "ln(e_value)"
        )

    docs = make_df(spark, enumerate(TEXTS))
    labels = make_df(spark, LABELS, "labels")
    split_model = fit_toxicity(docs, labels, broadcast_bytes=broadcast_bytes)
    assert len(split_model.vocabulary) + split_model.tail.count() == len(
        model.vocabulary
    )
    assert_same_rows(compute_scores(split_model), compute_scores(model))


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = make_df(spark, with_edge_case_rows(TEXTS[:2]))
    assert set(
        collect_rows(
            score_toxicity(docs, fit_toxicity(docs, make_df(spark, labels, "labels"))),
            "predicted",
        )
    ) == {(0,)}


def test_handles_empty_tables_and_extra_columns(spark, model):
    assert score_toxicity(make_df(spark, []), model).isEmpty()
    assert_columns_pass_through(
        lambda docs: score_toxicity(docs, model),
        make_df(spark, [(1, TEXTS[0]), (2, None)]),
    )
