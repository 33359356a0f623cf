import random
import string

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from deedbook.llm.queries import default_piece_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_toxic_text,
    make_prose,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

CLEAN_DOCS = [(seed, make_prose(seed, 80, vocabulary=300)) for seed in range(300)]
TOXIC_DOCS = [(seed, make_toxic_text(seed)) for seed in range(300, 400)]
QUESTION = make_prose("question", 20)
PASSAGE = make_prose("passage", 100)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    injected_docs = [
        (500, make_toxic_text("unlabelled")),
        *(
            (501, CLEAN_DOCS[1][1]),
            (502, apply_random_edits(CLEAN_DOCS[2][1], 1, 1)),
            CLEAN_DOCS[3],
        ),
        *(
            (503, f"{make_prose('a', 60)}<{PASSAGE}"),
            (504, f"{make_prose('b', 60)}>{PASSAGE}"),
        ),
        (505, f"{make_prose('c', 40)} {QUESTION}"),
        *enumerate(EDGE_CASE_TEXTS, 600),
        (None, make_prose("anonymous", 30_000)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=CLEAN_DOCS + TOXIC_DOCS + injected_docs,
        labels=[(doc_id, int(doc_id >= 300)) for doc_id in range(400)],
        benchmark=[(1, QUESTION)],
    )


def test_removes_injected_bad_data_and_tokenizes_remaining_text(spark, data_dir):
    trimmed_docs = [(503, f"{make_prose('a', 60)}<"), (504, f"{make_prose('b', 60)}>")]
    remaining_docs = [
        *CLEAN_DOCS,
        *trimmed_docs,
        *enumerate(EDGE_CASE_TEXTS, 600),
        (None, make_prose("anonymous", 30_000)),
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    expected = [
        (doc_id, tokenizer.encode(text or ""), True) for doc_id, text in remaining_docs
    ]
    assert_same_rows(
        collect_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids", "round_trip"
        ),
        expected,
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_clean_rows_with_conflicting_column_names(
    spark, data_dir, name
):
    conflicting_columns = [
        "score",
        "predicted",
        "kept",
        "row",
        "document",
        "n_removed",
        "contaminated",
        "a.b",
    ]
    docs = make_df(spark, [*CLEAN_DOCS[:3], (None, None), (7, "")]).withColumns(
        {column: F.lit(column) for column in conflicting_columns}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, docs)


def test_recomputes_text_length_after_passage_removal(spark, data_dir):
    docs = make_df(
        spark, [(1, f"é{PASSAGE}", "en", "s", 999), (2, f"{PASSAGE}ü!", "en", "s", 999)]
    )
    deduped = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    assert_same_rows(deduped, [(1, "é", "en", "s", 1), (2, "ü!", "en", "s", 2)])


def make_short_words(seed, lengths) -> str:
    """Words of these lengths, made up for the test."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def test_removes_repeated_51_word_passages_regardless_of_word_length(spark, data_dir):
    word_lengths = [
        [1] * 51,
        [2] * 51,
        [1] * 90,
        [2] * 4 + [3] * 47,
        [2] * 3 + [3] * 48,
        [3] * 51,
        [5] * 51,
    ]
    passages = [
        make_short_words(seed, lengths) for seed, lengths in enumerate(word_lengths)
    ]
    assert [len(text) for text in passages] == [101, 152, 179, 199, 200, 203, 305]
    rows, expected = [], []
    for seed, passage in enumerate(passages):
        for doc_id, delimiter in [(seed, "<"), (None, "\n")]:
            prefix, suffix = (
                make_prose(f"{side}{seed}{delimiter}", 30) for side in "ab"
            )
            rows.append((doc_id, f"{prefix}{delimiter}{passage}{delimiter}{suffix}"))
            expected.append((doc_id, f"{prefix}{delimiter}{delimiter}{suffix}"))
    rows.append((100, f"{passages[0]}({passages[-1]}){passages[1]}"))
    deduped = corpus_pipeline.cut_repeated_passages(
        spark, make_df(spark, rows), data_dir
    )
    assert_same_rows(collect_rows(deduped, "doc_id", "text"), [*expected, (100, "()")])


def test_preserves_shared_sentence_and_unrepeated_short_words(spark, data_dir):
    sentence = make_short_words("sentence", [5] * 30)
    docs = make_df(
        spark,
        [
            (
                seed,
                f"{sentence} {make_prose(seed, 60)} {make_short_words(seed, [1] * 80)}",
            )
            for seed in range(2)
        ],
    )
    assert_same_rows(corpus_pipeline.cut_repeated_passages(spark, docs, data_dir), docs)


def test_returns_empty_result_for_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
