import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.decontamination import WuManber, find_contamination
from tests.llm.corpus import (
    assert_columns_pass_through,
    make_df,
    make_prose,
    sha256,
    with_edge_case_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_matches(rows, items, ngram_size=10):
    """Yield (doc_id, word count, matched word count, item ids) using an exhaustive n-gram search."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, True, WORD_PATTERN)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = split_words(text, True, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids.update(
                        str(matched_id) for matched_id in ids if matched_id is not None
                    )
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


def test_contamination_matches_brute_force_search(spark, tmp_path):
    question = make_prose("q", 30)
    shared_text = make_prose("s", 10)
    null_id_text = make_prose("u", 12)
    items = [
        (2, question),
        (10, f"{shared_text} more"),
        (9, shared_text),
        (9, shared_text),
        (None, null_id_text),
        (3, "Red, fox!"),
    ]
    items += [(4, None), (5, "?!"), (6, "émile")]
    words = question.split()
    texts = [
        *(
            " ".join(words[:9]),
            " ".join(words[9:18]),
            " ".join(words[5:15]),
            "--".join(words).replace("w", "W"),
        ),
        *(
            f"{shared_text} {question}",
            null_id_text,
            "red RED fox red",
            "fox",
            f"{make_prose(1, 400_000)} {shared_text}",
        ),
    ]
    rows = with_edge_case_rows(texts)
    result = queries.benchmark_contamination(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    expected = list(brute_force_matches(rows, items))
    assert [row[2] for row in expected[:9]] == [0, 0, 10, 30, 40, 12, 2, 0, 10]
    assert expected[4][3] == ["10", "2", "9"]
    assert_same_rows(
        result,
        [(*row, len(ids), sha256(",".join(ids)), row[2] > 0) for *row, ids in expected],
    )


def test_chunked_benchmark_search_matches_brute_force(spark):
    rng = random.Random(1)
    items = [
        (i // 2, make_prose(-i, rng.randint(3, 9), vocabulary=2)) for i in range(30)
    ]
    rows = [(i, make_prose(i, 60, vocabulary=2)) for i in range(40)]
    result = find_contamination(
        make_df(spark, rows),
        make_df(spark, items, "benchmark"),
        window=4,
        part_bytes=200,
    )
    assert_same_rows(
        collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids"),
        list(brute_force_matches(rows, items, 4)),
    )


@given(st.integers(1, 7), st.integers(0, 400), st.integers(0, 1000))
def test_wu_manber_finds_all_occurrences(pattern_length, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (4, pattern_length)), axis=0)
    ids = rng.integers(0, 3, text_length)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = {
        i: pattern_ids[key]
        for i in range(text_length)
        if (key := tuple(ids[i : i + pattern_length])) in pattern_ids
    }
    assert dict(zip(*WuManber(patterns).search(ids))) == expected


def test_handles_empty_tables_and_extra_columns(spark):
    docs = make_df(spark, [(1, "a b c"), (2, None)])
    benchmark = make_df(spark, [(7, "b")], "benchmark")
    assert find_contamination(make_df(spark, []), benchmark).isEmpty()
    assert collect_rows(
        find_contamination(docs, make_df(spark, [], "benchmark")), "n_hit"
    ) == [(0,), (0,)]
    assert collect_rows(find_contamination(docs, benchmark), "hit_spans") == [
        ([(1, 2)],),
        ([],),
    ]
    assert_columns_pass_through(lambda df: find_contamination(df, benchmark), docs)
