"""Test byte-level and word-level substring deduplication against brute-force sliding window counts."""

from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.segments import find_candidates
from deedbook.llm.substring_dedup import SuffixAutomaton, remove_repeated_words
from deedbook.llm.suffix_dedup import (
    BurrowsWheeler,
    remove_repeated_bytes,
    search_shard_bytes,
    prefilter_shard,
    build_suffix_array,
)
from deedbook.llm.texts import ByteBatch, WordBatch
from tests.llm.corpus import (
    assert_columns_pass_through,
    apply_random_edits,
    make_df,
    make_prose,
    read_documents,
    sha256,
    with_edge_case_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


def mark_repeats(sequences, window_size):
    """Yield a boolean mask per sequence, marking elements in any window that occurs more than once."""
    counts = Counter(
        hash(seq[i : i + window_size])
        for seq in sequences
        for i in range(len(seq) - window_size + 1)
    )
    for seq in sequences:
        mask = np.zeros(len(seq), bool)
        for i in range(len(seq) - window_size + 1):
            if counts[hash(seq[i : i + window_size])] > 1:
                mask[i : i + window_size] = True
        yield mask.tolist()


def expected_byte_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, mark_repeats(texts, window_size)):
        kept_bytes = bytes(byte for byte, is_repeat in zip(text, mask) if not is_repeat)
        yield doc_id, len(text), sum(mask), sum(
            is_repeat for is_repeat, _ in groupby(mask)
        ), kept_bytes


def expected_word_dedup(rows, window_size):
    texts = [tuple(split_words(text)) for _, text in rows]
    for (doc_id, _), words, mask in zip(rows, texts, mark_repeats(texts, window_size)):
        yield doc_id, len(words), sum(mask), " ".join(
            word for word, is_repeat in zip(words, mask) if not is_repeat
        )


@pytest.fixture(scope="module")
def rows(small_dir):
    passage = make_prose("passage", 100)
    original = make_prose("original", 400)
    ascii_text = make_prose("ascii", 200).replace("é", "e")
    texts = [
        *(
            f"{make_prose(seed, 40)} {passage} {make_prose(-seed, 40)}"
            for seed in range(1, 200)
        ),
        *(apply_random_edits(original, seed, 3) for seed in range(10)),
        *[make_prose("copied", 100)] * 30,
        *(
            f"{delimiter}{ascii_text[:400]}{delimiter}{ascii_text[500:899]}{delimiter}"
            for delimiter in "<>"
        ),
        *(
            f"{delimiter} {make_prose(35, 35)} {delimiter} {make_prose('34', 34)}".replace(
                " ", whitespace
            )
            for delimiter, whitespace in ("<\n", ">\t")
        ),
        *("a" * 400, "b" * 401, "ab" * 40_000, "z " * 35, "y " * 36, "x y z " * 5000),
        f"{make_prose('inner', 90)} {make_prose('long', 60_000)} {make_prose('inner', 90)}",
    ]
    return with_edge_case_rows(texts) + read_documents(small_dir)


@pytest.fixture(scope="module")
def dense_rows():
    """Return rows with a tiny vocabulary, so short repeats, shared anchors and oversized anchor groups are common."""
    return with_edge_case_rows(
        [make_prose(seed, seed % 70, vocabulary=1) for seed in range(90)]
    )


def test_byte_dedup_matches_brute_force(spark, tmp_path, rows):
    result = queries.repeated_bytes_removed(
        spark, write_tables(tmp_path, documents=rows)
    )
    expected_pairs = zip(expected_byte_dedup(rows, 400), expected_word_dedup(rows, 51))
    assert_same_rows(
        result,
        [
            (*row, sha256(kept_bytes), n_passage_words)
            for (*row, kept_bytes), (_, _, n_passage_words, _) in expected_pairs
        ],
    )


def test_repeated_51_word_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage_51_words = make_prose("passage", 51)
    passage_50_words = make_prose("sentence", 50)
    assert len(passage_51_words.encode()) < 400
    texts = [
        f"a {passage_51_words} b",
        f"c {passage_51_words} d",
        f"e {passage_50_words} f",
        f"g {passage_50_words} h",
        None,
    ]
    result = queries.repeated_bytes_removed(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert_same_rows(result.select("doc_id", "n_removed", "n_passage_words"), expected)


def test_word_dedup_matches_brute_force(spark, tmp_path, rows):
    result = queries.repeated_words_removed(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_same_rows(
        result,
        [
            (*row, sha256(kept_text))
            for *row, kept_text in expected_word_dedup(rows, 35)
        ],
    )


def test_byte_dedup_matches_brute_force_with_small_shards_and_anchor_groups(
    spark, dense_rows, tiny_tasks
):
    deduped = remove_repeated_bytes(
        make_df(spark, dense_rows), 26, shard_bytes=300, crowd=8
    )
    result = deduped.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert_same_rows(result, list(expected_byte_dedup(dense_rows, 26)))


def test_passage_spans_are_maximal_runs_of_repeated_words(
    spark, dense_rows, tiny_tasks
):
    deduped = remove_repeated_bytes(
        make_df(spark, dense_rows), shard_bytes=300, crowd=8, passage_words=8
    )
    texts = [tuple(split_words(text)) for _, text in dense_rows]
    expected_bounds = [
        np.flatnonzero(np.diff([0, *mask, 0])).tolist()
        for mask in mark_repeats(texts, 8)
    ]
    actual = [
        (row.doc_id, *(bound for span in row.passage_spans for bound in span))
        for row in deduped.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *bounds) for (doc_id, _), bounds in zip(dense_rows, expected_bounds)
    )


@pytest.mark.parametrize("broadcast_words", [0, 2000])
def test_word_dedup_matches_brute_force_with_and_without_broadcast(
    spark, dense_rows, broadcast_words, tiny_tasks
):
    deduped = remove_repeated_words(
        make_df(spark, dense_rows), 8, broadcast_words, shard_bytes=300, crowd=8
    )
    assert_same_rows(
        deduped.select("doc_id", "n_words", "n_removed", "kept_text"),
        list(expected_word_dedup(dense_rows, 8)),
    )


def test_candidates_per_anchor_are_capped(spark):
    texts = [
        f"{make_prose(seed, 20)} {make_prose('passage', 30)} {make_prose(-seed, 20)}"
        for seed in range(1, 100)
    ]
    candidates = find_candidates(
        make_df(spark, enumerate(texts)), ByteBatch, 100, crowd=10
    ).contested
    assert (
        max(count for _, count in collect_rows(candidates.groupBy("anchor").count()))
        <= 10
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = make_df(spark, [(1, "1é-same-é1"), (2, "2©-same-è2")])
    assert sorted(collect_rows(remove_repeated_bytes(docs, 5), "kept_bytes")) == [
        (b"1\xc3\xa91",),
        (b"2\xc2\xa82",),
    ]
    assert sorted(
        collect_rows(
            remove_repeated_bytes(docs, 5, whole_characters=True), "kept_bytes"
        )
    ) == [(b"11",), (b"22",)]


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 12))
def test_bwt_computes_lcp_array_capped_at_limit(symbols, limit):
    text = [*symbols, 3]
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected = [
        [a == b for a, b in zip(text[i:], text[j:])].index(False)
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    actual = BurrowsWheeler(np.array(text)[suffix_array - 1]).common_prefixes(limit)
    assert actual[1:-1].tolist() == [min(limit, length) for length in expected]


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"ab", b"0123456789", b"456789xyz"])
        ).map(b"".join),
        min_size=1,
    ),
    st.integers(1, 24),
)
def test_shard_search_marks_exactly_the_repeated_windows(texts, window_size):
    spans = search_shard_bytes(window_size, pa.record_batch({"text": texts}))
    assert (~spans.outside()).tolist() == [
        is_repeat for mask in mark_repeats(texts, window_size) for is_repeat in mask
    ]


@given(st.lists(st.text("abc", min_size=5, max_size=12).map(str.encode), min_size=1))
def test_prefilter_keeps_all_segments_with_repeated_windows(texts):
    filtered = prefilter_shard(
        5,
        pa.record_batch(
            {"number": range(len(texts)), "anchor": [0] * len(texts), "text": texts}
        ),
    )
    assert set(filtered["number"].to_pylist()) >= {
        i for i, mask in enumerate(mark_repeats(texts, 5)) if any(mask)
    }


def test_prefilter_drops_segments_that_share_only_their_anchor():
    shard = pa.record_batch(
        {"anchor": [1, 1, 1, 2], "text": [b"1abcd2", b"3abcx4", b"1abcd5", b"zzzzzz"]}
    )
    assert prefilter_shard(5, shard)["text"].to_pylist() == [
        b"1abcd2",
        b"1abcd5",
        b"zzzzzz",
    ]


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=20), st.integers(1, 2)),
        min_size=1,
    ),
    st.text("abcd"),
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(segments, query):
    def count_occurrences(substring):
        return sum(
            copies * text.startswith(substring, i)
            for text, copies in segments
            for i in range(len(text))
        )

    texts, copies = zip(*segments)
    automaton = SuffixAutomaton(
        WordBatch(pa.array(map(" ".join, texts))), np.array(copies)
    )
    symbols = (
        WordBatch(pa.array([" ".join(query)])).places_in(automaton.vocabulary).tolist()
    )
    ends = range(1, len(query) + 1)
    expected = [
        sum(count_occurrences(query[start:end]) > 1 for start in range(end))
        for end in ends
    ]
    assert list(automaton.matching_statistics(symbols)) == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_tables_and_extra_columns(spark, remove):
    assert remove(make_df(spark, [])).isEmpty()
    assert_columns_pass_through(
        lambda docs: remove(docs, 1),
        make_df(spark, [(1, "a b"), (2, "b c"), (3, None)]),
    )


def test_passage_reporting_handles_empty_tables_and_extra_columns(spark):
    remove = partial(remove_repeated_bytes, min_length=1, passage_words=1)
    assert remove(make_df(spark, [])).isEmpty()
    assert_columns_pass_through(
        remove, make_df(spark, [(1, "a b"), (2, "b c"), (3, None)])
    )
