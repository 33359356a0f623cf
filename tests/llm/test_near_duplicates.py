from itertools import combinations

import numpy as np
import pytest

from deedbook.llm import queries
from deedbook.llm.arrays import GOLDEN_RATIO_64, mix64
from deedbook.llm.near_duplicates import group_near_duplicates, super_minhash
from tests.llm.corpus import (
    assert_columns_pass_through,
    apply_random_edits,
    make_df,
    make_prose,
    read_documents,
    with_edge_case_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_components(rows, shingle_size):
    """Yield the expected rows, building connected components from all-pairs Jaccard similarity."""
    word_lists = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def test_groups_match_all_pairs_comparison(spark, tmp_path, small_dir):
    chain_words = make_prose("chain", 400).split()
    long_text = make_prose("long", 100_000)
    texts = [
        *(" ".join(make_prose("at", 103).split()[:count]) for count in (103, 83)),
        *(" ".join(make_prose("below", 103).split()[:count]) for count in (103, 82)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *("Two words", "two\nWORDS", "words two", "x x x x", "x x x x x x", "x x x"),
        *(long_text, apply_random_edits(long_text, 1, 50), make_prose("anonymous", 90)),
        *[make_prose("copied", 30)] * 40,
    ]
    rows = with_edge_case_rows(texts) + [
        (doc_id + 1000, text) for doc_id, text in read_documents(small_dir)
    ]
    expected = list(brute_force_components(rows, 4))
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_same_rows(
        queries.near_duplicate_groups(spark, write_tables(tmp_path, documents=rows)),
        expected,
    )


def test_finds_pairs_missed_by_pivots_in_large_buckets(spark, tiny_tasks):
    template = make_prose("template", 300)
    variants = [
        f"{template} {make_prose(-1 - seed // 2, 14)} {make_prose(seed, 35)}"
        for seed in range(120)
    ]
    rows = list(
        enumerate(
            [
                *variants,
                *(
                    apply_random_edits(make_prose("base", 150), seed, 2)
                    for seed in range(80)
                ),
            ]
        )
    )
    expected = list(brute_force_components(rows, 5))
    assert len({row[2] for row in expected[:120]}) == 60
    assert_same_rows(
        collect_rows(
            group_near_duplicates(make_df(spark, rows), block_shingles=5000), *COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("count", [1, 3, 40, 500])
def test_early_stopping_signature_matches_full_permutations(count):
    elements = np.random.default_rng(count).integers(0, 2**64, count, np.uint64)
    signature_size = 16
    expected = [2**64] * signature_size
    for hashes in mix64(
        elements[:, None]
        + np.arange(1, signature_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).tolist():
        slots = list(range(signature_size))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value >> 40) * (signature_size - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], (rank << 40) + hash_value % 2**40
            )
    assert (
        super_minhash(elements, np.array([0, 0, count]), signature_size)[1].tolist()
        == expected
    )


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    trials, signature_size = 1500, 64
    unions = np.random.default_rng(1).integers(0, 2**64, (trials, 20), np.uint64)
    offsets = np.arange(trials + 1) * 15
    left, right = (
        super_minhash(subsets.ravel(), offsets, signature_size)
        for subsets in (unions[:, :15], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / signature_size


def test_handles_empty_tables_and_extra_columns(spark):
    assert group_near_duplicates(make_df(spark, [])).isEmpty()
    assert_columns_pass_through(
        group_near_duplicates, make_df(spark, [(1, "a b"), (2, "A b"), (3, None)])
    )
