import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedbook.llm import host_quality, queries
from tests.llm.corpus import (
    assert_columns_pass_through,
    make_df,
    make_prose,
    read_documents,
    with_edge_case_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def run_host_quality(docs):
    return host_quality.apply_host_verdicts(host_quality.check_document_quality(docs))


def test_quality_metrics_match_reference(spark, tmp_path, small_dir):
    phrase = "a b c d e"
    texts = [
        *(
            f"{phrase} {make_prose(1, filler_length)} {phrase}"
            for filler_length in (39, 40)
        ),
        *(make_prose(2, count) for count in (9, 10)),
        *(
            "x x x x x x",
            phrase,
            phrase,
            "a\n \na\n \na\r\nA",
            "#*$%&|<> @!",
            make_prose(3, 300_000, vocabulary=12),
        ),
    ]
    rows = with_edge_case_rows(texts) + read_documents(small_dir)
    result = queries.host_quality_verdicts(
        spark, write_tables(tmp_path, documents=rows)
    )
    expected = [expected_metrics(*row) for row in rows]
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    assert_same_rows(
        collect_rows(result, *METRIC_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_rejects_only_hosts_with_many_failures(spark, tiny_tasks):
    host_counts = {f"site{i}": (i % 5, 20) for i in range(30)} | {
        "spam": (190, 200),
        "new": (2, 3),
    }
    rows = [
        (None, "short" if i < failures else make_prose(i, 20), "en", host)
        for host, (failures, total) in (host_counts | {None: (40, 41)}).items()
        for i in range(total)
    ]
    result = run_host_quality(make_df(spark, rows))
    rates = dict(collect_rows(result, "source", "host_rate"))
    assert (
        rates["site0"] > 0
        and rates["new"] < 0.5 < rates["spam"] < 0.95
        and rates[None] is None
    )
    kept_counts = Counter(
        source for source, is_kept in collect_rows(result, "source", "kept") if is_kept
    )
    assert (
        kept_counts["spam"],
        kept_counts["new"],
        kept_counts["site4"],
        kept_counts[None],
    ) == (0, 1, 16, 1)
    assert result.count() == len(rows)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(4000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = host_quality.fit_beta_prior(
        spark.createDataFrame(hosts, "host_docs long, host_failures long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.2)


def test_extracts_domain_from_url(spark):
    urls = spark.createDataFrame(
        [("https://WWW.Example.org/a?b",), ("http://m.example.org",), ("::",), (None,)],
        ["u"],
    )
    assert (
        collect_rows(urls.select(host_quality.extract_domain(F.col("u"))))
        == [("example.org",)] * 2 + [(None,)] * 2
    )


def test_handles_empty_tables_and_extra_columns(spark, tiny_tasks):
    assert run_host_quality(make_df(spark, [])).isEmpty()
    assert_columns_pass_through(
        run_host_quality,
        make_df(spark, [(i, make_prose(i, 12), "en", "s") for i in range(20)]),
    )
