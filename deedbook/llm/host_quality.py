"""Document quality filtering based on text heuristics and per-host failure rates.

Rule failures are counted per host. A beta prior, fitted to all hosts by the method of moments, shrinks the rate of
a host with few documents towards the mean, so that a whole host is not rejected on too small a sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    flatten,
    offsets_to_sequence_ids,
    sum_by_sequence,
)
from deedbook.llm.frames import (
    Columns,
    with_arrow_columns,
    unique_column_name,
    checkpoint,
    text_bytes,
    flatten_struct,
)
from deedbook.llm.texts import WHITESPACE, ByteBatch, WordBatch
from deedbook.operators.joins import lookup_join

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5

# Bytes that start a word character: everything except whitespace and UTF-8 continuation bytes.
_CHARACTER_START_BYTES = bytes(
    code for code in range(256) if code not in WHITESPACE and code & 0xC0 != 0x80
)

# Min and max prior strength in pseudo-documents. Also applies when between-host variance is maximal or zero.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document directly; the others only affect host-level filtering."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def extract_domain(url: Column) -> Column:
    """Return the lowercased host of a URL without a leading `www.` or `m.`, or null if the URL cannot be parsed."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def check_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text metrics, `base_failed` (either of the first two rules failed) and `rule_failed` (any rule failed).

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by 5-grams that occur more than once in the text. A null or empty text
    has zero for every metric and fails.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    symbols_failed = (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    dup_lines_failed = 100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col(
        "n_lines"
    )
    metrics_df = with_arrow_columns(
        docs, _compute_text_metrics, _METRICS_SCHEMA, text_bytes()
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | symbols_failed | dup_lines_failed,
        }
    )


def compute_host_verdicts(
    checked_df: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per host with its document and failure counts, smoothed failure rate and rejection flag."""
    host_stats_df = checkpoint(
        checked_df.where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if("rule_failed").alias("host_failures"),
        )
    )
    prior = fit_beta_prior(host_stats_df)
    smoothed_rate = (F.col("host_failures") + prior.mean * prior.strength) / (
        F.col("host_docs") + prior.strength
    )
    return host_stats_df.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def apply_host_verdicts(
    checked_df: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Join host verdicts to checked documents and add `kept`, true unless `base_failed` or `host_rejected` is set.

    Duplicate rows are each counted. A document with a null host gets null host columns and is evaluated on its text
    alone. A rate equal to the threshold passes. `checked_df` is checkpointed, so drop unneeded columns first.
    """
    checked_df = checkpoint(checked_df)
    join_key = unique_column_name(checked_df, "host")
    verdict_col = unique_column_name(checked_df, "verdict")
    verdicts_df = compute_host_verdicts(checked_df, host_col, rules)
    lookup_df = verdicts_df.select(
        F.col("host").alias(join_key),
        F.struct(*verdicts_df.drop("host").columns).alias(verdict_col),
    )
    with_host_df = checked_df.where(F.col(host_col).isNotNull()).withColumn(
        join_key, F.col(host_col)
    )
    joined_df = lookup_join(
        with_host_df, lookup_df, [join_key], "left", counted=f"{verdict_col}.host_docs"
    ).drop(join_key)
    joined_df = flatten_struct(
        joined_df.unionByName(
            checked_df.where(F.col(host_col).isNull()), allowMissingColumns=True
        ),
        verdict_col,
    )
    return joined_df.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    )


def fit_beta_prior(host_stats_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, weighting hosts equally regardless of size."""
    failure_rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise = host_stats_df.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("host_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    )


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    starts, hashes = words.window_hashes(_REPEAT_WINDOW)
    per_doc_hashes = hashes + words.owners[starts].astype(np.uint64) * GOLDEN_RATIO_64
    repeat_starts = starts[pd.Index(per_doc_hashes).duplicated(keep=False)]
    return {
        "n_words": words.counts,
        "word_chars": _count_bytes(words.source, _CHARACTER_START_BYTES),
        "n_symbols": _count_bytes(words.source, _SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": Spans(
            words.offsets, repeat_starts, repeat_starts + _REPEAT_WINDOW
        ).covered(),
    }


def _count_bytes(texts: ByteBatch, target_bytes: bytes) -> np.ndarray:
    return sum_by_sequence(
        np.frombuffer(
            texts.data.translate(bytes(code in target_bytes for code in range(256))),
            bool,
        ),
        texts.offsets,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    doc_indices = offsets_to_sequence_ids(offsets)[is_non_blank]
    distinct_keys = np.unique(
        doc_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_keys // len(lines), minlength=len(texts)
    )
