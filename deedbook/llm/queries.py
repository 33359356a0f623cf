"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm import (
    decontamination,
    host_quality,
    language_model,
    near_duplicates,
    pieces,
    sharding,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from deedbook.llm.frames import text_bytes


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_piece_model() -> str:
    """Return the path of the public 32,000-piece model, located via the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


def hash_tree_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned to after adding one more.

    Shard assignment depends only on the id and the shard count, which the `law` column records as `key`. A null
    text has the same checksum as an empty one.
    """
    tree = sharding.build_uniform_tree(num_shards)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(docs, tree, ties=["size", "text_crc32"])
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(F.col("doc_id"), sharding.add_shard(tree))
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    checked = host_quality.check_document_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return host_quality.apply_host_verdicts(checked.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("rule_failed", "source", "host_rate", "host_rejected"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    grouped = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return removal counts and a hash of the remaining bytes.

    `n_passage_words` counts a document's words in repeated passages of over 50 words, including passages too short
    to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(
        docs, min_length=400, passage_words=51
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated sequences of at least 35 words and return removal counts and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a hidden Markov model trained on six of seven document folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = language_model.train_language_model(docs.filter("NOT held_out"))
    return language_model.score_texts(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability and toxic passages, using a model trained on four of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each text's SentencePiece token ids and whether they decode back to the original text."""
    transducer = pieces.load_transducer(model_path or default_piece_model())
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), transducer)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
