"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate and passage removal, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and `benchmark` tables. All
stages but the last preserve the input columns, including extra ones. Empty input produces empty output. A null or
empty text is never flagged as duplicate or contaminated, and yields no tokens. Null ids get no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm import (
    decontamination,
    near_duplicates,
    pieces,
    suffix_dedup,
    toxicity,
)
from deedbook.llm.frames import row_key, checkpoint_result
from deedbook.llm.queries import default_piece_model, read_table

_PASSAGE_WORDS = 51
# In typical prose, a passage of _PASSAGE_WORDS words is longer than this.
_PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts to be toxic."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        toxicity.score_toxicity(_wrap_as_struct(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows."""
    kept_df = near_duplicates.group_near_duplicates(_wrap_as_struct(docs)).filter(
        "kept"
    )
    return (
        kept_df.withColumn("row", row_key())
        .dropDuplicates(["row"])
        .select("document.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 51 words or 200 bytes. Documents that become empty are retained."""
    deduped_df = suffix_dedup.remove_repeated_passages(
        _wrap_as_struct(docs), _PASSAGE_WORDS, _PASSAGE_BYTES
    )
    text = F.col("kept_bytes").cast("string")
    updated_doc = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("document"))
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    flagged_df = decontamination.find_contamination(
        _wrap_as_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    transducer = pieces.load_transducer(default_piece_model())
    return pieces.encode_texts(docs.select("doc_id", "text"), transducer).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@checkpoint_result
def _run_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct so that operator output columns cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
