"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Émile ÉMILE émile",
    "a b   c\x00d \x1c",
    "😀 日本語\n\n😀 日本語\n",
]


def make_prose(seed, num_words, vocabulary=5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wWé')}{rng.randrange(vocabulary)}" for _ in range(num_words)
    )


def make_toxic_text(seed) -> str:
    """Generate prose containing a few made-up insults."""
    rng = random.Random(seed)
    words = make_prose(seed, 80, vocabulary=300).split()
    for insult in rng.sample(["grumf", "blarg", "snerk", "vorp", "zonk"], 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def apply_random_edits(text, seed, num_edits) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts) -> list[tuple]:
    """Assign IDs to the texts, and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (-5, make_prose("twice", 120))
    edge_cases = [
        duplicate_row,
        duplicate_row,
        (0, make_prose("reused", 90)),
        (None, make_prose("anonymous", 90)),
        (None, None),
    ]
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), *edge_cases]


def make_arrow_table(name, rows) -> pa.Table:
    """Build an Arrow table with the named schema. Rows may omit trailing columns."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(spark, rows, name="documents"):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def read_documents(data_dir) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text, lower=False, pattern=r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def sha256(content) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_columns_pass_through(operator, docs):
    """Assert that extra columns of any name and type are preserved, and existing output columns are overwritten."""
    baseline = operator(docs)
    extra_names = [
        "row",
        "_row",
        "_annotations",
        "_salt",
        "_host",
        "_group",
        "_repeats",
        "_run",
        "count",
        "start",
        "a.b",
    ]
    extra_cols = {name: F.create_map(F.lit(name), F.lit(1)) for name in extra_names}
    stale_cols = {
        name: F.lit("stale") for name in baseline.columns if name not in docs.columns
    }
    rows = operator(docs.withColumns(extra_cols | stale_cols)).collect()
    assert sorted(rows[0].__fields__) == sorted([*baseline.columns, *extra_names])
    assert all(row[name] == {name: 1} for row in rows for name in extra_names)
    actual = sorted(
        _rounded_repr(row[name] for name in baseline.columns) for row in rows
    )
    assert actual == sorted(map(_rounded_repr, baseline.collect()))


def _rounded_repr(values) -> str:
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in values]
    )
