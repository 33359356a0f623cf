"""Spark DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.llm.arrays import chunks, flatten, sum_by_sequence
from deedbook.sources.scratch import materialize, new_scratch_path, scratch_scope

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Input bytes processed at a time in Python, independent of the session's Arrow batch size.
CHUNK_BYTES = 2 << 20

_PARTITIONS_PER_SMALL_FILE = 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_as_struct(docs: DataFrame, lookup_df: DataFrame, struct_col: str) -> DataFrame:
    """Left join `lookup_df`, which must be unique on its `row` key, and nest its other columns in `struct_col`."""
    join_key = unique_column_name(docs, "row")
    nested_df = lookup_df.select(
        F.col("row").alias(join_key),
        F.struct(*lookup_df.drop("row").columns).alias(struct_col),
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(nested_df, join_key, "left")
        .drop(join_key)
    )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to Arrow arrays of `input_cols`. Other columns stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*(column[chunk] for column in columns)), arrow_schema
            ).to_struct_array()
            for chunk in chunks(sum(map(_estimate_value_bytes, columns)), chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not inline it into a later filter and evaluate it twice.
    compute_udf = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()
    struct_col = unique_column_name(df, "annotations")
    return flatten_struct(
        df.withColumn(struct_col, compute_udf(*input_cols)), struct_col
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Pass each partition to `func` as size-bounded Arrow batches and return a DataFrame of the columns it yields."""
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(
                sum(map(_estimate_value_bytes, batch.columns)), chunk_bytes
            )
        )
        return (
            _to_record_batch(columns, arrow_schema) for columns in func(sub_batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, chunk_bytes)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and clean up the shuffle files used to compute it."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small table to avoid tiny files, since the shuffle partition count is tuned for the full texts.

    Round-robin repartitioning distributes rows in sorted order, so a retried task must produce identical rows:
    sort any `collect_list` result.
    """
    spark = df.sparkSession
    num_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SMALL_FILE
    )
    return df.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))


def checkpoint_small(df: DataFrame) -> DataFrame:
    return checkpoint(compact_partitions(df))


def checkpoint_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with scratch_scope(spark), _shuffle_cleanup(spark):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model together with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def collect_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the highest `count` from a checkpointed table, keeping all or none of a tie."""
    histogram = (
        counts_df.groupBy(F.col("count").alias("level"))
        .count()
        .orderBy(F.desc("level"))
        .limit(limit)
        .toArrow()
    )
    included_counts = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return counts_df.where(
        F.col("count") >= int(included_counts[-1])
        if len(included_counts)
        else F.lit(False)
    ).toArrow()


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(column.type):
        return sum(map(_estimate_value_bytes, column.flatten()))
    if pa.types.is_list(column.type):
        values, offsets = flatten(column)
        return 8 + (
            8 * np.diff(offsets)
            if pa.types.is_primitive(values.type)
            else sum_by_sequence(_estimate_value_bytes(values), offsets)
        )
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
