"""Read tables as streams and commit each micro-batch to a warehouse exactly once.

These streams have no watermark: sales can arrive years late and log rows days late, and none may be
dropped. State is therefore limited to short keys and counters, and is stored on disk in RocksDB.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deedbook.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder
from deedbook.sources.scratch import materialize, scratch_scope
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Draft, Warehouse

# Small enough to reprocess after a restart, large enough to give each core a few full tasks.
_BATCH_BYTES_PER_CORE = 512 << 20

_MAINTENANCE_INTERVAL_SECONDS = 60

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table: Table, num_batches: int = 1
) -> DataFrame:
    """Stream a growing folder of Parquet files, or a single file, in micro-batches of bounded size.

    If `num_batches` exceeds 1, each batch is also capped at `1 / num_batches` of the initial source size.
    """
    source = Folder(spark, path)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if num_batches > 1:
        batch_bytes = min(batch_bytes, source.size() // num_batches or batch_bytes)
    if source.is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(table.schema)
        .options(maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(path)
    )


def read_backlog(
    warehouse: Warehouse, path: str, table: Table, num_batches: int
) -> DataFrame:
    """Stream a table in roughly `num_batches` or more micro-batches, so that progress is committed incrementally.

    A micro-batch reads at least one whole file. A single-file table is therefore split into files staged in the
    warehouse, which a restarted job reuses. Rows added to the source later are staged as additional files.
    """
    spark = warehouse.spark
    staging_name = f"{table.name}_backlog"
    if Folder(spark, path).is_file():
        mark_key = f"{staging_name} modified at"
        modified_at = Folder(spark, path).modified_at()
        if warehouse.current().marks.get(mark_key) != modified_at:
            with warehouse.publishing() as draft:
                reader = spark.read.schema(table.schema)
                if staged_paths := draft.paths(staging_name):
                    reader.parquet(path).exceptAll(
                        reader.parquet(*staged_paths)
                    ).write.mode("append").parquet(*staged_paths)
                else:
                    reader.parquet(path).repartition(num_batches).write.parquet(
                        draft.fresh_path(staging_name)
                    )
                draft.marks[mark_key] = modified_at
        [path] = warehouse.current().paths(staging_name)
    return read_stream(spark, path, table, num_batches)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key, however late the duplicates arrive.

    Spark shuffles all duplicates of a key to one task, with no map-side combine in streaming. Each Arrow
    batch is therefore deduplicated locally before the shuffle.
    """

    def drop_local_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(drop_local_duplicates, stream.schema).dropDuplicates(keys)


def run(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    stateful: bool = True,
    upkeep: Callable[[], object] = lambda: None,
) -> None:
    """Run `process_batch` on all available data or, given a `trigger_interval` like "1 minute", until stopped.

    The batch ID is committed atomically with the batch's changes, so a batch replayed after a restart is
    skipped. A `stateful` batch is materialized first, so that its state is updated exactly once however
    often `process_batch` reads it, and so that downstream steps can use adaptive query execution.
    `upkeep` is a callback for time-based maintenance. It runs between batches, once a minute and at the end.
    """
    spark = warehouse.spark
    batch_lock = threading.Lock()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the key includes the checkpoint's query ID.
        mark_key = f"stream {name} {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with batch_lock, scratch_scope(spark):
            df = materialize(batch, spark) if stateful else batch
            if batch_id > warehouse.current().marks.get(mark_key, -1):
                with warehouse.publishing() as draft:
                    process_batch(draft, df)
                    draft.marks[mark_key] = batch_id

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(spark):
        query = writer.start(
            checkpointLocation=f"{warehouse.location}/_checkpoints/{name}"
        )
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS)
            with batch_lock, scratch_scope(spark):
                upkeep()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a starting query can copy them.

    State partitions are never coalesced and each is a RocksDB instance, so default to one per core instead of 200.
    """
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
