"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deedbook.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch_folder", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    folder = _scoped_folder.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, _get_scratch_root(spark)
            )
        folder = _application_folders[app_id]
    return f"{folder.uri}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back in `spark`, which defaults to its own session.

    Use this for results that are read more than once. It truncates the lineage, enables column pruning, and
    gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.close()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and can therefore access its local file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()
