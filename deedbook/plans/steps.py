"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from deedbook.operators.joins import prefilter_by_keys, null_safe_anti_join
from deedbook.sources.scratch import materialize
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Draft, Warehouse


def publish_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite `table` with `df`, publish it and return the stored table."""
    with warehouse.publishing() as draft:
        draft.replace(table, df)
    return draft.read(table)


def upsert(
    draft: Draft,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    retired: DataFrame | None = None,
) -> None:
    """Upsert `updates` into `table` by `keys`, and delete the existing rows that match `retired`.

    If the table is partitioned, only the affected partitions are read and rewritten.
    """
    if not draft.has(table):
        draft.replace(table, updates)
        return
    updates = materialize(updates.select(*table.column_names))
    changes = updates if retired is None else updates.unionByName(retired)
    partitions = get_affected_partitions(table, changes)
    draft.replace(
        table,
        null_safe_anti_join(draft.read(table, partitions), changes, keys).unionByName(
            updates
        ),
        partitions,
    )


def read_candidate_rows(
    draft: Draft, table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of `table` that may share a key with a materialized batch, scanning only its partitions."""
    return prefilter_by_keys(
        draft.read(table, get_affected_partitions(table, batch)), batch, keys
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[object] | None:
    """Collect the distinct partition values of `df` (expected to be few), or None if `table` is unpartitioned."""
    if not table.partition_by:
        return None
    return [
        row[0]
        for row in df.selectExpr(table.partition_rule or table.partition_by)
        .distinct()
        .collect()
    ]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list[object]:
    """Run independent steps in parallel threads, so small stages can use cores that would otherwise be idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
