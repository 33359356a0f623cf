"""Reload files that the publisher has corrected since they were ingested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators import archives, lines, quality
from deedbook.operators.joins import broadcast_if_small
from deedbook.operators.records import RECORD_KEY
from deedbook.operators.rollups import STATS_KEYS
from deedbook.plans.load import append_lines
from deedbook.plans.refresh import rebuild_tables
from deedbook.plans.steps import get_affected_partitions
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Warehouse


def replace_outdated_files(
    warehouse: Warehouse, landed: DataFrame, run_date: date
) -> DataFrame:
    """Reload each file that has stale records, i.e. lines in the raw table that are absent from its landed version.

    The raw table, the snapshot and the derived tables are updated in one atomic commit, or left unchanged if no
    file is outdated. Returns the headline rollup groups that lost or gained a sale, with their updated measures.
    """
    blocks = materialize(archives.select_data_blocks(archives.unpack_archives(landed)))
    with warehouse.publishing() as draft:
        reconciliation = quality.reconcile_files(blocks, draft.read(tables.RAW_RECORDS))
        outdated_files = materialize(
            reconciliation.filter("stale_records > 0").select("source_file")
        )
        file_lookup = broadcast_if_small(outdated_files)
        sales_before = draft.read(tables.SALES).join(file_lookup, "source_file")
        if partitions := get_affected_partitions(tables.RAW_RECORDS, outdated_files):
            retained_rows = draft.read(tables.RAW_RECORDS, partitions).join(
                file_lookup, "source_file", "left_anti"
            )
            draft.replace(tables.RAW_RECORDS, retained_rows, partitions)
            append_lines(
                draft, lines.sale_lines(blocks.join(file_lookup, "source_file"))
            )
            rebuild_tables(draft, run_date)
        sales_after = draft.read(tables.SALES).join(file_lookup, "source_file")
        return materialize(
            _find_changed_groups(
                sales_before, sales_after, draft.read(tables.ROLLUP_STATS)
            )
        )


def _find_changed_groups(
    sales_before: DataFrame, sales_after: DataFrame, stats: DataFrame
) -> DataFrame:
    group_key = F.struct(*STATS_KEYS).alias("group")
    return (
        sales_before.select(group_key, *RECORD_KEY, F.lit(-1).alias("change"))
        .union(sales_after.select(group_key, *RECORD_KEY, F.lit(1)))
        .groupBy("group", *RECORD_KEY)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .groupBy("group")
        .agg(
            F.expr("count_if(change < 0) AS withdrawn_sales"),
            F.expr("count_if(change > 0) AS added_sales"),
        )
        .join(
            stats.select(group_key, "sales_count", "price_sum", "median_price"),
            "group",
            "left",
        )
        .select(
            "group.*",
            "withdrawn_sales",
            "added_sales",
            "sales_count",
            "price_sum",
            "median_price",
        )
        .fillna({"sales_count": 0})
    )
