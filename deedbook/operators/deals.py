"""Current state and amendment history of deals.

A *deal* is one dwelling in one dealing. Each of its sale records is a *report* of its terms, and a later
report amends the earlier ones. Reports are ordered by first load time, so replaying an old record is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.joins import find_hot_keys
from deedbook.operators.records import RECORD_KEY
from deedbook.sources.scratch import materialize

DEAL_KEY = ("dealing_number", "property_id", "unit_number")
TERM_COLUMNS = ("contract_date", "settlement_date", "purchase_price")

_REPORT_ORDER = ("first_loaded_at", *RECORD_KEY)


def get_deal_reports(sales: DataFrame) -> DataFrame:
    """Return the report columns of sales that have both a dealing number and a property id."""
    return sales.filter(
        "dealing_number IS NOT NULL AND property_id IS NOT NULL"
    ).select(*DEAL_KEY, *TERM_COLUMNS, *_REPORT_ORDER)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports from multiple loads to one row per record, keeping the earliest load time."""
    return reports.groupBy(*DEAL_KEY, *TERM_COLUMNS, *RECORD_KEY).agg(
        F.min("first_loaded_at").alias("first_loaded_at")
    )


def get_current_deals(reports: DataFrame) -> DataFrame:
    """Return the latest report for each deal, with the deal's report count."""
    return (
        reports.groupBy(*DEAL_KEY)
        .agg(
            F.max(F.struct(*_REPORT_ORDER, *TERM_COLUMNS)).alias("last"),
            F.count("*").alias("reports"),
        )
        .select(
            *DEAL_KEY,
            *(
                f"last.{name}"
                for name in (*TERM_COLUMNS, "source_file", "first_loaded_at")
            ),
            "reports",
        )
    )


def build_amendment_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per deal: one numbered version per run of consecutive reports with equal terms."""
    keyed_reports = materialize(
        reports.select(
            F.struct(*DEAL_KEY).alias("deal"),
            F.struct(*TERM_COLUMNS).alias("terms"),
            *_REPORT_ORDER,
        )
    )
    is_hot = find_hot_keys(keyed_reports, ["deal"])
    if is_hot is None:
        versions = _build_versions(keyed_reports)
    else:
        versions = _build_versions(keyed_reports.filter(~is_hot)).unionByName(
            _build_versions_by_range(keyed_reports.filter(is_hot))
        )
    return versions.select(
        "deal.*", "version_number", "terms.*", "valid_from", "valid_to"
    )


def _build_versions(reports: DataFrame) -> DataFrame:
    deal_window = Window.partitionBy("deal").orderBy(*_REPORT_ORDER)
    version_starts = reports.withColumn(
        "before", F.lag("terms").over(deal_window)
    ).filter("NOT terms <=> before")
    return version_starts.select(
        "deal",
        "terms",
        F.row_number().over(deal_window).alias("version_number"),
        F.col("first_loaded_at").alias("valid_from"),
        F.lead("first_loaded_at").over(deal_window).alias("valid_to"),
    )


def _build_versions_by_range(reports: DataFrame) -> DataFrame:
    """Build the same versions as `_build_versions` for deals too large for one task.

    Reports are range-partitioned, and the boundary state each partition needs from the others is
    broadcast. Each broadcast has at most one row per partition plus one per hot deal.
    """
    range_keys = ["deal", "piece"]
    range_window = Window.partitionBy(*range_keys).orderBy(*_REPORT_ORDER)
    cross_range_window = Window.partitionBy("deal").orderBy("piece")
    partitioned = materialize(
        reports.repartitionByRange("deal", *_REPORT_ORDER).withColumn(
            "piece", F.spark_partition_id()
        )
    )

    previous_range_terms = (
        partitioned.groupBy(*range_keys)
        .agg(F.max_by("terms", F.struct(*_REPORT_ORDER)).alias("closing"))
        .select(*range_keys, F.lag("closing").over(cross_range_window).alias("carried"))
    )
    version_starts = materialize(
        partitioned.join(F.broadcast(previous_range_terms), range_keys)
        .withColumn("before", F.coalesce(F.lag("terms").over(range_window), "carried"))
        .filter("NOT terms <=> before")
        .select(*partitioned.columns)
    )
    range_boundaries = (
        version_starts.groupBy(*range_keys)
        .agg(F.count("*").alias("versions"), F.min("first_loaded_at").alias("starts"))
        .select(
            *range_keys,
            (F.sum("versions").over(cross_range_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("starts").over(cross_range_window).alias("next_start"),
        )
    )
    return version_starts.join(F.broadcast(range_boundaries), range_keys).select(
        "deal",
        "terms",
        (F.col("earlier_versions") + F.row_number().over(range_window))
        .cast("int")
        .alias("version_number"),
        F.col("first_loaded_at").alias("valid_from"),
        F.coalesce(F.lead("first_loaded_at").over(range_window), "next_start").alias(
            "valid_to"
        ),
    )
