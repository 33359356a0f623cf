"""Find and remove weekly rows that are superseded by a yearly archive.

A yearly archive repeats the sales in that year's weekly archives, so loading it causes double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.joins import lookup_join

FEED_YEAR_KEYS = ["feed", "archive_year"]

_ORIGIN_PATTERN = r"\As3://[^/]+/([^/]+)/Download/(weekly(?=/[0-9]{8}\.zip/)|yearly(?=/[0-9]{4}\.zip/))/([0-9]{4})"


def with_origin(raw: DataFrame) -> DataFrame:
    """Add `feed`, `archive_kind` and `archive_year` from the source path. The kind is empty for unmatched paths."""
    return raw.select(
        "*",
        F.regexp_extract("source_file", _ORIGIN_PATTERN, 1).alias("feed"),
        F.regexp_extract("source_file", _ORIGIN_PATTERN, 2).alias("archive_kind"),
        F.regexp_extract("source_file", _ORIGIN_PATTERN, 3)
        .try_cast("int")
        .alias("archive_year"),
    )


def compute_weekly_overlap(raw: DataFrame) -> DataFrame:
    """Count weekly rows, yearly rows and the lines that deletion would lose, per feed and year with weekly rows."""
    return (
        with_origin(raw)
        .filter("archive_kind != ''")
        .groupBy(*FEED_YEAR_KEYS, "raw_line")
        .agg(
            *(
                F.expr(f"count_if(archive_kind = '{kind}') AS {kind}")
                for kind in ("weekly", "yearly")
            )
        )
        .groupBy(*FEED_YEAR_KEYS)
        .agg(
            F.expr("sum(weekly) AS weekly_rows"),
            F.expr("sum(yearly) AS yearly_rows"),
            F.expr("if(sum(yearly) > 0, count_if(yearly = 0), 0) AS lost_lines"),
        )
        .filter("weekly_rows > 0")
    )


def drop_superseded_rows(raw: DataFrame, overlap: DataFrame) -> DataFrame:
    """Filter out the weekly rows of each feed and year that has yearly rows from the stored raw rows."""
    superseded = overlap.filter("yearly_rows > 0").selectExpr(
        *FEED_YEAR_KEYS, "'weekly' AS archive_kind"
    )
    return lookup_join(
        with_origin(raw), superseded, superseded.columns, "left_anti"
    ).select(*raw.columns)


def count_weekly_rows(raw: DataFrame) -> DataFrame:
    """Return the number of weekly rows per feed and year in a `count` column."""
    return (
        with_origin(raw)
        .filter("archive_kind = 'weekly'")
        .groupBy(*FEED_YEAR_KEYS)
        .count()
    )
