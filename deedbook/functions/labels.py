"""Number formatting for dashboard display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def format_plain_number(column: str) -> Column:
    """Format a decimal column without trailing zeros, e.g. 650.5 or 600. The column must have a non-zero scale."""
    return F.regexp_replace(F.col(column).cast("string"), r"\.?0+\z", "")


def format_count(column: str) -> Column:
    """Format a count with thousands separators, e.g. 1,250. Null becomes N/A."""
    return F.coalesce(F.format_number(column, 0), F.lit(NOT_AVAILABLE))


def format_dollars(column: str) -> Column:
    """Format an amount as whole dollars, rounding half to even, e.g. $1,250,000. Null and zero become N/A."""
    return F.when(
        F.col(column) != 0, F.concat(F.lit("$"), F.format_number(column, 0))
    ).otherwise(NOT_AVAILABLE)


def format_quarter(year: str, quarter: str) -> Column:
    """Format year and quarter columns as a label, e.g. Q1 2020."""
    return F.format_string("Q%d %d", quarter, year)
