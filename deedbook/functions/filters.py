"""Dashboard filters for year, postcode and property type, and their defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values selectable in the dashboard. An empty filter falls back to these instead of matching every row.
DEFAULT_YEARS = range(1990, 2027)
DEFAULT_POST_CODES = range(2000, 3001)
DEFAULT_PROPERTY_TYPES = ("House", "Unit")


@dataclass(frozen=True)
class Filters:
    """Selected years, postcodes and property types. A missing or empty list falls back to its default."""

    years: Sequence[int] | None = None
    post_codes: Sequence[str] | None = None
    property_types: Sequence[str] | None = None

    def matches(self) -> Column:
        """Return the filter predicate for sales and rollup rows. A null year, postcode or type never matches."""
        year_filter = (
            F.col("contract_year").isin(list(self.years))
            if self.years
            else in_default_years()
        )
        post_code_filter = (
            F.col("post_code").isin(list(self.post_codes))
            if self.post_codes
            else in_default_post_codes()
        )
        return (
            year_filter
            & post_code_filter
            & F.col("property_type").isin(
                list(self.property_types or DEFAULT_PROPERTY_TYPES)
            )
        )


DEFAULT_FILTERS = Filters()


def in_default_years() -> Column:
    return F.col("contract_year").between(DEFAULT_YEARS[0], DEFAULT_YEARS[-1])


def in_default_post_codes() -> Column:
    """Match the default postcodes as exact strings, so '2000 ' and '02000' are excluded.

    The range predicate is pushed down to the Parquet scan.
    """
    post_code = F.col("post_code")
    in_range = post_code.between(
        str(DEFAULT_POST_CODES[0]), str(DEFAULT_POST_CODES[-1])
    )
    return in_range & post_code.rlike(r"\A[0-9]{4}\z")
