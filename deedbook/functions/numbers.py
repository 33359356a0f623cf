"""Numeric expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SQUARE_METRES_PER_HECTARE = 10_000

# Sales below this price are nominal transfers, e.g. between family members.
MIN_MARKET_PRICE = 1_000

# Every price fits in 18 digits, and Spark hashes and sorts such decimals as 64-bit integers.
PRICE = "cast(purchase_price AS decimal(18,2))"

# Adjacent `log_bucket` buckets differ by a factor of about 1 + 1 / 1024.
_BANDS_PER_LOG_UNIT = 1024

# Each level splits a bucket into 1024 sub-buckets. This level reaches the limit of double precision.
FINEST_BAND_LEVEL = 5


def log_bucket(column: str, level: int = 1) -> Column:
    """Map a numeric column to a log-scale bucket id that is monotonically non-decreasing in the value.

    Bucket boundaries are fixed, so no pass over the data is needed, and all numbers of up to 20 digits
    fit in fewer than 100,000 buckets at level 1. Adding the bucket to a grouping key therefore splits
    a group of any size into a bounded number of ordered subgroups.
    """
    return F.expr(
        f"floor(signum({column}) * log1p(abs(double({column}))) * {_BANDS_PER_LOG_UNIT**level})"
    )


def area_in_square_metres() -> Column:
    """Return the land area in square metres, or null if it is not positive or its unit is unknown."""
    return F.expr(
        f"""CASE WHEN area > 0 AND area_type = 'M' THEN area
                 WHEN area > 0 AND area_type = 'H' THEN area * {SQUARE_METRES_PER_HECTARE} END"""
    )
