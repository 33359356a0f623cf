"""Shared query helpers: the default run date, warehouse access and input readers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.calendar import to_utc_timestamp
from deedbook.operators.records import select_sales, to_sales
from deedbook.operators.rollups import build_rollup
from deedbook.sources import tables
from deedbook.sources.scratch import new_scratch_path
from deedbook.sources.warehouse import Warehouse

# Queries default to a fixed as-of date so that their results are reproducible.
RUN_DATE = date(2024, 6, 30)


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, location or new_scratch_path(spark))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, tables.RAW_RECORDS)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, tables.LANDED_ARCHIVES)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, tables.FILTER_SELECTIONS)


def read_sales(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return to_sales(read_raw(spark, data_dir), run_date)


def read_rollup(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    keys: Sequence[str],
    predicate: Column | str = "true",
) -> DataFrame:
    """Build a rollup of the sales matching `predicate` directly from the raw lines."""
    return build_rollup(
        select_sales(
            read_raw(spark, data_dir), run_date, [*keys, "purchase_price"], predicate
        ),
        keys,
    )


def end_of_day(day: date) -> datetime:
    """Return midnight at the start of the day after `day`."""
    return datetime.combine(day + timedelta(days=1), time())


def is_loaded_by(day: date) -> Column:
    """Return a predicate that matches raw rows ingested by the end of `day`."""
    return F.col("ingested_at") < to_utc_timestamp(end_of_day(day))


# Defines the `records`, `sales` and `shown` CTEs. `shown` holds the sales that match the default filters.
SALES_CTE = r"""
WITH delivered AS (
    SELECT source_file, line_number, raw_line, min(ingested_at) AS first_loaded_at,
           string_split(raw_line, ';') AS parts, list_transform(parts, lambda p: nullif(p, '')) AS f
    FROM raw_records GROUP BY source_file, line_number, raw_line
), by_layout AS (
    SELECT *, 'current_2001_to_present' AS file_format,
           f[3] AS property_id, f[4] AS sale_counter, f[6] AS property_name, f[7] AS unit_number,
           f[8] AS house_number, f[9] AS street_name, f[10] AS suburb, f[11] AS post_code, f[12] AS area_text,
           f[13] AS area_type, f[14] AS signed_text, f[15] AS settled_text, f[16] AS price_text, f[17] AS zone_code,
           f[18] AS nature_of_property, f[19] AS primary_purpose, f[20] AS strata_lot_number, f[22] AS sale_code,
           coalesce(f[23], '100') AS interest_text, f[24] AS dealing_number,
           regexp_extract(f[14], '^ *(\d{4})(\d\d)(\d\d) *$', ['y', 'm', 'd']) AS signed,
           regexp_extract(f[15], '^ *(\d{4})(\d\d)(\d\d) *$', ['y', 'm', 'd']) AS settled
    FROM delivered WHERE len(parts) > 24
    UNION ALL BY NAME
    SELECT *, 'archived_1990_to_2001' AS file_format,
           f[5] AS property_id, f[6] AS unit_number, f[7] AS house_number, f[8] AS street_name, f[9] AS suburb,
           f[10] AS post_code, f[11] AS signed_text, f[12] AS price_text, f[13] AS land_description,
           f[14] AS area_text, f[15] AS area_type, f[16] AS dimensions, f[18] AS zone_code,
           regexp_extract(f[11], '^ *(\d\d?)/(\d\d?)/(\d{4}) *$', ['d', 'm', 'y']) AS signed
    FROM delivered WHERE len(parts) <= 24
), typed AS (
    SELECT *, parts[2] AS district_code, len(parts) - 1 AS semicolons,
           try_cast(nullif(signed.y, '0000') || '-' || signed.m || '-' || signed.d AS DATE) AS contract_date,
           try_cast(nullif(settled.y, '0000') || '-' || settled.m || '-' || settled.d AS DATE) AS settlement_date,
           try_cast(regexp_extract(price_text, '^ *([+-]?(\d{1,15}(\.\d*)?|\.\d+)) *$', 1) AS DECIMAL(20, 2))
               AS purchase_price,
           try_cast(regexp_extract(area_text, '^ *([+-]?(\d{1,15}(\.\d*)?|\.\d+)) *$', 1) AS DECIMAL(20, 4)) AS area,
           try_cast(regexp_extract(interest_text, '^ *([+-]?\d{1,9}) *$', 1) AS INTEGER) AS percent_interest_of_sale
    FROM by_layout
), records AS (
    SELECT *, CASE
        WHEN contract_date IS NULL AND signed_text IS NOT NULL THEN ['contract_date', signed_text]
        WHEN settlement_date IS NULL AND settled_text IS NOT NULL THEN ['settlement_date', settled_text]
        WHEN purchase_price IS NULL AND price_text IS NOT NULL THEN ['purchase_price', price_text]
        WHEN area IS NULL AND area_text IS NOT NULL THEN ['area', area_text]
        WHEN percent_interest_of_sale IS NULL AND interest_text IS NOT NULL
            THEN ['percent_interest_of_sale', interest_text]
        END AS fault
    FROM typed
), sales AS (
    SELECT *, year(contract_date)::INTEGER AS contract_year, quarter(contract_date)::INTEGER AS contract_quarter,
           year(settlement_date)::INTEGER AS settlement_year, purchase_price::DOUBLE AS price,
           if(unit_number IS NULL AND strata_lot_number IS NULL, 'House', 'Unit') AS property_type,
           trim(concat_ws(', ', 'Unit ' || unit_number,
                          if(street_name IS NULL, NULL, concat_ws(' ', house_number, street_name)),
                          if(suburb IS NULL, NULL, concat_ws(' NSW ', suburb, post_code))), ' ') AS full_address
    FROM records WHERE fault IS NULL AND contract_date <= DATE '2024-06-30'
), shown AS (
    SELECT * FROM sales WHERE contract_year BETWEEN 1990 AND 2026 AND regexp_full_match(post_code, '2\d\d\d|3000')
)"""

PRICE_MEASURES_SQL = "count(*) AS sales_count, sum(purchase_price)::DECIMAL(30, 2) AS price_sum, median(price) AS median_price"
