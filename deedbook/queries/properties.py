"""Queries that track individual dwellings and deals over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators import comparables, deals, dwellings, records
from deedbook.plans import merge
from deedbook.plans.steps import publish_table
from deedbook.queries.inputs import (
    RUN_DATE,
    SALES_CTE,
    is_loaded_by,
    open_warehouse,
    read_raw,
    read_sales,
)
from deedbook.sources import tables


def repeat_sale_pairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Pair consecutive transfers of each dwelling, with the holding period and price ratio."""
    return dwellings.build_repeat_sale_pairs(read_sales(spark, data_dir, run_date))


REPEAT_SALE_PAIRS_SQL = f"""{SALES_CTE}, transfers AS (
    SELECT property_id, unit_number, contract_date AS sold_on, max(purchase_price) AS sold_for
    FROM sales WHERE property_id IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT *, lag(sold_on) OVER dwelling AS bought_on, lag(sold_for) OVER dwelling AS bought_for,
       (sold_on - bought_on)::INTEGER AS held_days, sold_for::DOUBLE / bought_for::DOUBLE AS price_ratio
FROM transfers WINDOW dwelling AS (PARTITION BY property_id, unit_number ORDER BY sold_on)
QUALIFY bought_on IS NOT NULL
"""


def dwelling_register(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Store and return all dwellings, with their latest address and last known price."""
    register = dwellings.register(read_sales(spark, data_dir, run_date))
    return publish_table(open_warehouse(spark, location), tables.DWELLINGS, register)


DWELLING_REGISTER_SQL = f"""{SALES_CTE}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY contract_date, source_file, line_number, raw_line) AS n
    FROM sales WHERE property_id IS NOT NULL
)
SELECT property_id, unit_number, count(DISTINCT contract_date) AS transfers, min(contract_date) AS first_contract,
       max(contract_date) AS last_contract, arg_max(full_address, n) AS full_address,
       arg_max(property_type, n) AS property_type, arg_max(purchase_price, n) FILTER (price > 0) AS last_price,
       arg_max(contract_date, n) FILTER (price > 0) AS last_priced_on
FROM numbered GROUP BY property_id, unit_number
"""


def property_identity_clusters(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster property IDs by shared address to track properties across ID and house number changes."""
    return dwellings.cluster_property_ids(read_sales(spark, data_dir, run_date))


PROPERTY_IDENTITY_CLUSTERS_SQL = f"""{SALES_CTE}, sightings AS (
    SELECT DISTINCT property_id, house_number, street_name, suburb, post_code FROM sales WHERE property_id IS NOT NULL
), links AS (
    SELECT a.property_id AS here, b.property_id AS there
    FROM sightings a JOIN sightings b USING (house_number, street_name, suburb, post_code)
)
SELECT property_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM (
    WITH RECURSIVE walk(property_id, reached) AS (
        SELECT DISTINCT property_id, property_id FROM sightings
        UNION SELECT property_id, there FROM walk JOIN links ON reached = here
    ) FROM walk
) GROUP BY property_id
"""


def comparable_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each house sale's price from the five recent sales in its postcode that are closest in land area."""
    return comparables.appraise(read_sales(spark, data_dir, run_date))


COMPARABLE_SALES_SQL = f"""{SALES_CTE}, houses AS MATERIALIZED (
    SELECT row_number() OVER () AS id, source_file, line_number, raw_line, post_code, property_id, contract_date, area,
           purchase_price
    FROM sales
    WHERE property_type = 'House' AND property_id IS NOT NULL AND post_code IS NOT NULL AND area_type = 'M'
      AND price > 0 AND area > 0
), nearest AS (
    SELECT h.id, c.purchase_price::DOUBLE AS price, abs(c.area - h.area)::DECIMAL(20, 4) AS gap
    FROM houses h JOIN houses c ON c.post_code = h.post_code AND c.property_id != h.property_id
     AND c.contract_date BETWEEN h.contract_date - 180 AND h.contract_date - 1
    QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY gap, c.contract_date DESC, c.purchase_price) <= 5
)
SELECT source_file, line_number, raw_line, purchase_price, count(gap)::INTEGER AS comparables,
       median(price) AS estimate, max(gap) AS largest_area_gap
FROM houses LEFT JOIN nearest USING (id) GROUP BY ALL
"""


def latest_sale_upsert(
    spark: SparkSession,
    data_dir: str,
    stored_until: date = date(2023, 12, 31),
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Store the deals loaded by `stored_until`, upsert the later rows, and return the latest row per deal."""
    warehouse = open_warehouse(spark, location)
    raw = read_raw(spark, data_dir)
    merge.upsert_deals(
        warehouse, records.to_sales(raw.filter(is_loaded_by(stored_until)), run_date)
    )
    return merge.upsert_deals(
        warehouse, records.to_sales(raw.filter(~is_loaded_by(stored_until)), run_date)
    )


_WITH_REPORTS = f"""{SALES_CTE}, reports AS (
    SELECT *, row_number() OVER (ORDER BY first_loaded_at, source_file, line_number, raw_line) AS n,
           concat(contract_date, '|', settlement_date, '|', purchase_price) AS terms
    FROM sales WHERE dealing_number IS NOT NULL AND property_id IS NOT NULL
)"""

LATEST_SALE_UPSERT_SQL = f"""{_WITH_REPORTS}
SELECT dealing_number, property_id, unit_number, contract_date, settlement_date, purchase_price, source_file,
       first_loaded_at, count(*) OVER deal AS reports
FROM reports WINDOW deal AS (PARTITION BY dealing_number, property_id, unit_number) QUALIFY n = max(n) OVER deal
"""


def sale_amendment_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Store and return the SCD Type 2 history of each deal's price and dates."""
    history = deals.build_amendment_history(
        deals.get_deal_reports(read_sales(spark, data_dir, run_date))
    )
    return publish_table(open_warehouse(spark, location), tables.DEAL_HISTORY, history)


SALE_AMENDMENT_HISTORY_SQL = f"""{_WITH_REPORTS}, openings AS (
    FROM reports
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY dealing_number, property_id, unit_number ORDER BY n)
)
SELECT dealing_number, property_id, unit_number, (row_number() OVER deal)::INTEGER AS version_number, contract_date,
       settlement_date, purchase_price, first_loaded_at AS valid_from, lead(first_loaded_at) OVER deal AS valid_to
FROM openings WINDOW deal AS (PARTITION BY dealing_number, property_id, unit_number ORDER BY n)
"""
