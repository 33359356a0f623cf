"""Queries that detect data quality issues and measure their impact on reported metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators import cleaning, quality, records
from deedbook.plans.steps import publish_table
from deedbook.queries.inputs import (
    RUN_DATE,
    SALES_CTE,
    open_warehouse,
    read_raw,
    read_sales,
)
from deedbook.sources import tables


def rejected_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return records with unparseable numbers or dates, along with the invalid field."""
    rejects = records.get_rejected_records(
        records.get_non_sale_records(read_raw(spark, data_dir), date.max)
    )
    return publish_table(open_warehouse(spark, location), tables.REJECTS, rejects)


REJECTED_RECORDS_SQL = f"""{SALES_CTE}
SELECT source_file, line_number, raw_line, fault[1] AS bad_field, fault[2] AS bad_value
FROM records WHERE fault IS NOT NULL
"""


def withheld_records(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return well-formed records excluded from sales because their contract date is missing or after `run_date`."""
    non_sales_df = records.get_non_sale_records(read_raw(spark, data_dir), run_date)
    return records.get_withheld_records(non_sales_df, run_date).drop("first_loaded_at")


WITHHELD_RECORDS_SQL = f"""{SALES_CTE}
SELECT source_file, line_number, raw_line, if(contract_date IS NULL, 'undated', 'future') AS reason, contract_date,
       (contract_date - DATE '2024-06-30')::INTEGER AS days_until_due
FROM records WHERE fault IS NULL AND coalesce(contract_date > '2024-06-30', true)
"""


def layout_census(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count records by number of semicolon delimiters and validation outcome to detect schema drift."""
    return quality.layout_census(
        records.parse_records(
            records.deduplicate_records(read_raw(spark, data_dir)), run_date
        )
    )


LAYOUT_CENSUS_SQL = f"""{SALES_CTE}
SELECT semicolons::INTEGER AS semicolons, file_format, count(*) AS record_count,
       count(DISTINCT source_file) AS file_count, count(fault) AS malformed,
       count(*) FILTER (fault IS NULL AND contract_date IS NULL) AS undated,
       count(*) FILTER (fault IS NULL AND contract_date > '2024-06-30') AS future_dated,
       count(*) FILTER (fault IS NULL AND contract_date <= '2024-06-30') AS accepted
FROM records GROUP BY ALL
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and whitespace padding of each text field in both layouts."""
    return quality.field_profile(records.deduplicate_records(read_raw(spark, data_dir)))


FIELD_PROFILE_SQL = f"""{SALES_CTE}
SELECT file_format, field_name, count(*) AS record_count, count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_values, count(*) FILTER (content LIKE ' %' OR content LIKE '% ') AS padded,
       max(length(content))::INTEGER AS max_length
FROM records UNPIVOT INCLUDE NULLS (content FOR field_name IN (
    district_code, property_id, sale_counter, property_name, unit_number, house_number, street_name, suburb,
    post_code, area_type, zone_code, nature_of_property, primary_purpose, strata_lot_number, sale_code,
    dealing_number, land_description, dimensions))
GROUP BY ALL
"""


def republished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that changed in a republished file, causing both the old and new versions to be counted."""
    return quality.republished_lines(
        records.deduplicate_records(read_raw(spark, data_dir))
    )


REPUBLISHED_LINES_SQL = f"""{SALES_CTE}
SELECT source_file, line_number, count(*) AS editions,
       first(raw_line ORDER BY first_loaded_at, raw_line) AS original_line,
       last(raw_line ORDER BY first_loaded_at, raw_line) AS latest_line, max(first_loaded_at) AS changed_at
FROM delivered GROUP BY source_file, line_number HAVING editions > 1
"""


def default_filter_gap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize, by reason, the sales that the dashboard excludes even when no filter is selected."""
    return quality.default_filter_gap(read_sales(spark, data_dir, run_date))


DEFAULT_FILTER_GAP_SQL = f"""{SALES_CTE}
SELECT CASE WHEN contract_year NOT BETWEEN 1990 AND 2026 THEN 'year_outside'
            WHEN post_code IS NULL THEN 'postcode_missing'
            WHEN list_contains(range(2000, 3001)::VARCHAR[], post_code) THEN 'shown'
            ELSE 'postcode_outside' END AS verdict,
       property_type, count(*) AS sales_count, sum(purchase_price)::DECIMAL(30, 2) AS price_sum
FROM sales GROUP BY ALL
"""


def double_counted_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find duplicate transactions that the dashboard counts more than once."""
    return cleaning.find_duplicate_transactions(read_sales(spark, data_dir, run_date))


DOUBLE_COUNTED_SALES_SQL = f"""{SALES_CTE}
SELECT property_id, unit_number, contract_date, purchase_price, count(*) AS copies,
       count(DISTINCT source_file) AS file_count,
       bool_or(source_file LIKE '%/weekly/%') AND bool_or(source_file LIKE '%/yearly/%') AS weekly_and_yearly
FROM sales WHERE property_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def multi_property_dealings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find dealings that cover multiple properties, where the repeated total price inflates sums and medians."""
    return cleaning.multi_property_dealings(read_sales(spark, data_dir, run_date))


MULTI_PROPERTY_DEALINGS_SQL = f"""{SALES_CTE}
SELECT dealing_number, count(DISTINCT property_id) AS property_count, count(*) AS sales_count,
       max(purchase_price) AS dealing_price, sum(purchase_price)::DECIMAL(30, 2) AS counted_price,
       max(price) / property_count AS price_per_property
FROM sales WHERE dealing_number IS NOT NULL AND property_id IS NOT NULL
GROUP BY dealing_number HAVING property_count > 1
"""


def price_outliers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find sales priced far from their local median, such as nominal-price transfers and data entry errors."""
    return cleaning.price_outliers(read_sales(spark, data_dir, run_date))


PRICE_OUTLIERS_SQL = f"""{SALES_CTE}, compared AS (
    SELECT *, median(purchase_price::DECIMAL(21, 3)) OVER (PARTITION BY post_code, property_type, contract_year) AS m
    FROM sales WHERE post_code IS NOT NULL AND price > 0
)
SELECT source_file, line_number, raw_line, purchase_price, m::DOUBLE AS group_median,
       if(purchase_price > m, 'high', 'low') AS direction
FROM compared WHERE purchase_price > 5 * m OR 5 * purchase_price < m
"""


def suburb_spelling_fixes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Suggest corrections for spelling variants that split one suburb across multiple rollup groups."""
    return cleaning.suggest_spelling_fixes(read_sales(spark, data_dir, run_date))


# DuckDB's `levenshtein` counts bytes, so check edit distance <= 1 explicitly:
# the strings must match before and after a single position.
SUBURB_SPELLING_FIXES_SQL = f"""{SALES_CTE}, spellings AS (
    SELECT post_code, suburb, regexp_replace(trim(upper(replace(suburb, 'ß', 'SS')), ' '), ' +', ' ', 'g') AS name,
           count(*) AS sales_count
    FROM sales WHERE post_code IS NOT NULL AND trim(suburb, ' ') != '' GROUP BY ALL
), names AS (
    SELECT post_code, name AS suggested, sum(sales_count)::BIGINT AS suggested_count FROM spellings GROUP BY ALL
)
SELECT post_code, suburb, suggested, sales_count, suggested_count
FROM spellings JOIN names USING (post_code)
WHERE abs(length(name) - length(suggested)) <= 1 AND list_bool_or(list_transform(range(length(name) + 1), lambda i:
    left(name, i) = left(suggested, i) AND (substr(name, i + 2) IN (substr(suggested, i + 1), substr(suggested, i + 2))
                                            OR substr(name, i + 1) = substr(suggested, i + 2))))
QUALIFY row_number() OVER (PARTITION BY post_code, suburb ORDER BY suggested_count DESC, suggested) = 1
    AND suburb != suggested
"""


def missing_postcode_fill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Suggest a postcode for each sale with a null postcode, since those sales match no filter."""
    return cleaning.suggest_postcodes(read_sales(spark, data_dir, run_date))


MISSING_POSTCODE_FILL_SQL = f"""{SALES_CTE}, ballots AS (
    SELECT s.source_file, s.line_number, s.raw_line, d.post_code, count(d.post_code) AS in_suburb,
           count(*) FILTER (s.street_name = d.street_name) AS on_street
    FROM (FROM sales WHERE post_code IS NULL) s
    LEFT JOIN (FROM sales WHERE regexp_full_match(post_code, '[0-9]{{4}}')) d USING (district_code, suburb)
    GROUP BY ALL
)
SELECT source_file, line_number, raw_line, post_code AS suggested_post_code,
       CASE WHEN on_street > 0 THEN 'street' WHEN in_suburb > 0 THEN 'suburb' ELSE 'none' END AS basis,
       if(on_street > 0, on_street, in_suburb) AS votes
FROM ballots
QUALIFY row_number() OVER (
    PARTITION BY source_file, line_number, raw_line ORDER BY on_street DESC, votes DESC, post_code) = 1
"""
