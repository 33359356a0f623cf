"""Queries for market-wide prices, sales volumes and settlement times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators import cleaning, market, rollups, sketches, timing
from deedbook.plans import export
from deedbook.queries.inputs import (
    PRICE_MEASURES_SQL,
    RUN_DATE,
    SALES_CTE,
    open_warehouse,
    read_sales,
)
from deedbook.sources.csv_reports import read_reports


def year_on_year_growth(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare median price and sales volume with the previous year, per suburb and property type."""
    return market.year_on_year_growth(read_sales(spark, data_dir, run_date))


YEAR_ON_YEAR_GROWTH_SQL = f"""{SALES_CTE}, yearly AS (
    SELECT suburb, property_type, contract_year, count(*) AS sales_count, median(price) AS median_price
    FROM sales WHERE suburb IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT y.*, coalesce(p.sales_count, 0) AS previous_count, p.median_price AS previous_median,
       y.median_price / p.median_price AS growth_factor
FROM yearly y LEFT JOIN yearly p
  ON p.suburb = y.suburb AND p.property_type = y.property_type AND p.contract_year = y.contract_year - 1
"""


def suburb_comparison(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each suburb's price quartiles, ratio to the market median and rank, by year and property type."""
    return market.suburb_comparison(read_sales(spark, data_dir, run_date))


SUBURB_COMPARISON_SQL = f"""{SALES_CTE}, used AS (
    SELECT *, median(price) OVER (PARTITION BY property_type, contract_year) AS market
    FROM shown WHERE suburb IS NOT NULL AND price > 0
)
SELECT suburb, property_type, contract_year, count(*) AS sales_count, quantile_cont(price, 0.25) AS p25_price,
       median(price) AS median_price, quantile_cont(price, 0.75) AS p75_price, median(price) / market AS market_ratio,
       (rank() OVER (PARTITION BY property_type, contract_year
                     ORDER BY median(purchase_price::DECIMAL(21, 3)) DESC))::INTEGER AS price_rank
FROM used GROUP BY suburb, property_type, contract_year, market
"""


def suburb_league_by_year(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each year's top ten suburbs by sales volume, with market share and previous year's rank."""
    return market.rank_suburbs_by_volume(read_sales(spark, data_dir, run_date))


SUBURB_LEAGUE_BY_YEAR_SQL = f"""{SALES_CTE}, league AS (
    SELECT contract_year, suburb,
           (row_number() OVER (PARTITION BY contract_year ORDER BY count(*) DESC, suburb))::INTEGER AS suburb_rank,
           count(*) AS sales_count, count(*) / sum(count(*)) OVER (PARTITION BY contract_year) AS market_share
    FROM shown WHERE suburb IS NOT NULL GROUP BY contract_year, suburb
)
SELECT y.*, p.suburb_rank AS previous_rank
FROM league y LEFT JOIN league p ON p.suburb = y.suburb AND p.contract_year = y.contract_year - 1
WHERE y.suburb_rank <= 10
"""


def postcode_map_bands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bucket postcodes into five price bands per year for a choropleth map."""
    return market.assign_postcode_bands(read_sales(spark, data_dir, run_date))


POSTCODE_MAP_BANDS_SQL = f"""{SALES_CTE}
SELECT contract_year, post_code, count(*) AS sales_count, median(price) AS median_price,
       (1 + floor(5 * (rank() OVER (PARTITION BY contract_year ORDER BY median(purchase_price::DECIMAL(21, 3))) - 1)
                  / count(*) OVER (PARTITION BY contract_year)))::INTEGER AS price_band
FROM shown WHERE price > 0 GROUP BY contract_year, post_code
"""


def dashboard_bias(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the dashboard's average and median of medians with the true mean and median."""
    return market.dashboard_bias(read_sales(spark, data_dir, run_date))


DASHBOARD_BIAS_SQL = f"""{SALES_CTE}, marked AS (
    SELECT *, median(price) OVER cell AS cell_median, row_number() OVER cell = 1 AS speaks_for_cell
    FROM shown WINDOW cell AS (PARTITION BY contract_year, post_code, property_type)
)
SELECT contract_year, count(*) AS sales_count, count(price) AS priced_count,
       sum(purchase_price)::DOUBLE / count(*) AS dashboard_average, avg(price) AS true_average,
       median(cell_median) FILTER (speaks_for_cell) AS dashboard_median, median(price) AS true_median
FROM marked GROUP BY ROLLUP (contract_year) HAVING count(*) > 0
"""


def cleaned_price_trends(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute quarterly sales volume, total value and exact median price.

    Excludes duplicates, partial interests, multi-property dealings and nominal prices.
    """
    transfers = cleaning.filter_market_transfers(read_sales(spark, data_dir, run_date))
    return rollups.build_rollup(
        transfers, ["contract_year", "contract_quarter", "property_type"]
    )


CLEANED_PRICE_TRENDS_SQL = f"""{SALES_CTE}, alone AS (
    SELECT *, coalesce('id ' || property_id,
                       if(house_number || street_name || suburb IS NULL, NULL, 'at ' || full_address),
                       'sale ' || row_number() OVER ()) AS dwelling
    FROM sales
    QUALIFY dealing_number IS NULL OR count(DISTINCT property_id) OVER (PARTITION BY dealing_number) <= 1
), transfers AS (
    FROM alone WHERE price >= 1000 AND ifnull(percent_interest_of_sale, 100) NOT BETWEEN 1 AND 99
    QUALIFY row_number() OVER (
        PARTITION BY dwelling, unit_number, contract_date, property_type ORDER BY purchase_price DESC) = 1
)
SELECT contract_year, contract_quarter, property_type, {PRICE_MEASURES_SQL} FROM transfers GROUP BY ALL
"""


def market_cube(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a cube of sales volume, total value and exact median price over year, district and property type."""
    return market.market_cube(read_sales(spark, data_dir, run_date))


MARKET_CUBE_SQL = f"""{SALES_CTE}
SELECT grouping(contract_year, district_code, property_type)::INTEGER AS totalled_over,
       contract_year, district_code, property_type, {PRICE_MEASURES_SQL}
FROM sales GROUP BY CUBE (contract_year, district_code, property_type) HAVING count(*) > 0
"""


def rolling_annual_median(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a rolling median price over the trailing four quarters to smooth low-volume local markets."""
    return market.compute_rolling_median(read_sales(spark, data_dir, run_date))


ROLLING_ANNUAL_MEDIAN_SQL = f"""{SALES_CTE}
SELECT DISTINCT post_code, property_type, contract_year, contract_quarter,
       count(*) OVER span AS sales_count, median(price) OVER span AS median_price
FROM sales WHERE post_code IS NOT NULL AND price > 0
WINDOW span AS (PARTITION BY post_code, property_type ORDER BY contract_year * 4 + contract_quarter RANGE 3 PRECEDING)
"""


def land_price_per_sqm(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the median house price per square metre by district, zone and year."""
    return market.compute_land_prices(read_sales(spark, data_dir, run_date))


LAND_PRICE_PER_SQM_SQL = f"""{SALES_CTE}
SELECT district_code, zone_code, contract_year, count(*) AS sales_count, median(sqm) AS median_sqm,
       median(price / sqm) AS median_price_per_sqm
FROM (SELECT *, area::DOUBLE * if(area_type = 'H', 10000, 1) AS sqm FROM sales)
WHERE property_type = 'House' AND price > 0 AND area > 0 AND area_type IN ('M', 'H') GROUP BY ALL
"""


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute approximate price quantiles by year and property type."""
    return sketches.estimate_price_quantiles(read_sales(spark, data_dir, run_date))


def reporting_lag(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the lag from contract date to weekly load, which indicates how provisional recent figures are."""
    return timing.reporting_lag(read_sales(spark, data_dir, run_date))


REPORTING_LAG_SQL = f"""{SALES_CTE}
SELECT date_trunc('month', first_loaded_at)::DATE AS load_month, count(*) AS sales_count,
       count(*) FILTER (days < 0) AS early_count, count(*) FILTER (days > 365) AS over_year_count,
       median(days) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT *, first_loaded_at::DATE - contract_date AS days FROM sales WHERE source_file LIKE '%/weekly/%')
GROUP BY ALL
"""


def settlement_periods(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the days from contract to settlement by year and property type."""
    return timing.settlement_periods(read_sales(spark, data_dir, run_date), run_date)


SETTLEMENT_PERIODS_SQL = f"""{SALES_CTE}
SELECT settlement_year, property_type, count(*) AS sales_count, count(*) FILTER (days < 0) AS reversed_count,
       count(*) FILTER (days > 365) AS over_year_count, median(days) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, settlement_date - contract_date AS days FROM sales WHERE settlement_date <= '2024-06-30')
GROUP BY ALL
"""


def unsettled_backlog(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the count and value of contracts signed but not yet settled, per district and month end."""
    return timing.unsettled_backlog(read_sales(spark, data_dir, run_date), run_date)


UNSETTLED_BACKLOG_SQL = f"""{SALES_CTE}, month_ends AS (
    SELECT last_day(unnest(range(DATE '1990-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))) AS month_end
)
SELECT month_end, district_code, count(*) AS open_sales, sum(purchase_price)::DECIMAL(30, 2) AS open_value
FROM sales JOIN month_ends ON contract_date <= month_end AND month_end < settlement_date GROUP BY ALL
"""


def report_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Export the sales matching the default filters as yearly CSV reports, and read them back."""
    path = export.export_reports(
        open_warehouse(spark, location), read_sales(spark, data_dir, run_date)
    )
    return read_reports(spark, path)


REPORT_EXPORT_SQL = f"""{SALES_CTE}
SELECT contract_year, contract_date, settlement_date, property_name, full_address, suburb, post_code, property_type,
       purchase_price
FROM shown
"""
