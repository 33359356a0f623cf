"""Queries that fit price indexes and valuation, segmentation and forecasting models to the sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.models import indexes
from deedbook.operators import dwellings
from deedbook.plans import modelling
from deedbook.queries.inputs import RUN_DATE, open_warehouse, read_sales


def repeat_sales_index(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a yearly price index from repeat sales of the same dwellings."""
    return indexes.repeat_sales_index(
        dwellings.build_repeat_sale_pairs(read_sales(spark, data_dir, run_date))
    )


def mix_adjusted_index(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a quarterly price index that controls for the mix of suburbs and property types sold."""
    return indexes.mix_adjusted_index(read_sales(spark, data_dir, run_date))


def price_model(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2022,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Predict the price of every sale after `last_training_year` from its location, property type, size and date."""
    sales = read_sales(spark, data_dir, run_date)
    return modelling.predict_recent_sale_prices(
        open_warehouse(spark, location), sales, last_training_year
    )


def vacant_land_classifier(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2019,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Predict the vacant land probability of each house sale outside the training set, including archived sales."""
    sales = read_sales(spark, data_dir, run_date)
    return modelling.classify_vacant_land(
        open_warehouse(spark, location), sales, last_training_year
    )


def suburb_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Cluster suburbs into five market segments by price, share of units and sales activity."""
    return modelling.segment_suburbs(
        open_warehouse(spark, location), read_sales(spark, data_dir, run_date)
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Forecast each district's quarterly sales volume in `year` from prior years, and return it with the actuals."""
    return modelling.forecast_volumes(
        open_warehouse(spark, location), read_sales(spark, data_dir, run_date), year
    )
