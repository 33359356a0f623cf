"""Jobs that train and save a model, score with the saved copy and record its metrics in `model_quality`."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from deedbook.models import prices, segments, vacant_land, volumes
from deedbook.operators.records import RECORD_KEY
from deedbook.plans.steps import publish_table
from deedbook.sources import tables
from deedbook.sources.scratch import materialize
from deedbook.sources.warehouse import Draft, Warehouse

VACANT_LAND_MODEL = "vacant_land_model"

_log = logging.getLogger(__name__)


def predict_recent_sale_prices(
    warehouse: Warehouse, sales: DataFrame, last_training_year: int
) -> DataFrame:
    """Train on sales up to `last_training_year` and predict prices for all later sales, including unpriced ones."""
    features = materialize(prices.build_price_features(sales))
    with warehouse.publishing() as draft:
        draft.replace(
            tables.PRICE_MODEL,
            prices.fit(features.filter(f"contract_year <= {last_training_year}")),
        )
        holdout = features.filter(f"contract_year > {last_training_year}")
        predictions = materialize(
            prices.predict(holdout, draft.read(tables.PRICE_MODEL))
        )
        errors = prices.evaluate_predictions(
            predictions, features.filter(f"contract_year = {last_training_year}")
        )
        _record_model_metric(
            draft, tables.PRICE_MODEL.name, "median_absolute_log_error", *errors
        )
    return predictions.select(*RECORD_KEY, "purchase_price", "predicted_price")


def classify_vacant_land(
    warehouse: Warehouse, sales: DataFrame, last_training_year: int
) -> DataFrame:
    """Train on the labelled house sales up to `last_training_year` and score all other house sales."""
    houses = materialize(vacant_land.extract_house_features(sales))
    in_training_years = f"contract_year <= {last_training_year}"
    is_training = f"is_vacant IS NOT NULL AND {in_training_years}"
    with warehouse.publishing() as draft:
        draft.replace(
            tables.SUBURB_NORMS,
            vacant_land.compute_suburb_means(houses.filter(in_training_years)),
        )
        features = vacant_land.normalize_features(
            houses, draft.read(tables.SUBURB_NORMS)
        )
        model_path = draft.fresh_path(VACANT_LAND_MODEL)
        vacant_land.fit(features.filter(is_training)).save(model_path)
        scored = materialize(
            vacant_land.score(
                features.filter(f"NOT ({is_training})"), PipelineModel.load(model_path)
            )
        )
        _record_model_metric(
            draft,
            VACANT_LAND_MODEL,
            "area_under_roc",
            *vacant_land.compute_roc_auc(scored),
        )
    return scored.drop("has_number")


def segment_suburbs(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Cluster the suburbs, store the centroids, and return each suburb with its segment."""
    assignments = materialize(
        segments.assign_segments(segments.build_suburb_profiles(sales))
    )
    publish_table(
        warehouse, tables.SEGMENT_CENTRES, segments.compute_centroids(assignments)
    )
    return assignments.select(
        "suburb", "sales_count", "median_price", "unit_share", "segment"
    )


def forecast_volumes(warehouse: Warehouse, sales: DataFrame, year: int) -> DataFrame:
    """Forecast sales volumes for `year` from prior years and evaluate the forecast against actuals."""
    forecasts = materialize(volumes.forecast(sales, year))
    with warehouse.publishing() as draft:
        _record_model_metric(
            draft,
            "volume_forecast",
            "total_absolute_error",
            *volumes.evaluate_forecasts(forecasts),
        )
    return forecasts


def _record_model_metric(
    draft: Draft, model: str, metric: str, value: float | None, baseline: float | None
) -> None:
    _log.info(
        "%s: %s is %s, against %s for the baseline", model, metric, value, baseline
    )
    metric_df = draft.spark.sql(
        "VALUES (?, ?, double(?), double(?))", [model, metric, value, baseline]
    )
    draft.append(
        tables.MODEL_QUALITY, metric_df.toDF(*tables.MODEL_QUALITY.column_names)
    )
