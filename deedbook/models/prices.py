"""Valuation model: a linear yearly trend in log price, plus an additive effect for each categorical feature.

Effects are fitted one feature at a time, from coarse to fine, each as the shrunken mean of the remaining
residuals. The model is a table with one row per feature level, so it can have as many rows as there are
dwellings. Log values are stored as fixed-point integers (millionths): integer sums do not depend on the
order of addition, so refitting on the same sales gives identical results on any cluster.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import FIRST_YEAR
from deedbook.functions.numbers import area_in_square_metres
from deedbook.operators.joins import lookup_join
from deedbook.operators.percentiles import compute_exact_percentiles, count_values
from deedbook.operators.records import RECORD_KEY
from deedbook.operators.rollups import build_rollup
from deedbook.sources.scratch import materialize

CATEGORICAL_FEATURES = ("district", "kind", "suburb", "dwelling")

_FIXED_POINT_SCALE = 1_000_000
# Clip residuals at a factor of e in price to limit the influence of nominal-price transfers and data entry errors.
_MAX_RESIDUAL = _FIXED_POINT_SCALE
# Pseudo-count of zero-residual sales added to each level, which shrinks its effect towards zero.
_SHRINKAGE = 0.5


def build_price_features(sales: DataFrame) -> DataFrame:
    """Build model features for sales since 1990. A partial interest is priced as its `share` of the whole property."""
    area_bucket = F.floor(2 * F.ln(area_in_square_metres()))
    return sales.filter(f"contract_year >= {FIRST_YEAR}").select(
        *RECORD_KEY,
        "purchase_price",
        "contract_year",
        "property_type",
        F.expr(
            "if(percent_interest_of_sale BETWEEN 1 AND 99, percent_interest_of_sale / 100, 1) AS share"
        ),
        F.col("district_code").alias("district"),
        _category_key(
            "property_type", "nature_of_property", area_bucket.cast("string")
        ).alias("kind"),
        _category_key("district_code", "suburb").alias("suburb"),
        F.when(
            F.col("property_id").isNotNull(),
            _category_key("property_id", "unit_number"),
        ).alias("dwelling"),
    )


def fit(features: DataFrame) -> DataFrame:
    """Fit the model on sales with a positive price and return it as (term, level, effect) rows."""
    training_df = features.filter("purchase_price > 0").selectExpr(
        f"hash({', '.join(RECORD_KEY)}) AS sale",
        "contract_year",
        *CATEGORICAL_FEATURES,
        f"bigint(ln(double(purchase_price) / share) * {_FIXED_POINT_SCALE}) AS residual",
    )
    trend = _fit_trend(training_df)
    term_dfs = [
        training_df.sparkSession.sql(
            "VALUES ('trend', 'start', :start), ('trend', 'slope', :slope)", trend
        )
    ]
    residuals = training_df.withColumn(
        "residual", F.col("residual") - _linear_trend(**trend)
    )
    for feature in CATEGORICAL_FEATURES:
        clipped_sum = (
            f"sum(greatest(-{_MAX_RESIDUAL}, least(residual, {_MAX_RESIDUAL})))"
        )
        by_level = residuals.filter(f"{feature} IS NOT NULL").groupBy(feature)
        effects = by_level.agg(
            F.expr(f"bigint({clipped_sum} / double(count(*) + {_SHRINKAGE})) AS effect")
        )
        term_dfs.append(effects.selectExpr(f"'{feature}'", feature, "effect"))
        if feature != CATEGORICAL_FEATURES[-1]:
            with_effects = lookup_join(residuals, effects, [feature], "left")
            residuals = materialize(
                with_effects.withColumn(
                    "residual", F.expr("residual - coalesce(effect, 0)")
                ).drop(feature, "effect")
            )
    return reduce(DataFrame.union, term_dfs).toDF("term", "level", "effect")


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_price` to materialized features. Levels not seen in training have zero effect."""
    trend = dict(model.filter("term = 'trend'").select("level", "effect").collect())
    id_cols = [name for name in features.columns if name not in CATEGORICAL_FEATURES]
    levels = features.unpivot(id_cols, list(CATEGORICAL_FEATURES), "term", "level")
    effects_by_sale = lookup_join(levels, model, ["term", "level"], "left").groupBy(
        *id_cols
    )
    log_price = (
        _linear_trend(**trend) + F.coalesce(F.sum("effect"), F.lit(0))
    ) / _FIXED_POINT_SCALE
    return effects_by_sale.agg(
        (F.exp(log_price) * F.col("share")).alias("predicted_price")
    )


def evaluate_predictions(
    predictions: DataFrame, last_training_year: DataFrame
) -> tuple[float | None, float | None]:
    """Return the median absolute log error of the model and a baseline (the last training year's median per type)."""
    baseline = build_rollup(
        last_training_year.filter("purchase_price > 0"), ["property_type"]
    )
    estimates = (
        predictions.filter("purchase_price > 0")
        .join(F.broadcast(baseline), "property_type", "left")
        .selectExpr(
            "purchase_price",
            "stack(2, 'model', predicted_price, 'baseline', median_price) AS (method, guess)",
        )
    )
    error_counts = count_values(
        estimates, ["method"], "abs(ln(guess / double(purchase_price)))"
    )
    medians = dict(
        compute_exact_percentiles(error_counts, ["method"], {"error": 0.5}).collect()
    )
    return medians.get("model"), medians.get("baseline")


def _category_key(*cols: str | Column) -> Column:
    return F.array_join(F.array(*cols), ";", "")


def _linear_trend(start: int, slope: int) -> Column:
    return F.expr(f"{start}L + {slope}L * (contract_year - {FIRST_YEAR})")


def _fit_trend(training_df: DataFrame) -> dict[str, int]:
    """Fit a count-weighted linear trend to the yearly mean log prices. The slope is zero with fewer than two years."""
    exact_mean = F.expr("double(avg(cast(residual AS decimal(18,0))))")
    yearly_stats = (
        training_df.groupBy("contract_year").agg(F.count("*"), exact_mean).collect()
    )
    if len(yearly_stats) < 2:
        return {"start": round(yearly_stats[0][2]) if yearly_stats else 0, "slope": 0}
    years, counts, means = np.array(sorted(yearly_stats)).T
    slope, intercept = np.polyfit(years - FIRST_YEAR, means, 1, w=np.sqrt(counts))
    return {"start": round(intercept), "slope": round(slope)}
