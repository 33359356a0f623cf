"""Classifier that detects vacant land among sales recorded as houses.

Only the current file layout records the nature of the property, so the features are limited to fields
present in both layouts. Vacant land tends to lack a house number and to be cheap for its suburb, year
and area.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import FIRST_YEAR
from deedbook.functions.numbers import area_in_square_metres
from deedbook.operators.joins import lookup_join
from deedbook.operators.records import RECORD_KEY

# Nominal and extreme prices carry no signal. The date only adjusts for price trends, so it is nulled with the price.
_HAS_MARKET_PRICE = "purchase_price BETWEEN 5000 AND 100000000"
_FEATURE_EXPRS = {
    "log_price": f"if({_HAS_MARKET_PRICE}, ln(purchase_price), NULL)",
    "decades": f"if({_HAS_MARKET_PRICE}, greatest(contract_year, {FIRST_YEAR}) / 10, NULL)",
    "log_area": "ln(sqm)",
}
_MAX_DEVIATION = 3
_FEATURES = ["has_number", "zone_code", *_FEATURE_EXPRS]


def extract_house_features(sales: DataFrame) -> DataFrame:
    """Return the record key, label (`is_vacant`, null if unknown) and features of each house sale."""
    houses = sales.filter("property_type = 'House'").withColumn(
        "sqm", area_in_square_metres()
    )
    return houses.selectExpr(
        *RECORD_KEY,
        "nature_of_property = 'V' AS is_vacant",
        "contract_year",
        "suburb",
        "house_number IS NOT NULL AS has_number",
        "zone_code",
        *(f"{expression} AS {name}" for name, expression in _FEATURE_EXPRS.items()),
    )


def compute_suburb_means(houses: DataFrame) -> DataFrame:
    """Return the mean of each numeric feature per suburb. No labels are needed, so archived sales are included."""
    return houses.groupBy("suburb").agg(
        *(F.round(F.avg(name), 4).alias(f"usual_{name}") for name in _FEATURE_EXPRS)
    )


def normalize_features(houses: DataFrame, suburb_means: DataFrame) -> DataFrame:
    """Centre the numeric features of stored sales on the suburb mean and clip them; use 0 if either value is null."""
    deviations = {
        name: F.expr(
            f"least(greatest(coalesce({name} - usual_{name}, 0), -{_MAX_DEVIATION}), {_MAX_DEVIATION})"
        )
        for name in _FEATURE_EXPRS
    }
    return lookup_join(houses, suburb_means, ["suburb"], "left").withColumns(deviations)


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression. One null-feature example per class is added so that any input can be fitted."""
    prior = labelled.sparkSession.sql("VALUES (0D), (1D) AS prior(label)")
    examples = labelled.selectExpr("double(is_vacant) AS label", *_FEATURES)
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=1024)
    regression = LogisticRegression(regParam=0.005, tol=1e-4)
    # Every iteration scans every partition, so rebalance the narrow rows into fewer, full-size partitions first.
    training_data = examples.unionByName(prior, allowMissingColumns=True).hint(
        "rebalance"
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict the probability that each sale is vacant land."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        *RECORD_KEY, "has_number", "is_vacant", probability.alias("vacant_score")
    )


def compute_roc_auc(scored: DataFrame) -> tuple[float | None, float | None]:
    """Return the ROC AUC of the model and of the "no house number" baseline; both are None if a class is missing."""
    labelled = scored.filter("is_vacant IS NOT NULL").withColumn(
        "label", F.expr("double(is_vacant)")
    )
    missing_number_rate = dict(
        labelled.groupBy("is_vacant").agg(F.expr("avg(int(NOT has_number))")).collect()
    )
    if len(missing_number_rate) < 2:
        return None, None
    baseline_auc = (1 + missing_number_rate[True] - missing_number_rate[False]) / 2
    return (
        BinaryClassificationEvaluator(rawPredictionCol="vacant_score").evaluate(
            labelled
        ),
        baseline_auc,
    )
