"""Market segmentation: cluster suburbs by median price, unit share and sales volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import PRICE
from deedbook.operators.percentiles import compute_exact_percentiles
from deedbook.sources.scratch import materialize

NUM_SEGMENTS = 5
MIN_SALES = 5

_FEATURE_EXPRS = {
    "price_score": "ln(median_price)",
    "unit_score": "unit_share",
    "activity_score": "ln(sales_count)",
}
_MAX_FIT_ATTEMPTS = 10
_MAX_UNEXPLAINED_VARIANCE = 0.5


def build_suburb_profiles(sales: DataFrame) -> DataFrame:
    """Return one row per suburb with at least `MIN_SALES` priced sales, with its three features as z-scores."""
    price_counts = (
        sales.filter("suburb IS NOT NULL AND purchase_price > 0")
        .groupBy("suburb", F.expr(PRICE).alias("value"))
        .agg(
            F.expr("count(*) AS n"), F.expr("count_if(property_type = 'Unit') AS units")
        )
    )
    profiles = materialize(
        compute_exact_percentiles(
            price_counts,
            ["suburb"],
            {"median_price": 0.5},
            {"sales_count": "n", "unit_sales": "units"},
        )
        .filter(f"sales_count >= {MIN_SALES}")
        .selectExpr(
            "suburb",
            "sales_count",
            "median_price",
            "unit_sales / sales_count AS unit_share",
        )
    )
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
            for expr in _FEATURE_EXPRS.values()
        )
    ).first()
    return profiles.withColumns(
        {
            name: (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(
                _FEATURE_EXPRS.items(), feature_stats
            )
        }
    )


def assign_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the profiles with k-means and add a zero-based `segment` column."""
    distinct_points = profiles.select(*_FEATURE_EXPRS).distinct()
    if distinct_points.count() <= num_segments:
        segment_lookup = distinct_points.withColumn(
            "segment", F.row_number().over(Window.orderBy(*_FEATURE_EXPRS)) - 1
        )
        return profiles.join(F.broadcast(segment_lookup), list(_FEATURE_EXPRS))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*_FEATURE_EXPRS)))
    return _fit_best_kmeans(vectors, num_segments).transform(vectors).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return the suburb count and the mean of each standardised feature per segment."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("suburbs"), *(F.avg(c).alias(c) for c in _FEATURE_EXPRS)
    )


def _fit_best_kmeans(vectors: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means and return the best model found.

    A poor initialisation can leave a cluster empty or most of the variance unexplained, in which case the
    fit is retried with another seed.
    """
    total_sum_of_squares = vectors.selectExpr(
        f"sum({' + '.join(f'{name} * {name}' for name in _FEATURE_EXPRS)})"
    ).first()[0]
    attempts = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments, seed=seed, maxIter=200, tol=1e-3, predictionCol="segment"
        ).fit(vectors)
        num_empty = num_segments - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((num_empty, model.summary.trainingCost, seed, model))
        if (
            not num_empty
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE * total_sum_of_squares
        ):
            break
    return min(attempts)[-1]
