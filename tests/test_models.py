"""Compare price indexes with a dense least-squares fit and evaluate the other models on held-out sales."""

import math
from collections import Counter

import numpy as np
import pytest

from deedbook.models import indexes, prices, segments, volumes
from deedbook.operators.dwellings import build_repeat_sale_pairs
from deedbook.plans import modelling
from deedbook.queries import models
from deedbook.queries.inputs import SALES_CTE, read_sales
from deedbook.queries.properties import REPEAT_SALE_PAIRS_SQL
from deedbook.sources import tables
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    write_input_file,
    read_input_rows,
    make_line,
    collect_rows,
    make_sales_df,
    query_rows,
)


def one_hot_encode(labels, levels):
    return np.array([[label == level for level in levels] for label in labels], float)


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, float)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def read_model_metrics(warehouse):
    [metrics] = collect_rows(
        warehouse.read(tables.MODEL_QUALITY), "model_value", "baseline_value"
    )
    return metrics


def test_repeat_sales_index_matches_least_squares_fit(spark, small_dir):
    pairs = query_rows(
        small_dir,
        f"""SELECT year(bought_on) AS a, year(sold_on) AS b, ln(price_ratio) FROM ({REPEAT_SALE_PAIRS_SQL})
            WHERE 1990 <= a AND a < b AND sold_for <= 20 * bought_for AND bought_for <= 20 * sold_for""",
    )
    buy_years, sell_years, log_ratios = zip(*pairs)
    counts = Counter(buy_years + sell_years)
    years = sorted(counts)
    coefs = [
        0,
        *np.linalg.lstsq(
            one_hot_encode(sell_years, years[1:])
            - one_hot_encode(buy_years, years[1:]),
            log_ratios,
        )[0],
    ]
    expected = [
        (year, counts[year], 100 * math.exp(coef)) for year, coef in zip(years, coefs)
    ]
    assert_same_rows(models.repeat_sales_index(spark, small_dir), expected)


def test_mix_adjusted_index_matches_least_squares_fit(spark, small_dir):
    rows = query_rows(
        small_dir,
        f"""{SALES_CTE} SELECT contract_year, contract_quarter, suburb, property_type, ln(price) FROM sales
            WHERE contract_year >= 1990 AND suburb IS NOT NULL AND price >= 1000""",
    )
    quarters = [row[:2] for row in rows]
    strata = [row[2:4] for row in rows]
    periods = sorted(set(quarters))
    design_matrix = np.hstack(
        [one_hot_encode(quarters, periods[1:]), one_hot_encode(strata, set(strata))]
    )
    coefs = [0, *np.linalg.lstsq(design_matrix, [row[4] for row in rows])[0]]
    expected = [
        (*period, quarters.count(period), 100 * math.exp(coef))
        for period, coef in zip(periods, coefs)
    ]
    assert_same_rows(models.mix_adjusted_index(spark, small_dir), expected)


def test_index_is_null_for_periods_disconnected_from_base_period(spark):
    history = [
        ("A", 2000, 1000),
        ("A", 2001, 20000),
        ("B", 2001, 4000),
        ("B", 2005, 2000),
    ]
    history += [("C", 2002, 5000), ("C", 2003, 7000)]
    lines = [
        make_line(id=name, suburb=name, signed=f"{year}0101", price=price)
        for name, year, price in history
    ]
    sales = make_sales_df(spark, lines)
    expected = [
        (2000, 100.0),
        (2001, 2000.0),
        (2002, None),
        (2003, None),
        (2005, 1000.0),
    ]
    for index_df in (
        indexes.repeat_sales_index(build_repeat_sale_pairs(sales)),
        indexes.mix_adjusted_index(sales),
    ):
        assert_same_rows(
            collect_rows(index_df, "contract_year", "price_index"), expected
        )


def test_price_model_beats_baseline_deterministically_without_leakage(
    spark, medium_dir, warehouse
):
    predictions = {
        row[:3]: row[4]
        for row in collect_rows(
            models.price_model(spark, medium_dir, location=warehouse.location)
        )
    }
    holdout_rows = query_rows(
        medium_dir,
        f"""{SALES_CTE} SELECT source_file, line_number, raw_line, price,
                   median(price) FILTER (contract_year = 2022 AND price > 0) OVER (PARTITION BY property_type)
            FROM sales QUALIFY contract_year >= 2023""",
    )
    assert predictions.keys() == {row[:3] for row in holdout_rows}
    assert all(0 < value < math.inf for value in predictions.values())
    ratios = [
        (predictions[row[:3]] / row[3], row[4] / row[3])
        for row in holdout_rows
        if (row[3] or 0) > 0
    ]
    model_error, baseline_error = np.median(np.abs(np.log(ratios)), axis=0)
    assert model_error < 0.5 * baseline_error
    assert read_model_metrics(warehouse) == pytest.approx((model_error, baseline_error))

    features = prices.build_price_features(
        read_sales(spark, medium_dir, RUN_DATE)
    ).repartition(3)
    refitted_model = prices.fit(features.filter("contract_year <= 2022"))
    unlabelled_predictions = prices.predict(
        features.filter("contract_year > 2022").drop("purchase_price"), refitted_model
    )
    assert {
        row[:3]: row[-1] for row in collect_rows(unlabelled_predictions)
    } == predictions


def test_vacant_land_classifier_beats_house_number_baseline(
    spark, medium_dir, warehouse
):
    result = models.vacant_land_classifier(
        spark, medium_dir, location=warehouse.location
    )
    scores_by_key = {row[:4]: row[4] for row in collect_rows(result)}
    houses = query_rows(
        medium_dir,
        f"""{SALES_CTE} SELECT source_file, line_number, raw_line, nature_of_property = 'V', house_number IS NULL
            FROM sales WHERE property_type = 'House' AND (nature_of_property IS NULL OR contract_year >= 2020)""",
    )
    assert scores_by_key.keys() == {row[:4] for row in houses}
    assert all(0 <= score <= 1 for score in scores_by_key.values())
    labels, baseline_scores, scores = zip(
        *((*row[3:], scores_by_key[row[:4]]) for row in houses if row[3] is not None)
    )
    aucs = compute_roc_auc(labels, scores), compute_roc_auc(labels, baseline_scores)
    assert aucs[0] > aucs[1] + 0.1
    assert read_model_metrics(warehouse) == pytest.approx(aucs, abs=0.002)


def test_holdout_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    def flip_holdout_label(line):
        fields = line.split(";")
        if len(fields) > 24 and fields[13].strip() >= "2020" and fields[17]:
            fields[17] = "R" if fields[17] == "V" else "V"
        return ";".join(fields)

    raw_rows = [
        (*row[:2], flip_holdout_label(row[2]), *row[3:])
        for row in read_input_rows(small_dir, tables.RAW_RECORDS)
    ]
    write_input_file(tmp_path, tables.RAW_RECORDS, raw_rows)
    original, flipped = (
        collect_rows(models.vacant_land_classifier(spark, str(data_dir)))
        for data_dir in (small_dir, tmp_path)
    )
    assert Counter(row[3] for row in original) != Counter(row[3] for row in flipped)
    assert_same_rows(
        *([(*row[:2], row[4]) for row in rows] for rows in (original, flipped))
    )


def test_suburb_clustering_converges(spark, medium_dir, warehouse):
    rows = collect_rows(
        models.suburb_segments(spark, medium_dir, location=warehouse.location)
    )
    profiles_sql = f"""{SALES_CTE} SELECT suburb, count(*), median(price), avg((property_type = 'Unit')::INTEGER)
                   FROM sales WHERE suburb IS NOT NULL AND price > 0 GROUP BY suburb HAVING count(*) >= 5"""
    assert_same_rows([row[:4] for row in rows], query_rows(medium_dir, profiles_sql))

    points = np.array(
        [
            (math.log(price), unit_share, math.log(count))
            for _, count, price, unit_share, _ in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert np.allclose(
        [
            row[2:]
            for row in sorted(collect_rows(warehouse.read(tables.SEGMENT_CENTRES)))
        ],
        centroids,
    )


@pytest.mark.parametrize(("distinct_points", "expected"), [(1, 1), (5, 5), (6, 5)])
def test_uses_as_many_segments_as_distinct_points_allow(
    spark, distinct_points, expected
):
    lines = [
        make_line(suburb=f"S{i}", price=1000 * min(i + 1, distinct_points))
        for i in range(20)
    ] * 5
    assignments = segments.assign_segments(
        segments.build_suburb_profiles(make_sales_df(spark, lines))
    )
    assert {segment for (segment,) in collect_rows(assignments, "segment")} == set(
        range(expected)
    )


def test_volume_forecast_beats_prior_year_baseline_without_leakage(
    spark, medium_dir, warehouse
):
    rows = collect_rows(
        models.volume_forecast(spark, medium_dir, location=warehouse.location)
    )
    counts_sql = f"""{SALES_CTE} SELECT district_code, q, count(*) FILTER (contract_year = 2022 AND contract_quarter = q),
                        count(*) FILTER (contract_year = 2021 AND contract_quarter = q)
                 FROM (SELECT *, unnest([1, 2, 3, 4]) AS q FROM sales WHERE district_code != '')
                 GROUP BY 1, 2 HAVING bool_or(contract_year BETWEEN 1990 AND 2021)"""
    assert_same_rows([row[:4] for row in rows], query_rows(medium_dir, counts_sql))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    errors = abs(forecast - actual).sum(), abs(baseline - actual).sum()
    assert (forecast >= 0).all()
    assert errors[0] < errors[1]
    assert read_model_metrics(warehouse) == pytest.approx(errors)

    train_only_forecast = volumes.forecast(
        read_sales(spark, medium_dir, RUN_DATE).filter("contract_year < 2022"), 2022
    )
    assert_same_rows(
        train_only_forecast.drop("actual_sales"), [row[:2] + row[3:] for row in rows]
    )


def test_models_handle_empty_training_set(spark, warehouse):
    sales = make_sales_df(spark, [make_line(signed="20240115", suburb="", area="")])
    assert (
        modelling.predict_recent_sale_prices(warehouse, sales, 2022)
        .first()
        .predicted_price
        > 0
    )
    assert modelling.classify_vacant_land(
        warehouse, sales, 2019
    ).first().vacant_score == pytest.approx(0.5)
    assert modelling.forecast_volumes(warehouse, sales, 2022).isEmpty()
    assert modelling.segment_suburbs(warehouse, sales).isEmpty()
    assert indexes.mix_adjusted_index(sales).isEmpty()
    assert indexes.repeat_sales_index(build_repeat_sale_pairs(sales)).isEmpty()
