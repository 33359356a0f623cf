import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from deedbook.functions.numbers import log_bucket
from deedbook.operators.percentiles import (
    compute_exact_percentiles,
    rank_descending,
    count_values,
)
from tests.support import assert_same_rows, collect_rows

PERCENTILE_FRACTIONS = {
    "lowest": 0,
    "p10": 0.1,
    "p25": 0.25,
    "middle": 0.5,
    "p90": 0.9,
    "highest": 1,
}


@pytest.fixture(params=["ordinary groups", "hot groups"])
def either_size(request):
    if request.param == "hot groups":
        request.getfixturevalue("tiny_tasks")


def test_percentiles_match_numpy(spark, either_size):
    rng = random.Random(5)
    rows = [
        ("wide", rng.lognormvariate(10, 3) * rng.choice([1, 1, -1, 0]))
        for _ in range(900)
    ]
    rows += [("one band", 1e6 + rng.random()) for _ in range(200)]
    rows += [(None, rng.choice([None, float(rng.randint(1, 40))])) for _ in range(300)]
    rows += [("single", 3.0), ("pair", 1.0), ("pair", 4.0), ("no values", None)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                key,
                len(values),
                *(
                    np.quantile(non_null, p) if non_null else None
                    for p in PERCENTILE_FRACTIONS.values()
                ),
            )
        )

    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["key", "amount"]))
    assert_same_rows(
        compute_exact_percentiles(
            count_values(df, ["key"], "amount"),
            ["key"],
            PERCENTILE_FRACTIONS,
            {"size": "n"},
        ),
        expected,
    )


def test_decimal_interpolation_preserves_precision(spark):
    df = spark.sql(
        "VALUES (1, 999999999999999.01BD), (1, 999999999999999.02BD) AS prices(key, price)"
    )
    median_df = compute_exact_percentiles(
        count_values(df, ["key"], "price"),
        ["key"],
        {"middle": 0.5},
        result_type="decimal(21,3)",
    )
    assert median_df.first().middle == Decimal("999999999999999.015")


def test_rank_is_one_plus_count_of_higher_rows_in_group(spark, either_size):
    rng = random.Random(6)
    rows = [
        (i, rng.choice("aab"), float(rng.choice([7, rng.randint(-30, 30)])))
        for i in range(300)
    ]
    rows.append((0, "c", 1.0))
    expected = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["id", "key", "amount"]))
    ranked_df = rank_descending(df, ["key"], "amount", "place")
    assert_same_rows(collect_rows(ranked_df, "id", "key", "amount", "place"), expected)


def test_log_buckets_preserve_value_order(spark):
    values = [-1e19, -5.0, -0.001, 0.0, 0.001, 0.5, 600.0, 601.0, 1e19, None]
    *buckets, null_bucket = (
        bucket
        for (bucket,) in collect_rows(
            spark.createDataFrame(pa.table({"x": values})), log_bucket("x")
        )
    )
    assert null_bucket is None
    assert buckets == sorted(set(buckets))
    assert buckets[-1] - buckets[0] < 100_000
