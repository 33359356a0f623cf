import random
import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedbook.operators.comparables import appraise
from tests.support import assert_same_rows, make_line, collect_rows, make_sales_df

RESULT_COLUMNS = ("line_number", "comparables", "estimate", "largest_area_gap")


def build_house_lines(houses):
    return [
        make_line(
            postcode=postcode,
            id=property_id,
            signed=f"{contract_date:%Y%m%d}",
            area=area,
            price=price,
        )
        for postcode, property_id, contract_date, area, price in houses
    ]


def brute_force_comparables(houses):
    for line_number, (postcode, property_id, contract_date, area, _) in enumerate(
        houses, 1
    ):
        nearest = sorted(
            (abs(other[3] - area), (contract_date - other[2]).days, other[4])
            for other in houses
            if other[0] == postcode
            and other[1] != property_id
            and 1 <= (contract_date - other[2]).days <= 180
        )[:5]
        estimate = (
            statistics.median(price for *_, price in nearest) if nearest else None
        )
        yield line_number, len(nearest), estimate, nearest[-1][0] if nearest else None


def generate_skewed_markets():
    """Generate sales in skewed postcodes to stress the search: a dominant property or area, few dates, extreme areas."""
    rng = random.Random(11)

    def generate_market(postcode, count, sample_id, sample_day, sample_area):
        return [
            (
                postcode,
                sample_id(),
                date(2022, 1, 1) + timedelta(sample_day()),
                Decimal(sample_area()),
                rng.randint(1, 30) * 1000,
            )
            for _ in range(count)
        ]

    def make_sampler(hot_value, probability, max_value):
        return lambda: (
            hot_value if rng.random() < probability else rng.randint(1, max_value)
        )

    return [
        *generate_market(
            "mixed",
            300,
            make_sampler(1, 0.3, 60),
            make_sampler(9, 0.1, 500),
            make_sampler(50, 0.3, 90),
        ),
        *generate_market(
            "one owner",
            400,
            make_sampler(1, 0.95, 4),
            lambda: rng.choice([1, 2, 181]),
            make_sampler(5, 0, 900),
        ),
        *generate_market(
            "two owners",
            400,
            make_sampler(1, 0, 2),
            lambda: rng.choice([1, 2]),
            make_sampler(5, 0, 300),
        ),
        *generate_market(
            "one area",
            200,
            make_sampler(1, 0.5, 99),
            make_sampler(3, 0.5, 6),
            make_sampler(600, 0.9, 999),
        ),
        *generate_market(
            "extremes",
            20,
            make_sampler(1, 0, 9),
            make_sampler(1, 0, 9),
            lambda: rng.choice(["0.0001", "9" * 15 + ".9999"]),
        ),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_comparables_search_matches_brute_force(spark, request, crowded):
    if crowded:
        request.getfixturevalue("tiny_tasks")
    houses = generate_skewed_markets()
    appraisals = appraise(make_sales_df(spark, build_house_lines(houses)))
    assert_same_rows(
        collect_rows(appraisals, *RESULT_COLUMNS), list(brute_force_comparables(houses))
    )


def test_comparables_are_1_to_180_days_older(spark):
    contract_date = date(2023, 7, 1)
    houses = [
        ("2000", days, contract_date - timedelta(days), 500 + days, 1000 + days)
        for days in (0, 1, 180, 181)
    ]
    houses.append(("2000", "same day", contract_date, 500, 9))
    appraisal = appraise(make_sales_df(spark, build_house_lines(houses))).filter(
        "line_number = 1"
    )
    assert collect_rows(appraisal, *RESULT_COLUMNS) == [(1, 2, 1090.5, 180)]
