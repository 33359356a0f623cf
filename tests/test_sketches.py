"""Check approximate aggregates against exact results."""

import math

from deedbook.operators import sketches
from deedbook.queries import dashboard, market
from deedbook.queries.inputs import SALES_CTE
from deedbook.sources import tables
from tests.support import LOADED_AT, make_df, collect_rows, query_rows


def is_within_rank_error(estimate, sorted_values, fraction, rank_error) -> bool:
    count = len(sorted_values)
    min_rank = math.floor((fraction - rank_error) * count)
    max_rank = math.ceil((fraction + rank_error) * count) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def query_exact_by_selection(data_dir, measures):
    return query_rows(
        data_dir,
        f"""{dashboard.WITH_MATCHED} SELECT selection_id, {measures}
            FROM filter_selections LEFT JOIN matched USING (selection_id) GROUP BY 1 ORDER BY 1""",
    )


def test_approx_quantiles_are_within_half_percent_rank_error(spark, medium_dir):
    exact_sql = f"{SALES_CTE} SELECT contract_year, property_type, list(price ORDER BY price) FROM sales WHERE price > 0"
    groups = sorted(query_rows(medium_dir, f"{exact_sql} GROUP BY ALL"))
    estimates = sorted(collect_rows(market.approx_price_quantiles(spark, medium_dir)))
    for row, (*key, prices) in zip(estimates, groups, strict=True):
        assert row[:3] == (*key, len(prices))
        assert list(row[3:]) == sorted(row[3:])
        assert all(
            is_within_rank_error(value, prices, p, 0.005)
            for value, p in zip(row[3:], (0.1, 0.5, 0.9, 0.99))
        )


def test_approx_distinct_property_counts_are_within_five_percent(spark, medium_dir):
    estimates = sorted(
        collect_rows(dashboard.approx_distinct_properties(spark, medium_dir))
    )
    exact_counts = query_exact_by_selection(
        medium_dir, "count(post_code), count(DISTINCT property_id)"
    )
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == exact[:2]
        assert abs(estimate[2] - exact[2]) <= (
            max(3, 0.05 * exact[2]) if exact[2] else 0
        )


def test_approx_medians_are_within_two_percent_rank_error(spark, medium_dir):
    estimates = sorted(
        collect_rows(dashboard.approx_median_by_selection(spark, medium_dir))
    )
    exact_rows = query_exact_by_selection(
        medium_dir, "list(price ORDER BY price) FILTER (price IS NOT NULL)"
    )
    for (*id_and_count, estimate), (selection_id, prices) in zip(
        estimates, exact_rows, strict=True
    ):
        assert id_and_count == [selection_id, len(prices or [])]
        assert (
            is_within_rank_error(estimate, prices, 0.5, 0.02)
            if prices
            else estimate is None
        )


def test_sketches_stay_small_and_accurate_after_compression(spark):
    sales = spark.range(600_000).selectExpr(
        "int(2020 + id % 3) AS contract_year",
        "'2000' AS post_code",
        "'House' AS property_type",
        "string(id div 2) AS property_id",
        "id AS purchase_price",
    )
    match_all_selection = make_df(
        spark, tables.FILTER_SELECTIONS, [(1, LOADED_AT, None, None, None)]
    )
    property_sketches = sketches.build_property_sketches(sales)
    price_sketches = sketches.build_price_sketches(sales)
    assert (
        property_sketches.union(price_sketches)
        .selectExpr("max(length(sketch))")
        .first()[0]
        < 25_000
    )
    assert (
        abs(
            sketches.estimate_distinct_properties(
                property_sketches, match_all_selection
            ).first()[2]
            / 300_000
            - 1
        )
        < 0.05
    )
    assert is_within_rank_error(
        sketches.estimate_median_prices(price_sketches, match_all_selection).first()[2],
        range(600_000),
        0.5,
        0.02,
    )
