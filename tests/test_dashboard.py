from decimal import Decimal

import pytest

from deedbook.functions.filters import Filters
from deedbook.functions.labels import format_dollars
from deedbook.operators import dashboard, rollups
from deedbook.sources.scratch import materialize
from tests.support import (
    RUN_DATE,
    make_archived_line,
    assert_same_rows,
    make_line,
    collect_rows,
    make_sales_df,
)


@pytest.fixture(scope="module")
def stats(spark):
    groups = {
        ("2000", ""): [100, 200, 700],
        ("2001", ""): [1000, ""],
        ("2001", "1"): [""],
        ("3644", ""): [5000],
        ("", ""): [9000],
    }
    lines = [
        make_line(postcode=postcode, unit=unit, price=price)
        for (postcode, unit), prices in groups.items()
        for price in prices
    ]
    return materialize(
        rollups.build_rollup(make_sales_df(spark, lines), rollups.STATS_KEYS)
    )


def test_rollups_count_unpriced_sales_and_keep_null_keys(stats):
    expected = [
        ("2000", "House", 3, 1000, 200.0),
        ("2001", "House", 2, 1000, 1000.0),
        ("2001", "Unit", 1, None, None),
        ("3644", "House", 1, 5000, 5000.0),
        (None, "House", 1, 9000, 9000.0),
    ]
    assert_same_rows(stats.drop("contract_year"), expected)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (Filters(), (6, 2000 / 6, 600.0, "6", "$333", "$600")),
        (Filters([], [], []), (6, 2000 / 6, 600.0, "6", "$333", "$600")),
        (
            Filters(post_codes=["3644", "3644", None]),
            (1, 5000.0, 5000.0, "1", "$5,000", "$5,000"),
        ),
        (Filters(property_types=["Unit"]), (1, None, None, "1", "N/A", "N/A")),
        (Filters(years=[1990]), (None, None, None, "N/A", "N/A", "N/A")),
    ],
)
def test_headline_stats_average_over_all_sales_and_use_median_of_medians(
    stats, filters, expected
):
    assert_same_rows(dashboard.get_headline_stats(stats, filters), [expected])


def test_dollar_labels_round_half_to_even(spark):
    prices = spark.sql(
        "SELECT explode(array(2.5D, 3.5D, 1249999.5D, 0D, -5000D)) AS price"
    )
    labels = [label for (label,) in collect_rows(prices, format_dollars("price"))]
    assert labels == ["$2", "$4", "$1,250,000", "N/A", "$-5,000"]


def test_top_suburbs_drop_null_suburb_after_applying_limit(spark):
    lines = [make_line(suburb=name) for name in [*"ABCDEFGHIJK", "", "", "K"]] + [
        make_line(suburb="K", unit="1")
    ]
    by_suburb = rollups.build_rollup(make_sales_df(spark, lines), rollups.SUBURB_KEYS)
    actual = collect_rows(
        dashboard.get_top_suburbs(by_suburb), "suburb_rank", "suburb", "suburb_total"
    )
    assert actual == [
        (1, "K", 3),
        (1, "K", 3),
        *((rank, name, 1) for rank, name in enumerate("ABCDEFGH", 2)),
    ]


def test_suburb_matrix_caps_medians_and_distinguishes_no_sales_from_null_prices(spark):
    top_suburbs = spark.sql(
        """VALUES ('A', 1, 'House', 2L, 3000001D), ('A', 1, 'Unit', 1L, 3000000D), ('B', 2, 'Unit', 1L, NULL)
           AS busiest(suburb, suburb_rank, property_type, sales_count, median_price)"""
    )
    assert sorted(collect_rows(dashboard.build_suburb_matrix(top_suburbs))) == [
        ("A", 1, 2, 1, 3000001, 3000000, 3000000, 3000000, True, False),
        ("B", 2, 0, 1, 0, None, 0, None, False, None),
    ]


def test_recent_sales_report_lists_settled_sales_latest_first(spark):
    lines = [
        make_line(settled="20240226", area="650.50"),
        make_line(
            settled="20240630", price="", area="", area_type="", purpose="", zone=""
        ),
        make_line(settled="20240201", price="1200.5", area="0", interest="50"),
        make_line(settled="20240701"),
        make_archived_line(),
    ]
    report = dashboard.format_recent_sales_report(
        rollups.recent_sales(make_sales_df(spark, lines), RUN_DATE)
    )
    display_df = dashboard.with_display_headings(report)
    assert display_df.columns[:6] == [
        "Settlement Date",
        "Contract Date",
        "Address",
        "Suburb",
        "Postcode",
        "Type",
    ]
    assert collect_rows(
        display_df, "Price", "% Interest Sold", "Area", "Primary Purpose", "Zone"
    ) == [
        ("$", 100, " ", "-", "-"),
        ("$900000", 100, "650.5 M", "RESIDENCE", "R2"),
        ("$1200.5", 50, "0 M", "RESIDENCE", "R2"),
    ]


def test_recent_sales_limit_breaks_ties_by_line_number(spark):
    sales = make_sales_df(
        spark, [make_line(settled="20240301", price=number) for number in range(1, 52)]
    )
    actual = collect_rows(
        rollups.recent_sales(sales, RUN_DATE), "list_position", "purchase_price"
    )
    assert actual == [(number, Decimal(number)) for number in range(1, 51)]
