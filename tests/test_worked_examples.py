"""Test queries on small inputs against hand-calculated results. Each case covers nulls, ties or boundary values."""

from datetime import date, datetime, timedelta

import pytest

from deedbook.queries.catalogue import get_all_queries
from deedbook.sources import tables
from tests.support import (
    LOADED_AT,
    make_archived_line,
    assert_same_rows,
    write_input_file,
    make_landed_rows,
    make_line,
    make_raw_rows,
    collect_rows,
)

WEEKLY = "s3://b/f/Download/weekly/20240108.zip/a.dat"
YEARLY = "s3://b/f/Download/yearly/2023.zip/a.dat"
NOON = datetime(2024, 3, 1, 12)

DASHBOARD_LINES = [
    *(make_line(price=price) for price in (10, 20, 90, "")),
    make_line(price=100, postcode="3000", suburb="BAYTON", signed="20240331"),
    make_line(price="", unit="1", suburb="", signed="20240101"),
    make_line(price=0, suburb="ALTON", signed="19900401"),
    *(make_line(price=7, postcode=postcode) for postcode in ("", "2000 ")),
    make_line(price=-5, signed="19891231"),
]
FILTER_SELECTION_ROWS = [
    (1, LOADED_AT, None, [], None),
    (2, LOADED_AT, [1989, 1989, None], None, None),
    (3, LOADED_AT, None, None, ["Unit"]),
    (4, LOADED_AT, [None], None, None),
]
MARKET_LINES = [
    *(make_line(price=price, signed="20230601") for price in (10, 20, 30, 60, 0)),
    make_line(price=25, signed="20230601", suburb="BAYTON", postcode="2001"),
    make_line(price=5, signed="20230601", suburb="ALTON", postcode="2002"),
    make_line(price=50),
    make_line(price=8, signed="20210601"),
]

# Maps query name to (input sale lines, expected rows). Every input line is loaded twice.
LINE_INPUT_CASES = {
    "rollup_quarterly": (
        DASHBOARD_LINES,
        [
            (2024, 1, "2000", "House", 4, 120, 20.0),
            (2024, 1, "3000", "House", 1, 100, 100.0),
            (2024, 1, "2000", "Unit", 1, None, None),
            (1990, 2, "2000", "House", 1, 0, 0.0),
            (2024, 1, None, "House", 1, 7, 7.0),
            (2024, 1, "2000 ", "House", 1, 7, 7.0),
            (1989, 4, "2000", "House", 1, -5, -5.0),
        ],
    ),
    "price_trends": (
        DASHBOARD_LINES,
        [
            (1990, 2, "House", 1, 0.0, "Q2 1990", 1),
            (2024, 1, "House", 5, 60.0, "Q1 2024", 2),
            (2024, 1, "Unit", 1, None, "Q1 2024", 2),
        ],
    ),
    "headline_by_selection": (
        DASHBOARD_LINES,
        [
            (1, 7, 220 / 7, 20.0),
            (2, 1, -5.0, -5.0),
            (3, 1, None, None),
            (4, None, None, None),
        ],
    ),
    "top_suburbs_by_selection": (
        DASHBOARD_LINES,
        [
            (1, "EASTVALE", "House", 4, 20.0, 1),
            (1, "ALTON", "House", 1, 0.0, 2),
            (1, "BAYTON", "House", 1, 100.0, 3),
            (2, "EASTVALE", "House", 1, -5.0, 1),
        ],
    ),
    "trends_by_selection": (
        DASHBOARD_LINES,
        [
            (1, 1990, 2, "House", 1, 0.0),
            (1, 2024, 1, "House", 5, 60.0),
            (1, 2024, 1, "Unit", 1, None),
            (2, 1989, 4, "House", 1, -5.0),
            (3, 2024, 1, "Unit", 1, None),
        ],
    ),
    "trend_years": (
        DASHBOARD_LINES,
        [(1, 1990, 1), (1, 2024, 2), (2, 1989, 1), (3, 2024, 1)],
    ),
    "default_filter_gap": (
        DASHBOARD_LINES,
        [
            ("shown", "House", 6, 220),
            ("shown", "Unit", 1, None),
            ("postcode_missing", "House", 1, 7),
            ("postcode_outside", "House", 1, 7),
            ("year_outside", "House", 1, -5),
        ],
    ),
    "dashboard_bias": (
        DASHBOARD_LINES,
        [
            (1990, 1, 1, 0, 0, 0, 0),
            (2024, 6, 4, 220 / 6, 55, 60, 55),
            (None, 7, 5, 220 / 7, 44, 20, 20),
        ],
    ),
    "postcode_drilldown": (
        [
            *(
                make_line(price=1, signed="20231231", settled=day)
                for day in ("20240201", "20240201", "20250101", "")
            ),
            make_line(signed="20240101"),
            make_line(signed="20231231", postcode="02000"),
        ],
        [
            (WEEKLY, 3, date(2025, 1, 1), 2025, 1, 1),
            (WEEKLY, 1, date(2024, 2, 1), 2024, 1, 2),
            (WEEKLY, 2, date(2024, 2, 1), 2024, 1, 2),
            (WEEKLY, 4, None, None, 1, 4),
        ],
    ),
    "layout_census": (
        [
            make_line(signed="20240630"),
            make_line(signed="20240701"),
            make_line(signed="", price="POA"),
            make_archived_line() + ";;;",
            "B",
        ],
        [
            (24, "current_2001_to_present", 3, 1, 1, 0, 1, 1),
            (23, "archived_1990_to_2001", 1, 1, 0, 0, 0, 1),
            (0, "archived_1990_to_2001", 1, 1, 0, 1, 0, 0),
        ],
    ),
    "multi_property_dealings": (
        [
            *(
                make_line(dealing="A", id=property_id, price=price)
                for property_id, price in ((1, 9), (1, 5), (2, 9), ("", 99))
            ),
            *(
                make_line(dealing="B", id=property_id, price="")
                for property_id in (1, 2)
            ),
            *(make_line(dealing="C", unit=unit) for unit in (1, 2)),
        ],
        [("A", 2, 3, 9, 23, 4.5), ("B", 2, 2, None, None, None)],
    ),
    "price_outliers": (
        [make_line(price=price) for price in (19, 20, 100, 500, 501, 0, "")]
        + [make_line(price=10**6, postcode="")],
        [
            (WEEKLY, 1, make_line(price=19), 19, 100.0, "low"),
            (WEEKLY, 5, make_line(price=501), 501, 100.0, "high"),
        ],
    ),
    "suburb_spelling_fixes": (
        [
            make_line(suburb=name)
            for name in (
                "RED HILL",
                "RED HILL",
                " red  hill",
                "RED HIL",
                "RED HIL",
                "RED HI",
                " ",
            )
        ]
        + [make_line(suburb=name, postcode="2001") for name in ("AB", "AC")],
        [
            ("2000", " red  hill", "RED HILL", 1, 3),
            ("2000", "RED HIL", "RED HILL", 2, 3),
            ("2000", "RED HI", "RED HIL", 1, 2),
            ("2001", "AC", "AB", 1, 1),
        ],
    ),
    "missing_postcode_fill": (
        [
            make_line(postcode=""),
            make_line(postcode="", street=""),
            make_line(postcode="", suburb=""),
        ]
        + [make_line(postcode=postcode) for postcode in ("2002", "2001", "200", "200")]
        + [make_line(postcode="2002", street="")],
        [
            (WEEKLY, 1, make_line(postcode=""), "2001", "street", 1),
            (WEEKLY, 2, make_line(postcode="", street=""), "2002", "suburb", 2),
            (WEEKLY, 3, make_line(postcode="", suburb=""), None, "none", 0),
        ],
    ),
    "year_on_year_growth": (
        MARKET_LINES,
        [
            ("EASTVALE", "House", 2021, 1, 8.0, 0, None, None),
            ("EASTVALE", "House", 2023, 4, 25.0, 0, None, None),
            ("EASTVALE", "House", 2024, 1, 50.0, 4, 25.0, 2.0),
            ("BAYTON", "House", 2023, 1, 25.0, 0, None, None),
            ("ALTON", "House", 2023, 1, 5.0, 0, None, None),
        ],
    ),
    "suburb_comparison": (
        MARKET_LINES[:7],
        [
            ("EASTVALE", "House", 2023, 4, 17.5, 25.0, 37.5, 25 / 22.5, 1),
            ("BAYTON", "House", 2023, 1, 25.0, 25.0, 25.0, 25 / 22.5, 1),
            ("ALTON", "House", 2023, 1, 5.0, 5.0, 5.0, 5 / 22.5, 3),
        ],
    ),
    "suburb_league_by_year": (
        [make_line(suburb=name, signed="20230601") for name in "ABCDEFGHIJK"]
        + [
            make_line(suburb="K", price=""),
            make_line(suburb="A", signed="20210601"),
            make_line(suburb=""),
        ],
        [
            (2023, name, rank, 1, 1 / 11, None)
            for rank, name in enumerate("ABCDEFGHIJ", 1)
        ]
        + [(2024, "K", 1, 1, 1.0, 11), (2021, "A", 1, 1, 1.0, None)],
    ),
    "postcode_map_bands": (
        MARKET_LINES[:7],
        [(2023, "2000", 4, 25, 2), (2023, "2001", 1, 25, 2), (2023, "2002", 1, 5, 1)],
    ),
    "cleaned_price_trends": (
        [
            make_line(price=1000),
            make_line(price=2000),
            make_line(id=2, price=999),
            make_line(id=3, interest=99),
        ]
        + [make_line(id=property_id, dealing="D") for property_id in (4, 5)]
        + [make_line(id="", price=price) for price in (3000, 4000)]
        + [make_line(id="", street="", price=6000)] * 2,
        [(2024, 1, "House", 4, 18_000, 5000.0)],
    ),
    "market_cube": (
        [
            make_line(price=1),
            make_line(price=2),
            make_line(price=9, district=""),
            make_line(price="", district=""),
        ],
        [
            (grouping_bits + district_bit, year, district, property_type, *measures)
            for grouping_bits, year, property_type in (
                (0, 2024, "House"),
                (1, 2024, None),
                (4, None, "House"),
                (5, None, None),
            )
            for district_bit, district, *measures in (
                (0, "001", 2, 3, 1.5),
                (0, "", 2, 9, 9.0),
                (2, None, 4, 12, 2.0),
            )
        ],
    ),
    "rolling_annual_median": (
        [make_line(price=price, signed="20230331") for price in (1, 2, 0)]
        + [
            make_line(price=30, signed="20231231"),
            make_line(price=50, signed="20240101"),
        ],
        [
            ("2000", "House", 2023, 1, 2, 1.5),
            ("2000", "House", 2023, 4, 3, 2.0),
            ("2000", "House", 2024, 1, 2, 40.0),
        ],
    ),
    "land_price_per_sqm": (
        [
            make_line(price=1000, area=100),
            make_line(price=1000, area=".05", area_type="H"),
            make_line(price=1, area=3, zone=""),
        ]
        + [
            make_line(area=0),
            make_line(area_type="m"),
            make_line(unit=1),
            make_line(price=0),
        ],
        [("001", "R2", 2024, 2, 300.0, 6.0), ("001", None, 2024, 1, 3.0, 1 / 3)],
    ),
    "reporting_lag": (
        [
            make_line(signed=signed)
            for signed in ("20240109", "20240108", "20230108", "20230107")
        ],
        [(date(2024, 1, 1), 4, 1, 1, 182.5, 365.7)],
    ),
    "settlement_periods": (
        [
            make_line(signed=signed, settled="20240108")
            for signed in ("20240109", "20240108", "20230108", "20230107")
        ]
        + [make_line(settled="20240701"), make_line(settled="20230101")],
        [(2024, "House", 4, 1, 1, 365.0, 365.8), (2023, "House", 1, 1, 0, None, None)],
    ),
    "unsettled_backlog": (
        [
            make_line(price=5, signed="20240430", settled="20240630"),
            make_line(price="", signed="20240501", settled="20300101"),
        ]
        + [make_line(), make_line(settled="20240131")],
        [
            (date(2024, 4, 30), "001", 1, 5),
            (date(2024, 5, 31), "001", 2, 5),
            (date(2024, 6, 30), "001", 1, None),
        ],
    ),
    "dwelling_register": (
        [
            make_line(price=9, signed="20200101"),
            make_line(price=5, signed="20200101"),
            make_line(price=0, street="", strata=1),
        ]
        + [make_line(id="")],
        [
            (
                "101",
                None,
                2,
                date(2020, 1, 1),
                date(2024, 1, 15),
                "EASTVALE NSW 2000",
                "Unit",
                5,
                date(2020, 1, 1),
            )
        ],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **inputs):
        for table_name, rows in inputs.items():
            write_input_file(tmp_path, getattr(tables, table_name.upper()), rows)
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def build_log_row(
    log_id,
    outcome,
    logged_at=NOON,
    stage="ingest",
    item="a",
    message=None,
    duration=None,
    error=None,
):
    return log_id, logged_at, stage, "f", item, message, outcome, duration, error


@pytest.mark.parametrize("name", LINE_INPUT_CASES)
def test_query_returns_expected_rows_with_duplicate_loads(run, name):
    lines, expected = LINE_INPUT_CASES[name]
    raw_rows = make_raw_rows(lines) + make_raw_rows(lines, loaded_at=NOON)
    assert_same_rows(
        run(name, raw_records=raw_rows, filter_selections=FILTER_SELECTION_ROWS),
        expected,
    )


def test_double_counted_sales(run):
    raw_rows = (
        make_raw_rows(
            [
                make_line(price=""),
                make_line(price=1),
                make_line(price=1),
                make_line(price=2),
                make_line(id=""),
                make_line(id=""),
            ]
        )
        * 2
    )
    assert_same_rows(
        run(
            "double_counted_sales",
            raw_records=raw_rows + make_raw_rows([make_line(price="")], YEARLY),
        ),
        [
            ("101", None, date(2024, 1, 15), None, 2, 2, True),
            ("101", None, date(2024, 1, 15), 1, 2, 1, False),
        ],
    )


def test_field_profile(run):
    lines = [
        make_line(suburb=name, district="") for name in ("É😀", "é😀", " ", "")
    ] + ["B"]
    profile = {
        (row[0][:3], row[1]): row[2:]
        for row in collect_rows(
            run("field_profile", raw_records=make_raw_rows(lines) * 2)
        )
    }
    assert len(profile) == 36
    assert (profile["cur", "suburb"], profile["cur", "district_code"]) == (
        (4, 1, 3, 1, 2),
        (4, 0, 1, 0, 0),
    )
    assert (profile["cur", "dimensions"], profile["arc", "district_code"]) == (
        (4, 4, 0, 0, None),
        (1, 1, 0, 0, None),
    )


def test_republished_lines(run):
    raw_rows = make_raw_rows(["B;z", "B;same"]) + make_raw_rows(
        ["B;a", "B;same"], loaded_at=NOON
    )
    replayed_rows = make_raw_rows(["B;z"], loaded_at=NOON + timedelta(days=1))
    result = collect_rows(
        run("republished_lines", raw_records=raw_rows + replayed_rows)
    )
    assert [row[:5] for row in result] == [(WEEKLY, 1, 2, "B;z", "B;a")]


def test_weekly_refresh(run):
    initial_lines = [
        make_line(signed="20240331"),
        make_line(signed="20240401"),
        make_line(signed="20240701"),
    ]
    refresh_rows = make_raw_rows(
        [*initial_lines, make_line(signed="20240401"), make_line(signed="19990101")],
        loaded_at=datetime(2024, 4, 1),
    )
    assert_same_rows(
        run("weekly_refresh", raw_records=make_raw_rows(initial_lines) + refresh_rows),
        [(2024, 1, 1, 0, 0, 1), (2024, 2, 0, 1, 1, 2), (1999, 1, 0, 0, 1, 1)],
    )


def test_sale_amendment_history(run):
    lines = [make_line(dealing="D", price=price) for price in (5, 5, "", 5)]
    history_df = run(
        "sale_amendment_history",
        raw_records=make_raw_rows(lines[:2]) + make_raw_rows(lines, loaded_at=NOON),
    )
    assert_same_rows(
        history_df.select("version_number", "purchase_price", "valid_from", "valid_to"),
        [(1, 5, LOADED_AT, NOON), (2, None, NOON, NOON), (3, 5, NOON, None)],
    )


def test_archive_availability_and_weekly_load_gaps(run):
    archive_names = [
        "yearly/1990.zip",
        "yearly/2024.zip",
        "weekly/20240108.zip",
        "weekly/20240115.zip",
        "weekly/20240122.ZIP",
    ]
    selector_runs = [(1, "f", datetime(2024, 1, 28), None), (2, "f", NOON, "unknown")]
    landed_rows = make_landed_rows(
        {f"f/Download/{name}": b"" for name in archive_names}
    )
    availability = collect_rows(
        run(
            "archive_availability",
            selector_runs=selector_runs,
            landed_archives=landed_rows,
        )
    )
    assert (
        len(availability) == 60
        and ("f/Download/weekly/20240624.zip", "f", "weekly", "not_found", None)
        in availability
    )
    assert {key for key, _, _, status, _ in availability if status == "ok"} == {
        landed_rows[index][0] for index in (0, 2, 3)
    }
    gaps = {
        key[-8:-4]: last_stage
        for key, _, last_stage in collect_rows(
            run("weekly_load_gaps", raw_records=make_raw_rows(["B"]))
        )
    }
    assert (len(gaps), gaps["0101"], gaps["0115"], gaps["0122"]) == (
        25,
        "nothing",
        "landed",
        "planned",
    )


def test_load_health(run):
    log_rows = [
        build_log_row(1, "error", datetime(2023, 1, 1)),
        build_log_row(2, "ERROR"),
        build_log_row(3, None),
        build_log_row(4, "not_found"),
    ] * 2
    log_rows += [
        build_log_row(5, "error", datetime(2024, 7, 1)),
        build_log_row(6, "ok", stage="scan"),
    ]
    assert_same_rows(
        run("load_health", load_log=log_rows),
        [("ingest", 4, 1, 1, 1), ("scan", 1, 0, 0, 0)],
    )


def test_unresolved_failures(run):
    later = NOON + timedelta(hours=1)
    log_rows = [
        build_log_row(1, "error"),
        build_log_row(2, "ok"),
        build_log_row(3, "error", error="full"),
        build_log_row(4, "error", later),
    ] * 2
    log_rows += [
        build_log_row(5, "not_found", later),
        build_log_row(6, "error", item=None),
    ]
    log_rows += [
        build_log_row(8, "error", item="cleared"),
        build_log_row(7, "ok", later, item="cleared"),
    ]
    assert_same_rows(
        run("unresolved_failures", load_log=log_rows),
        [("ingest", "a", 5, 2, NOON, None)],
    )
