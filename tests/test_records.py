"""Tests for parsing both record layouts. The lines are synthetic, and some are intentionally malformed."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from deedbook.operators import records
from tests.support import (
    RUN_DATE,
    make_archived_line,
    make_line,
    make_raw_df,
    collect_rows,
    make_sales_df,
)

MALFORMED = "malformed"


def parse_lines(spark, lines, *columns):
    return collect_rows(
        records.parse_records(make_raw_df(spark, lines), RUN_DATE).orderBy(
            "line_number"
        ),
        *columns
    )


def test_parses_all_fields_of_current_layout(spark):
    line = "B;di;id;co;x;na;un;ho;st;su;po;1.5;at;20240115;20240226;7;zo;nt;pu;lo;x;sc;50;de;x;x"
    sale = (
        make_sales_df(spark, [line])
        .drop(*records.RECORD_KEY, "first_loaded_at")
        .first()
    )
    assert sale.asDict() == {
        "file_format": "current_2001_to_present",
        "district_code": "di",
        "property_id": "id",
        "sale_counter": "co",
        "property_name": "na",
        "unit_number": "un",
        "house_number": "ho",
        "street_name": "st",
        "suburb": "su",
        "post_code": "po",
        "area": Decimal("1.5"),
        "area_type": "at",
        "contract_date": date(2024, 1, 15),
        "settlement_date": date(2024, 2, 26),
        "purchase_price": 7,
        "zone_code": "zo",
        "nature_of_property": "nt",
        "primary_purpose": "pu",
        "strata_lot_number": "lo",
        "sale_code": "sc",
        "percent_interest_of_sale": 50,
        "dealing_number": "de",
        "land_description": None,
        "dimensions": None,
        "full_address": "Unit un, ho st, su NSW po",
        "property_type": "Unit",
        "contract_year": 2024,
        "contract_quarter": 1,
        "settlement_year": 2024,
    }


def test_parses_all_fields_of_archived_layout(spark):
    line = "B;di;x;x;id;un;ho;st;su;po;3/11/1995;7;la;1.5;at;dm;x;zo;x;x;x;x;x;x"
    sale = (
        make_sales_df(spark, [line])
        .drop(*records.RECORD_KEY, "first_loaded_at")
        .first()
    )
    assert {
        name: value for name, value in sale.asDict().items() if value is not None
    } == {
        "file_format": "archived_1990_to_2001",
        "district_code": "di",
        "property_id": "id",
        "unit_number": "un",
        "house_number": "ho",
        "street_name": "st",
        "suburb": "su",
        "post_code": "po",
        "contract_date": date(1995, 11, 3),
        "purchase_price": 7,
        "land_description": "la",
        "area": Decimal("1.5"),
        "area_type": "at",
        "dimensions": "dm",
        "zone_code": "zo",
        "full_address": "Unit un, ho st, su NSW po",
        "property_type": "Unit",
        "contract_year": 1995,
        "contract_quarter": 4,
    }


@pytest.mark.parametrize(
    ("build", "field", "column", "readable", "unreadable"),
    [
        (
            make_line,
            "price",
            "purchase_price",
            {
                "": None,
                " 7 ": 7,
                "5.": 5,
                "+.5": Decimal("0.5"),
                "-1.005": Decimal("-1.01"),
                "9" * 15 + ".995": 10**15,
            }
            | {"0." + "0" * 60 + "9": 0, "1.004" + "9" * 60: 1},
            [
                " ",
                "1,000",
                "1e3",
                ".",
                "-",
                "\t7",
                "7\n",
                "- 7",
                "NaN",
                "٣",
                "0" * 16,
                "7d",
            ],
        ),
        (
            make_line,
            "area",
            "area",
            {"0.00005": Decimal("0.0001"), "9" * 15 + ".99995": 10**15},
            ["1.2.3", "12 M"],
        ),
        (
            make_line,
            "interest",
            "percent_interest_of_sale",
            {"": 100, "0": 0, " -5": -5, "999999999": 999999999},
            [" ", "50.5", "50.", "1000000000"],
        ),
        (
            make_line,
            "signed",
            "contract_date",
            {
                "": None,
                " 20240229 ": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            [
                " ",
                "20230229",
                "15000229",
                "00000101",
                "2024011",
                "202401155",
                "2024-01-15",
                "15/01/2024",
                "20241301",
            ],
        ),
        (
            make_archived_line,
            "signed",
            "contract_date",
            {
                "1/7/1999": date(1999, 7, 1),
                " 03/02/0201": date(201, 2, 3),
                "31/12/9999": date.max,
            },
            [
                "1/7/99",
                "31/04/1995",
                "001/7/1999",
                "1-7-1999",
                "19990701",
                "1/7/0000",
                "0/7/1999",
            ],
        ),
    ],
)
def test_typed_fields_accept_only_published_formats(
    spark, build, field, column, readable, unreadable
):
    raw_values = [*readable, *unreadable]
    rows = parse_lines(
        spark,
        [build(**{field: raw_value}) for raw_value in raw_values],
        column,
        "fault",
    )
    assert {
        raw_value: value
        for raw_value, (value, error) in zip(raw_values, rows)
        if not error
    } == readable
    assert [tuple(error) for _, error in rows if error] == [
        (column, raw_value) for raw_value in unreadable
    ]


def test_full_address_omits_incomplete_components(spark):
    expected = {
        make_line(unit="3"): "Unit 3, 12 ALDER ST, EASTVALE NSW 2000",
        make_line(house="", postcode=""): "ALDER ST, EASTVALE",
        make_line(street=""): "EASTVALE NSW 2000",
        make_line(suburb=""): "12 ALDER ST",
        make_line(street="", suburb=""): "",
        make_line(house=" ", postcode=" "): "ALDER ST, EASTVALE NSW",
    }
    assert [
        address for (address,) in parse_lines(spark, expected, "full_address")
    ] == list(expected.values())


def test_unit_number_or_strata_lot_classifies_property_as_unit(spark):
    lines = [
        make_line(),
        make_line(unit=" "),
        make_line(strata="7"),
        make_archived_line(unit="2"),
        make_archived_line(),
    ]
    assert [
        property_type for (property_type,) in parse_lines(spark, lines, "property_type")
    ] == ["House", "Unit", "Unit", "Unit", "House"]


def test_empty_strings_become_null_except_district_code(spark):
    assert parse_lines(
        spark, [make_line(district="", zone=""), "B"], "district_code", "zone_code"
    ) == [("", None), (None, None)]


def test_every_record_has_one_status(spark):
    expected = {
        make_line(signed="20240630"): "accepted",
        make_line(signed="20240701"): "future",
        make_line(signed=""): "undated",
        "B;1": "undated",
        make_line(signed="20240701", price="POA"): MALFORMED,
        make_line().removesuffix(";"): MALFORMED,
    }
    assert [status for (status,) in parse_lines(spark, expected, "status")] == list(
        expected.values()
    )


def test_reports_first_invalid_field(spark):
    lines = [
        make_line(signed="x", settled="x", price="x"),
        make_line(settled="x", price="x"),
        make_line(price="x", area="x"),
    ]
    assert parse_lines(spark, lines, "fault.bad_field") == [
        ("contract_date",),
        ("settlement_date",),
        ("purchase_price",),
    ]


def test_deduplicates_replays_but_keeps_copies_from_other_files_or_lines(spark):
    original_df = make_raw_df(
        spark, [make_line(), make_line()], loaded_at=datetime(2024, 2, 1)
    )
    replay_df = make_raw_df(spark, [make_line()], loaded_at=datetime(2024, 1, 1))
    other_file_df = make_raw_df(
        spark, [make_line()], source_file="z", loaded_at=datetime(2024, 3, 1)
    )
    sales = records.to_sales(
        original_df.union(replay_df).union(other_file_df), RUN_DATE
    ).orderBy("source_file", "line_number")
    assert [
        loaded_at.month for (loaded_at,) in collect_rows(sales, "first_loaded_at")
    ] == [1, 2, 3]
