"""Synthetic edge-case data with ties, nulls, duplicates, malformed text and hot keys holding a third of the rows."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_archived_line, make_line

_FILES = [
    "s3://b/f1/Download/weekly/20230102.zip/a.dat",
    "s3://b/f1/Download/weekly/20240101.zip/a.dat",
    "s3://b/f1/Download/yearly/2023.zip/20230102.zip/a.dat",
    "s3://b/f2/Download/weekly/20230109.zip/é.dat",
    "s3://b/f1/Download/weekly/20230102.ZIP/a.dat",
    "s3://b/f1/old/Download/weekly/20230102.zip/a.dat",
]
# The second timestamp falls in Sydney's daylight saving gap; others are exactly on the queries' cutoffs.
_LOAD_TIMES = [
    datetime(2023, 1, 2),
    datetime(2023, 10, 1, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 4, 1),
    datetime(2024, 6, 1),
]


def make_raw_records(count: int = 1500, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    records = [
        (rng.randint(1, 400), _random_sale_line(rng), _skewed_choice(rng, *_FILES))
        for _ in range(count)
    ]
    records += [
        (1, text, _FILES[0])
        for text in ("B", "B;", "BEGIN", "B;1;;;7;;1;FIR ST;EASTVALE;2000;05/05/1996")
    ]
    records += [
        (number, make_line(postcode="", id=number), _FILES[1])
        for number in range(1, count // 40)
    ]
    deliveries = records + rng.choices(records, k=count // 4)
    return [
        (10**9 + 3 * i, *record, rng.choice(_LOAD_TIMES))
        for i, record in enumerate(deliveries)
    ]


def make_queue_messages(count: int = 30) -> list[tuple]:
    messages = [
        (10**9 + i, datetime(2023, 9, 30, 23, 30) + timedelta(minutes=30 * i), "{}")
        for i in range(count)
    ]
    return messages + messages[::7]


def make_load_log(count: int = 400, seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    boundary_offsets = [
        timedelta(seconds=-60),
        timedelta(0),
        timedelta(minutes=30),
        timedelta(days=14),
    ]
    rows = []
    for i in range(count):
        message_id, sent_at, _ = _skewed_choice(rng, *make_queue_messages()[:25])
        rows.append(
            (
                10**9 + i,
                sent_at
                + rng.choice(boundary_offsets)
                + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
                _skewed_choice(rng, "ingest", "ingest", "scan", "Ingest"),
                _skewed_choice(rng, "f1", "f2", "f3", "f4", None),
                _skewed_choice(rng, "hot", None, *map(str, range(20))),
                rng.choice([message_id] * 8 + [None, -1]),
                rng.choice(
                    ["ok", "error", "error", "error", "not_found", "ERROR", None]
                ),
                rng.choice([None, 5, 70]),
                rng.choice([None, "timed out", "line one\nline two"]),
            )
        )
    return rows + rng.choices(rows, k=count // 5)


def make_selector_runs() -> list[tuple]:
    days = [
        datetime(2024, 1, 1),
        datetime(2024, 6, 30, 23),
        datetime(2027, 1, 1),
        datetime(2024, 12, 31),
    ]
    days += [datetime(1990, 1, 3), datetime(1985, 5, 5)]
    modes = ["full", "last_week", None, "FULL", "full ", ""]
    runs = [
        (10**9 + 10 * i + j, "f1", day, mode)
        for i, day in enumerate(days)
        for j, mode in enumerate(modes)
    ]
    return runs + runs[::5]


def make_filter_selections() -> list[tuple]:
    selections = [
        ([201, 1989, 2023, 2023, None], ["2000 ", "02000", "2000", "2000", None], None),
        ([None], None, None),
        (None, ["2001"], ["Unit", None, "house"]),
        ([], ["3001", "250"], []),
    ]
    return [
        (10**9 + i, datetime(2024, 6, 1), *selection)
        for i, selection in enumerate(selections)
    ]


def _skewed_choice(rng: random.Random, hot_value, *other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_sale_line(rng: random.Random) -> str:
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    contract_date = maybe_edge_case(
        date(2022, 10, 1) + timedelta(days=rng.randrange(0, 640, 10)),
        *(date(201, 3, 1), date(1582, 10, 10), date(1989, 12, 31), date(1995, 2, 3)),
        *(date(2024, 3, 31), date(2024, 6, 30), date(2024, 7, 1)),
    )
    settlement_date = contract_date + timedelta(
        days=rng.choice([-3, 0, 30, 42, 365, 366, 15000])
    )
    fields = {
        "district": _skewed_choice(rng, "001", "002", "1", ""),
        "id": _skewed_choice(rng, "7", "", *map(str, range(8, 120))),
        "name": maybe_edge_case("", 'THE "GABLES", EAST', " \\", "\\N", "null"),
        "unit": maybe_edge_case("", "1", "2", " "),
        "strata": maybe_edge_case("", "3"),
        "house": maybe_edge_case(rng.randint(1, 300), "", "1"),
        "street": maybe_edge_case(
            rng.choice(["ALDER ST", "BIRCH RD"]),
            "",
            " ELM LANE",
            f"LANE {rng.randint(1, 30)}",
        ),
        "suburb": _skewed_choice(
            rng,
            *(
                "EASTVALE",
                "",
                "",
                "",
                " ",
                "EASTVAL",
                "eastvale ",
                "EAST  VALE",
                "ÉASTVALE",
                "EATSVALE",
                "😀",
                "～",
            ),
            *(f"VALE {number}" for number in range(6)),
        ),
        "postcode": maybe_edge_case(
            _skewed_choice(rng, "2000", "2000", "2001", "3000"),
            "",
            "",
            "",
            "2000 ",
            "02000",
            "250",
            "3001",
        ),
        "area": maybe_edge_case(
            _skewed_choice(rng, 600, *range(590, 640), "600.00005"),
            "",
            "0",
            "-5",
            ".5",
            "1e3",
        ),
        "area_type": maybe_edge_case("M", "H", "m", ""),
        "price": maybe_edge_case(
            _skewed_choice(
                rng, 500_000, *range(100_000, 5_000_000, 50_000), "1200.505"
            ),
            *("", "", "0", "-5000", " 7 ", "1,000", " ", "999999999999.99"),
        ),
        "settled": maybe_edge_case(
            settlement_date.isoformat().replace("-", ""), "", "", "", "20230229"
        ),
        "zone": maybe_edge_case("R2", "", "RU1"),
        "purpose": maybe_edge_case("RESIDENCE", ""),
        "interest": maybe_edge_case("", "0", "50", "+25", "50.5"),
        "dealing": _skewed_choice(rng, "D1", "D1", "D2", ""),
    }
    if rng.random() < 0.15:
        return make_archived_line(
            **fields,
            signed=f"{contract_date.day}/{contract_date.month:02}/{contract_date.year:04}",
        )
    return make_line(
        **fields,
        signed=(
            "" if rng.random() < 0.02 else contract_date.isoformat().replace("-", "")
        ),
    )
