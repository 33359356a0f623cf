"""Test data builders and assertion helpers. All names, addresses and prices are synthetic."""

import io
import math
import uuid
import zipfile
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from deedbook.operators.records import to_sales
from deedbook.sources import tables

RUN_DATE = date(2024, 6, 30)
LOADED_AT = datetime(2024, 1, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

_CURRENT_LINE_TEMPLATE = (
    "B;{district};{id};1;;{name};{unit};{house};{street};{suburb};{postcode};{area};{area_type};{signed};{settled};"
    "{price};{zone};{nature};{purpose};{strata};;;{interest};{dealing};"
)
_ARCHIVED_LINE_TEMPLATE = (
    "B;{district};;;{id};{unit};{house};{street};{suburb};{postcode};{signed};{price};LOT 4;{area};{area_type};"
    "20 X 30;;{zone};;;"
)
_DEFAULT_FIELDS = {
    "district": "001",
    "id": "101",
    "house": "12",
    "street": "ALDER ST",
    "suburb": "EASTVALE",
    "postcode": "2000",
    "area": "650",
    "area_type": "M",
    "signed": "20240115",
    "price": "900000",
    "zone": "R2",
    "nature": "R",
    "purpose": "RESIDENCE",
    **dict.fromkeys(["name", "unit", "settled", "strata", "interest", "dealing"], ""),
}


def make_line(**fields) -> str:
    """Build a sale line in the current layout."""
    return _CURRENT_LINE_TEMPLATE.format(**{**_DEFAULT_FIELDS, **fields})


def make_archived_line(**fields) -> str:
    return _ARCHIVED_LINE_TEMPLATE.format(
        **{**_DEFAULT_FIELDS, "signed": "03/02/1995", **fields}
    )


def make_raw_rows(
    lines,
    source_file="s3://b/f/Download/weekly/20240108.zip/a.dat",
    loaded_at=LOADED_AT,
):
    return [
        (line_number, line_number, text, source_file, loaded_at)
        for line_number, text in enumerate(lines, 1)
    ]


def make_arrow_table(table, rows) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in map(str.split, table.columns)
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_raw_df(spark, lines, **source_metadata):
    return make_df(spark, tables.RAW_RECORDS, make_raw_rows(lines, **source_metadata))


def make_sales_df(spark, lines):
    return to_sales(make_raw_df(spark, lines), RUN_DATE)


def make_landed_rows(archives: dict[str, bytes]):
    return [
        (key, "b", LOADED_AT, len(content), content)
        for key, content in archives.items()
    ]


def make_landed_df(spark, archives: dict[str, bytes]):
    return make_df(spark, tables.LANDED_ARCHIVES, make_landed_rows(archives))


def write_input_file(data_dir, table, rows) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(tables.input_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_input_rows(data_dir, table) -> list[tuple]:
    arrow_table = pq.read_table(
        tables.input_path(data_dir, table), columns=table.column_names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def make_zip(entries, compression=zipfile.ZIP_STORED) -> bytes:
    """Build a ZIP archive from a dict, or from (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def collect_rows(df, *columns) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(result, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-10."""

    def sort_key(row):
        floats_last = sorted(enumerate(row), key=lambda item: item[0] in float_indices)
        return [
            (value is None, 0 if value is None else value) for _, value in floats_last
        ]

    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (result, expected)
    )
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        normalized_row = (
            b if _is_close(a, b) else a
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert tuple(normalized_row) == tuple(expected_row)


def get_physical_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(actual, expected) -> bool:
    return (
        isinstance(actual, float)
        and expected is not None
        and math.isclose(actual, expected, rel_tol=1e-10)
    )
