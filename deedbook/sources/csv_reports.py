"""Yearly CSV reports that are compatible with other tools and round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.layouts import DELIMITER
from deedbook.sources.tables import Table

SALES_REPORT = Table(
    "sales_report",
    (
        "contract_year int",
        "contract_date date",
        "settlement_date date",
        "property_name string",
        "full_address string",
        "suburb string",
        "post_code string",
        "property_type string",
        "purchase_price decimal(20,2)",
    ),
)

# RFC 4180 quoting, preserving surrounding whitespace. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_reports(sales_df: DataFrame, path: str) -> None:
    """Write sales as CSV, partitioned by contract year. Large partitions are split across multiple files."""
    report_df = sales_df.select(*SALES_REPORT.column_names).hint(
        "rebalance", "contract_year"
    )
    report_df.write.partitionBy("contract_year").options(**_CSV_OPTIONS).csv(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    # Spark reads "" as null unless nullValue is overridden. The source delimiter is safe: no sale field can contain it.
    reader = spark.read.schema(SALES_REPORT.schema).options(
        **_CSV_OPTIONS, nullValue=DELIMITER
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST").select(
        *SALES_REPORT.column_names
    )
