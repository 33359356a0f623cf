"""Schemas and storage layouts for every table the library reads or writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `partition_by` names a low-cardinality partition column, and `partition_rule` is the SQL expression that
    derives it when it is not in the schema. `sort_by` sorts rows within evenly sized files, so that
    Parquet statistics allow readers to skip most of a file. `compression` overrides the session's Parquet
    codec and is used for large tables that consist mostly of raw line text.
    """

    name: str
    columns: tuple[str, ...]
    partition_by: str | None = None
    partition_rule: str | None = None
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [column.split()[0] for column in self.columns]


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table: `<name>.parquet`, either a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def empty(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {sql_type}) AS {name}"
        for name, sql_type in map(str.split, table.columns)
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _year_month_sql(column: str) -> str:
    return f"year({column}) * 100 + month({column})"


_RECORD = ("source_file string", "line_number int", "raw_line string")
_FILTER_KEYS = ("contract_year int", "post_code string", "property_type string")
_MEASURES = ("sales_count bigint", "price_sum decimal(30,2)", "median_price double")
_DEAL = ("dealing_number string", "property_id string", "unit_number string")
_TERMS = ("contract_date date", "settlement_date date", "purchase_price decimal(20,2)")
_FILTER_ORDER = ("post_code", "contract_year")

# Inputs

LANDED_ARCHIVES = Table(
    "landed_archives",
    (
        "archive_key string",
        "bucket_name string",
        "landed_at timestamp_ntz",
        "size_bytes bigint",
        "zip_bytes binary",
    ),
)
# Partitioned by the period in the archive name, so a load or correction touches only the relevant partitions.
STORED_ARCHIVES = Table(
    "landed_archives",
    (*LANDED_ARCHIVES.columns, "period string"),
    partition_by="period",
)
MEMBER_FILES = Table(
    "member_files",
    (
        "member_path string",
        "bucket_name string",
        "arrived_at timestamp_ntz",
        "file_bytes binary",
    ),
)
QUEUE_MESSAGES = Table(
    "queue_messages",
    ("message_id bigint", "sent_at timestamp_ntz", "message_body string"),
)
SELECTOR_RUNS = Table(
    "selector_runs",
    ("run_id bigint", "feed string", "fired_at timestamp_ntz", "run_mode string"),
)
LOAD_LOG = Table(
    "load_log",
    (
        "log_id bigint",
        "logged_at timestamp_ntz",
        "stage string",
        "feed string",
        "item_key string",
        "message_id bigint",
        "outcome string",
        "duration_ms int",
        "error_text string",
    ),
)
FILTER_SELECTIONS = Table(
    "filter_selections",
    (
        "selection_id bigint",
        "requested_at timestamp_ntz",
        "contract_years array<int>",
        "post_codes array<string>",
        "property_types array<string>",
    ),
)

# Ingestion

# Rows from weekly archives have their own partition because they are the only ones ever deleted.
RAW_RECORDS = Table(
    "raw_records",
    (
        "raw_id bigint",
        "line_number int",
        "raw_line string",
        "source_file string",
        "ingested_at timestamp_ntz",
    ),
    partition_by="cadence",
    partition_rule="if(contains(source_file, '/Download/weekly/'), 'weekly', 'other')",
    compression="zstd",
)
COMPACT_RECORDS = Table(
    "compact_records",
    (
        *_RECORD,
        "raw_id bigint",
        "ingested_at timestamp_ntz",
        "last_ingested_at timestamp_ntz",
        "deliveries bigint",
    ),
)
QUARANTINE = Table(
    "quarantine",
    (
        "damaged_path string",
        "archive_key string",
        "kind string",
        "error_text string",
        "failed_at timestamp_ntz",
    ),
)
DOWNLOAD_TASKS = Table(
    "download_tasks",
    (
        "run_id bigint",
        "archive_key string",
        "kind string",
        "period_start date",
        "dispatched int",
    ),
)
REFUSED_RUNS = Table("refused_runs", SELECTOR_RUNS.columns)
DOWNLOAD_LOG = Table(
    "download_log",
    (
        "archive_key string",
        "status string",
        "size_bytes bigint",
        "error_text string",
        "fetched_at timestamp_ntz",
    ),
)
DEAD_LETTERS = Table(
    "dead_letters",
    (
        "message_id bigint",
        "message_body string",
        "reason string",
        "expires_at timestamp_ntz",
    ),
)

SETTLED_LETTERS = Table(
    "settled_letters",
    (
        "message_id bigint",
        "expires_at timestamp_ntz",
        "status string",
        "lines_recovered bigint",
    ),
)
RUN_LOG = Table("load_log", (*LOAD_LOG.columns, "run_id bigint"))
RUN_LINES = Table("run_lines", ("run_id bigint", "lines_appended bigint"))

# Snapshot and derived tables

SALE_COLUMNS = (
    "line_number int",
    "source_file string",
    "file_format string",
    "district_code string",
    "property_id string",
    "sale_counter string",
    "property_name string",
    "unit_number string",
    "house_number string",
    "street_name string",
    "suburb string",
    "post_code string",
    "full_address string",
    "contract_date date",
    "contract_year int",
    "settlement_date date",
    "settlement_year int",
    "purchase_price decimal(20,2)",
    "land_description string",
    "area decimal(20,4)",
    "area_type string",
    "dimensions string",
    "zone_code string",
    "nature_of_property string",
    "primary_purpose string",
    "strata_lot_number string",
    "property_type string",
    "sale_code string",
    "percent_interest_of_sale int",
    "dealing_number string",
)
# The three extra columns let every sales operator run directly on the stored snapshot.
SALES = Table(
    "sales_snapshot",
    (
        *SALE_COLUMNS,
        "contract_quarter int",
        "raw_line string",
        "first_loaded_at timestamp_ntz",
    ),
    partition_by="contract_year",
    sort_by=("post_code", "settlement_date"),
    compression="zstd",
)
REJECTS = Table("rejected_records", (*_RECORD, "bad_field string", "bad_value string"))
WITHHELD = Table(
    "withheld_records",
    (
        *_RECORD,
        "reason string",
        "contract_date date",
        "days_until_due int",
        "first_loaded_at timestamp_ntz",
    ),
    partition_by="reason",
)
DELIVERY_COUNTS = Table("delivery_counts", ("source_file string", "deliveries bigint"))

ROLLUP_STATS = Table("rollup_stats", (*_FILTER_KEYS, *_MEASURES), sort_by=_FILTER_ORDER)
ROLLUP_QUARTERLY = Table(
    "rollup_quarterly",
    (
        "contract_year int",
        "contract_quarter int",
        "post_code string",
        "property_type string",
        *_MEASURES,
    ),
    partition_by="contract_year",
    sort_by=("post_code",),
)
ROLLUP_SUBURB = Table(
    "rollup_suburb", ("suburb string", *_FILTER_KEYS, *_MEASURES), sort_by=_FILTER_ORDER
)
RECENT_SALES = Table(
    "recent_sales",
    (
        "list_position int",
        "settlement_date date",
        "contract_date date",
        "full_address string",
        "suburb string",
        "post_code string",
        "property_type string",
        "purchase_price decimal(20,2)",
        "percent_interest_of_sale int",
        "area string",
        "primary_purpose string",
        "zone_code string",
    ),
)
LATEST_SETTLEMENTS = Table(
    "latest_settlements",
    (
        "list_position int",
        *_RECORD,
        "settlement_date date",
        "contract_date date",
        "full_address string",
        "purchase_price decimal(20,2)",
    ),
)
QUARTERLY_PRICES = Table(
    "quarterly_prices",
    (*_FILTER_KEYS, "contract_quarter int", "value decimal(18,2)", "n bigint"),
    partition_by="contract_year",
    sort_by=("contract_quarter",),
)
# Future-dated records buffered by the streaming jobs.
WAITING_PRICES = Table(
    "waiting_prices",
    (
        *_FILTER_KEYS,
        "contract_quarter int",
        "contract_date date",
        "purchase_price decimal(20,2)",
    ),
)
WAITING_SETTLEMENTS = Table("waiting_settlements", LATEST_SETTLEMENTS.columns[1:])
PROPERTY_SKETCHES = Table(
    "property_sketches",
    (*_FILTER_KEYS, "sales_count bigint", "sketch binary"),
    sort_by=_FILTER_ORDER,
)
PRICE_SKETCHES = Table(
    "price_sketches",
    (*_FILTER_KEYS, "priced_count bigint", "sketch binary"),
    sort_by=_FILTER_ORDER,
)

# Deals and dwellings

_BY_DEAL = {
    "partition_by": "bucket",
    "partition_rule": "pmod(hash(dealing_number), 16)",
    "sort_by": ("dealing_number",),
}
DEAL_REPORTS = Table(
    "deal_reports",
    (*_DEAL, *_TERMS, *_RECORD, "first_loaded_at timestamp_ntz"),
    **_BY_DEAL,
)
CURRENT_DEALS = Table(
    "current_deals",
    (
        *_DEAL,
        *_TERMS,
        "source_file string",
        "first_loaded_at timestamp_ntz",
        "reports bigint",
    ),
    **_BY_DEAL,
)
DEAL_HISTORY = Table(
    "deal_history",
    (
        *_DEAL,
        "version_number int",
        *_TERMS,
        "valid_from timestamp_ntz",
        "valid_to timestamp_ntz",
    ),
)
DWELLINGS = Table(
    "dwellings",
    (
        "property_id string",
        "unit_number string",
        "transfers bigint",
        "first_contract date",
        "last_contract date",
        "full_address string",
        "property_type string",
        "last_price decimal(20,2)",
        "last_priced_on date",
    ),
)

# Monitoring

STAGE_HOURS = Table(
    "stage_hours",
    (
        "stage string",
        "hour_start timestamp_ntz",
        "invocations bigint",
        "errors bigint",
        "error_rate double",
        "max_duration_ms int",
    ),
)
LOAD_SESSIONS = Table(
    "load_sessions",
    (
        "feed string",
        "started_at timestamp_ntz",
        "last_event_at timestamp_ntz",
        "invocations bigint",
        "errors bigint",
        "files_loaded bigint",
    ),
    partition_by="month",
    partition_rule=_year_month_sql("started_at"),
)
INGEST_ATTEMPTS = Table(
    "ingest_attempts",
    ("log_id bigint", "message_id bigint", "logged_at timestamp_ntz", "outcome string"),
    partition_by="month",
    partition_rule=_year_month_sql("logged_at"),
)
QUEUE_LATENCY = Table(
    "queue_latency",
    (
        "message_id bigint",
        "sent_at timestamp_ntz",
        "attempts bigint",
        "wait_microseconds bigint",
        "loaded_at timestamp_ntz",
    ),
    partition_by="month",
    partition_rule=_year_month_sql("sent_at"),
)

# Models

PRICE_MODEL = Table("price_model", ("term string", "level string", "effect bigint"))
SUBURB_NORMS = Table(
    "suburb_norms",
    (
        "suburb string",
        "usual_log_price double",
        "usual_decades double",
        "usual_log_area double",
    ),
)
SEGMENT_CENTRES = Table(
    "segment_centres",
    (
        "segment int",
        "suburbs bigint",
        "price_score double",
        "unit_score double",
        "activity_score double",
    ),
)
MODEL_QUALITY = Table(
    "model_quality",
    ("model string", "metric string", "model_value double", "baseline_value double"),
)
