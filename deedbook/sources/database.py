"""JDBC access to the raw table in a relational database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.calendar import utc_now
from deedbook.sources.scratch import is_local_mode

URL_SETTING = "spark.deedbook.jdbc.url"
BATCH_ROWS = 1_000
MAX_CONNECTIONS = 10

_COLUMNS = ("line_number", "raw_line", "source_file", "ingested_at")
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class RawDatabaseTable:
    """An append-only table of raw sale lines. `properties` holds JDBC settings such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str = "raw_records"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", self.name, re.ASCII):
            raise ValueError(f"Not a plain table name: {self.name!r}")

    def create_if_absent(self) -> None:
        """Create the table if it does not exist, using raw DDL because Spark cannot declare an identity column."""
        text_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        with _open_connection(self.spark, self.url, self.properties) as connection:
            statement = connection.createStatement()
            try:
                statement.execute(f"SELECT id FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                statement.execute(f"""CREATE TABLE {self.name} (
                        id BIGINT NOT NULL GENERATED ALWAYS AS IDENTITY PRIMARY KEY,
                        line_number INTEGER NOT NULL,
                        raw_line {text_type} NOT NULL,
                        source_file {text_type} NOT NULL,
                        ingested_at TIMESTAMP NOT NULL)""")

    def append(self, lines_df: DataFrame) -> None:
        """Insert lines with an ingestion timestamp, without deduplicating.

        Each task commits its partition in one transaction. If Spark retries a task that has already
        committed, its lines are inserted again and deduplicated on read.
        """
        self.create_if_absent()
        records_df = lines_df.withColumn("ingested_at", utc_now()).select(*_COLUMNS)
        writer = records_df.repartition(
            MAX_CONNECTIONS, "source_file", "line_number"
        ).write.mode("append")
        writer = writer.option("batchsize", BATCH_ROWS).option(
            "numPartitions", MAX_CONNECTIONS
        )
        writer.jdbc(self.url, self.name, properties=dict(self.properties))

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by id range."""
        properties = {
            **self.properties,
            "fetchsize": str(BATCH_ROWS),
            "preferTimestampNTZ": "true",
        }
        bounds_query = (
            f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {self.name}) ends"
        )
        min_id, max_id = (
            self.spark.read.jdbc(self.url, bounds_query, properties=properties)
            .fillna(0)
            .first()
        )
        records_df = self.spark.read.jdbc(
            self.url,
            self.name,
            "id",
            min_id,
            max_id + 1,
            MAX_CONNECTIONS,
            properties=properties,
        )
        return records_df.select("id", *_COLUMNS)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a new in-memory Derby database and drop it on exit. Requires local mode."""
    if not is_local_mode(spark):
        raise ValueError(
            f"Executors cannot reach an embedded database; name a shared one in {URL_SETTING}"
        )
    url = f"jdbc:derby:memory:deedbook{uuid.uuid4().hex}"
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with _open_connection(spark, url, {"create": "true"}):
        pass
    try:
        yield url
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


@contextmanager
def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[object]:
    java_properties = spark._jvm.java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        yield connection
    finally:
        connection.close()
