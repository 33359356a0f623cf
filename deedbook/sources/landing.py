"""Batch and streaming readers that load a landing folder of ZIP archives as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[zZ][iI][pP]"}


def read_landing_folder(
    spark: SparkSession, folder: str, bucket_name: str
) -> DataFrame:
    """Read the ZIP files under `folder`, keyed by relative path.

    Filters on `archive_key` are pushed down to the file listing, so pruned files are never opened.
    `bucket_name` becomes part of each line's source path; keep it stable, or reloads will be double-counted.
    """
    files_df = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_READ_OPTIONS)
        .load(folder)
    )
    # Spark lists empty files but does not scan them. They are corrupt archives and must be reported.
    listing_df = spark.createDataFrame(
        [(uri,) for uri in files_df.inputFiles()], "uri string"
    )
    empty_files_df = (
        listing_df.select(_archive_key_from_uri(spark, folder, "uri"))
        .join(
            files_df.select(
                _archive_key_from_uri(spark, folder, "_metadata.file_path")
            ),
            "archive_key",
            "left_anti",
        )
        .withColumns(
            {
                "bucket_name": F.lit(bucket_name),
                "size_bytes": F.lit(0),
                "zip_bytes": F.lit(b""),
            }
        )
    )
    return _to_archive_rows(files_df, folder, bucket_name).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, bucket_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the ZIP files under `folder` as they arrive. Empty files and in-place overwrites are ignored."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        **_READ_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    ).load(folder)
    return _to_archive_rows(files_df, folder, bucket_name)


def _to_archive_rows(files_df: DataFrame, folder: str, bucket_name: str) -> DataFrame:
    return files_df.select(
        _archive_key_from_uri(files_df.sparkSession, folder, "_metadata.file_path"),
        F.lit(bucket_name).alias("bucket_name"),
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS landed_at"
        ),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("zip_bytes"),
    )


def _archive_key_from_uri(spark: SparkSession, folder: str, uri_column: str) -> Column:
    """Convert a percent-encoded file URI to a decoded path relative to `folder`."""
    path = F.regexp_replace(uri_column, r"\A[^:/]+:(//[^/]*)?", "")
    relative_path = F.regexp_replace(
        path, rf"\A(/[^/]+){{{Folder(spark, folder).depth()}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "archive_key"
    )
