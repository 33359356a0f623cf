"""Column expressions for file paths, decoding, line splitting and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_EXTENSION = ".zip"
DATA_EXTENSION = ".dat"
SALE_RECORD_TYPE = "B"
STORAGE_SCHEME = "s3://"

# Matches the same Unicode line boundaries as `str.splitlines`.
LINE_BREAK_PATTERN = r"\r\n|[\n\r\x0B\x0C\x1C-\x1E\x85\x{2028}\x{2029}]"


def has_extension(column: str, extension: str) -> Column:
    """Check whether a path ends with `extension`, ignoring case."""
    return F.col(column).rlike(rf"(?i)\Q{extension}\E\z")


def sha256_digest(*columns: str | Column) -> Column:
    """Return the 32-byte SHA-256 digest of non-null string columns, each prefixed with its length."""
    length_prefixed = (
        part for column in columns for part in (F.octet_length(column), column)
    )
    return F.unhex(F.sha2(F.concat_ws(":", *length_prefixed), 256))


def source_file(path: str) -> Column:
    """Build the source file URI recorded with each line from the `bucket_name` and `path` columns."""
    return F.concat(F.lit(STORAGE_SCHEME), "bucket_name", F.lit("/"), path).alias(
        "source_file"
    )


def decode_lines(content: str) -> Column:
    """Decode UTF-8 bytes into an array of lines, replacing invalid sequences with U+FFFD.

    A trailing line break produces an empty last element.
    """
    return F.split(
        F.make_valid_utf8(F.col(content).cast("string")), LINE_BREAK_PATTERN, -1
    )


def is_sale_line(line: Column) -> Column:
    """Check whether a line is a sale record rather than a header, detail or trailer record."""
    return line.startswith(SALE_RECORD_TYPE)
