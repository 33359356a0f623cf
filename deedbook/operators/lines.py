"""Extract numbered sale lines from the raw bytes of data files.

Files are processed as *blocks*: chunks of complete lines tagged with their first line number. This lets
a very large file be split, stored and shuffled like many small ones.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.messages import outer_archive
from deedbook.functions.text import (
    DATA_EXTENSION,
    has_extension,
    is_sale_line,
    decode_lines,
    source_file,
)

# Kept small because Spark reads stored data in batches of thousands of rows, regardless of row size.
BLOCK_BYTES = 64 << 10

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def split_into_blocks(file: BinaryIO, block_size: int) -> Iterator[tuple[int, bytes]]:
    """Yield (first line number, content) for each block of about `block_size` characters in a file."""
    first_line, remainder = 1, ""
    with io.TextIOWrapper(file, "utf-8", errors="replace", newline="") as reader:
        while chunk := reader.read(block_size):
            # Buffer the last line: it may be incomplete, or the chunk may have ended in the middle of a CRLF.
            *complete_lines, remainder = (remainder + chunk).splitlines(keepends=True)
            if complete_lines:
                yield first_line, "".join(complete_lines).encode()
                first_line += len(complete_lines)
    yield first_line, remainder.encode()


def sale_lines(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract sale lines from (source_file, first_line, content) blocks, with their original line numbers."""
    lines = blocks.select(
        "source_file",
        "first_line",
        *passthrough_cols,
        F.posexplode(decode_lines("content")),
    )
    return lines.filter(is_sale_line(F.col("col"))).selectExpr(
        "source_file",
        "first_line + pos AS line_number",
        "col AS raw_line",
        *passthrough_cols,
    )


def extract_member_lines(
    members: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the sale lines from every delivery of an extracted data file, with the delivery's `arrived_at`.

    Only files larger than one block go through Python and a shuffle.
    """

    def split_large_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for first_line, block in split_into_blocks(
                    io.BytesIO(row["content"]), block_bytes
                ):
                    yield pa.RecordBatch.from_pylist(
                        [row | {"first_line": first_line, "content": block}],
                        batch.schema,
                    )

    files = members.filter(
        has_extension("member_path", DATA_EXTENSION) & F.col("file_bytes").isNotNull()
    ).select(
        source_file("member_path"),
        F.lit(1).alias("first_line"),
        F.col("file_bytes").alias("content"),
        "arrived_at",
    )
    is_large = F.octet_length("content") > block_bytes
    blocks = (
        files.filter(is_large)
        .mapInArrow(split_large_files, files.schema)
        .hint("rebalance")
    )
    return sale_lines(files.filter(~is_large).union(blocks), "arrived_at")


def get_failed_members(members: DataFrame) -> DataFrame:
    """Return data file deliveries with null content, in the quarantine schema."""
    return members.filter(
        has_extension("member_path", DATA_EXTENSION) & F.col("file_bytes").isNull()
    ).select(
        F.col("member_path").alias("damaged_path"),
        outer_archive("member_path").alias("archive_key"),
        F.lit("data_file").alias("kind"),
        F.lit("Delivered without content: extraction failed").alias("error_text"),
    )


def audit_members(members: DataFrame) -> DataFrame:
    """Count deliveries, failures, distinct contents, and lines read, kept and with decoding errors, per path.

    Each delivery is reduced to counts and a digest on the map side, so no file content is shuffled.
    """
    is_data_file = has_extension("member_path", DATA_EXTENSION)
    deliveries = members.select(
        "member_path",
        is_data_file.alias("is_data"),
        F.sha2("file_bytes", 256).alias("digest"),
        F.coalesce(
            F.when(is_data_file, decode_lines("file_bytes")), F.array(F.lit(""))
        ).alias("lines"),
    ).select(
        "member_path",
        "is_data",
        "digest",
        F.expr("size(lines) - int(element_at(lines, -1) = '') AS lines_read"),
        F.size(F.filter("lines", is_sale_line)).alias("lines_kept"),
        F.size(
            F.filter("lines", lambda line: line.contains(_REPLACEMENT_CHARACTER))
        ).alias("lines_garbled"),
    )
    return deliveries.groupBy("member_path", "is_data").agg(
        F.expr("count(*) AS deliveries"),
        F.expr("count_if(digest IS NULL) AS failed"),
        F.expr("count(DISTINCT digest) AS editions"),
        *(
            F.sum(name).alias(name)
            for name in ("lines_read", "lines_kept", "lines_garbled")
        ),
    )
