"""Unpack nested ZIP archives into a table of entries.

ZIP files are not splittable, and one yearly archive may contain most of a load. Extraction therefore runs
in two stages separated by a shuffle: the first opens only the outer archives, and the second opens the
nested ZIPs in parallel across the cluster. The Python worker emits large data files as line-aligned
blocks, which the JVM splits into rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deedbook.functions.text import (
    ARCHIVE_EXTENSION,
    DATA_EXTENSION,
    has_extension,
    is_sale_line,
    decode_lines,
    source_file,
)
from deedbook.operators.lines import BLOCK_BYTES, split_into_blocks

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "archive_key": pa.string(),
        "bucket_name": pa.string(),
        "entry_path": pa.string(),
        "nesting_depth": pa.int32(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "error_text": pa.string(),
        "first_line": pa.int32(),
        "content": pa.binary(),
    }
)


class _Entry(NamedTuple):
    archive_key: str
    bucket_name: str
    entry_path: str
    nesting_depth: int
    kind: str
    size_bytes: int
    error_text: str | None = None
    first_line: int = 1
    content: bytes | None = None


def unpack_archives(
    objects: DataFrame, read_data: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row for each archive in `objects` (kind `archive`) and for each of its entries, at any depth.

    An entry's kind is `folder`, `zip`, `data` or `other`. Corrupt entries do not fail the job: the error is
    recorded in `error_text` and their contents are skipped. With `read_data`, data files are validated and
    returned as one row per block of `content`, with lines numbered from `first_line`.
    """
    archives = objects.where(
        has_extension("archive_key", ARCHIVE_EXTENSION)
    ).selectExpr(
        "archive_key",
        "bucket_name",
        "archive_key AS entry_path",
        "0 AS nesting_depth",
        "'archive' AS kind",
        "size_bytes",
        "string(NULL) AS error_text",
        "1 AS first_line",
        "zip_bytes AS content",
    )
    expand_zips = partial(_expand_zips, block_bytes=block_bytes if read_data else None)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    return (
        archives.mapInArrow(partial(expand_zips, descend=False), schema)
        .repartition("entry_path", "first_line")
        .mapInArrow(partial(expand_zips, descend=True), schema)
    )


def list_entries(unpacked: DataFrame) -> DataFrame:
    """Return one row per entry, including folders and nested ZIPs."""
    entries = unpacked.where("kind != 'archive' AND first_line = 1")
    return entries.select(
        "entry_path", "archive_key", "nesting_depth", "kind", "size_bytes"
    )


def damaged(unpacked: DataFrame) -> DataFrame:
    """Return one row per unreadable archive, nested ZIP or data file."""
    return unpacked.where("error_text IS NOT NULL").selectExpr(
        "entry_path AS damaged_path",
        "archive_key",
        "CASE kind WHEN 'zip' THEN 'inner_zip' WHEN 'data' THEN 'data_file' ELSE kind END AS kind",
        "error_text",
    )


def select_data_blocks(unpacked: DataFrame) -> DataFrame:
    """Return the blocks of all readable data files. Every file, even an empty one, has a block with `first_line` 1."""
    readable = unpacked.where("kind = 'data' AND error_text IS NULL")
    return readable.select(
        "bucket_name", "entry_path", source_file("entry_path"), "first_line", "content"
    )


def audit_archives(unpacked: DataFrame) -> DataFrame:
    """Report whether each archive is readable, with its counts of entries, data files and sale lines."""
    is_entry = "kind != 'archive' AND first_line = 1"
    sale_line_count = F.array_size(F.filter(decode_lines("content"), is_sale_line))
    return unpacked.groupBy("archive_key").agg(
        F.expr("bool_and(kind != 'archive' OR error_text IS NULL) AS readable"),
        F.expr(f"count_if({is_entry}) AS entries"),
        F.expr(f"count_if({is_entry} AND kind = 'data') AS data_files"),
        F.expr(f"count_if({is_entry} AND kind != 'data') AS skipped"),
        F.coalesce(F.sum(sale_line_count), F.lit(0)).alias("sale_lines"),
    )


def _expand_zips(
    batches: Iterable[pa.RecordBatch], descend: bool, block_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Expand each row that holds an unopened ZIP into its entries, and pass other rows through unchanged."""
    for batch in batches:
        is_unopened = pc.and_(
            pc.is_valid(batch["content"]), pc.not_equal(batch["kind"], "data")
        )
        yield batch.filter(pc.invert(is_unopened)).cast(_ENTRY_SCHEMA)
        unopened = batch.filter(is_unopened)
        zip_entries = (
            _Entry(**unopened.slice(i, 1).to_pylist()[0])
            for i in range(unopened.num_rows)
        )
        yield from _to_batches(
            entry
            for zip_entry in zip_entries
            for entry in _walk_zip(zip_entry, descend, block_bytes, set())
        )


def _walk_zip(
    zip_entry: _Entry,
    descend: bool,
    block_bytes: int | None,
    seen_paths: set[str],
    ancestors: tuple[bytes, ...] = (),
) -> Iterator[_Entry]:
    """Yield a ZIP and its entries. Unless `descend` is set, nested ZIPs keep their bytes for the next stage."""
    try:
        archive = _open_validated_zip(zip_entry.content, ancestors)
    except Exception as error:
        yield _mark_failed(zip_entry, error)
        return
    yield zip_entry._replace(content=None)

    colliding_names = _find_colliding_names(archive.namelist())
    # Iterate in reverse so that deduplicating by path keeps the last entry stored.
    for info in reversed(archive.infolist()):
        path = f"{zip_entry.entry_path}/{info.filename}"
        if path in seen_paths:
            continue
        seen_paths.add(path)
        depth = zip_entry.nesting_depth + 1
        kind = _classify_entry(info.filename)
        entry = _Entry(
            zip_entry.archive_key,
            zip_entry.bucket_name,
            path,
            depth,
            kind,
            info.file_size,
        )
        rows: Iterable[_Entry] = [entry]
        try:
            if kind == "zip":
                nested = entry._replace(content=archive.read(info))
                recurse = descend or info.filename in colliding_names
                rows = (
                    _walk_zip(
                        nested,
                        True,
                        block_bytes,
                        seen_paths,
                        (*ancestors, zip_entry.content),
                    )
                    if recurse
                    else [nested]
                )
            elif kind == "data" and block_bytes:
                rows = _read_validated_blocks(entry, archive, info, block_bytes)
        except Exception as error:
            rows = [_mark_failed(entry, error)]
        yield from rows


def _find_colliding_names(names: list[str]) -> set[str]:
    """Return names whose unpacked paths can collide, such as `a.zip` and `a.zip/b.dat`.

    A collision can only be detected if the same task opens both.
    """
    name_set = set(names)
    zip_dir_pattern = re.compile(f"{re.escape(ARCHIVE_EXTENSION)}(?=/)", re.IGNORECASE)
    pairs = (
        (name[: match.end()], name)
        for name in names
        for match in zip_dir_pattern.finditer(name)
    )
    return {name for pair in pairs if pair[0] in name_set for name in pair}


def _open_validated_zip(
    content: bytes, ancestors: tuple[bytes, ...]
) -> zipfile.ZipFile:
    if content in ancestors:
        raise zipfile.BadZipFile("The ZIP contains itself")
    archive = zipfile.ZipFile(io.BytesIO(content))
    # Given a truncated archive, `zipfile` may find and open a nested ZIP instead.
    if content.startswith(b"PK\x03\x04") and all(
        info.header_offset for info in archive.infolist()
    ):
        raise zipfile.BadZipFile("The ZIP is cut short")
    return archive


def _read_validated_blocks(
    entry: _Entry, archive: zipfile.ZipFile, info: zipfile.ZipInfo, block_bytes: int
) -> Iterable[_Entry]:
    """Read a data file in blocks, raising before any are emitted if it is corrupt. Large files are streamed."""
    if info.file_size <= block_bytes:
        return [entry._replace(content=archive.read(info))]
    with archive.open(info) as stream:
        while stream.read(block_bytes):
            pass
    return (
        entry._replace(first_line=start, content=block)
        for start, block in split_into_blocks(archive.open(info), block_bytes)
    )


def _classify_entry(name: str) -> str:
    kind_by_suffix = {"/": "folder", ARCHIVE_EXTENSION: "zip", DATA_EXTENSION: "data"}
    return next(
        (
            kind
            for suffix, kind in kind_by_suffix.items()
            if name.lower().endswith(suffix)
        ),
        "other",
    )


def _mark_failed(entry: _Entry, error: Exception) -> _Entry:
    """Record `error` on the entry and drop its content.

    Corrupt input raises many exception types. Only `MemoryError` indicates a worker failure, so it is re-raised.
    """
    if isinstance(error, MemoryError):
        raise error
    return entry._replace(content=None, error_text=f"{type(error).__name__}: {error}")


def _to_batches(entries: Iterable[_Entry]) -> Iterator[pa.RecordBatch]:
    rows: list[_Entry] = []
    buffered_bytes = 0
    for entry in entries:
        rows.append(entry)
        buffered_bytes += len(entry.content or b"")
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)
