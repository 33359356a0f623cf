"""Pure-Python reference implementations of logic that cannot be expressed in SQL."""

import io
import json
import zipfile
from datetime import timedelta
from typing import NamedTuple


class ArchiveEntry(NamedTuple):
    archive_key: str
    bucket: str
    path: str
    depth: int
    size: int
    content: bytes | None
    damaged: bool

    @property
    def is_data(self) -> bool:
        return self.path.lower().endswith(".dat")

    @property
    def source_file(self) -> str:
        return f"s3://{self.bucket}/{self.path}"


def entries(landed_rows) -> list[ArchiveEntry]:
    """List the top-level archives (depth 0) and their members, recursively."""
    stack = [
        ArchiveEntry(key, bucket, key, 0, size, content, False)
        for key, bucket, _, size, content in landed_rows
        if key.lower().endswith(".zip")
    ]
    result = []
    while stack:
        entry = stack.pop()
        if entry.path.lower().endswith(".zip") and not entry.damaged:
            if zipfile.is_zipfile(io.BytesIO(entry.content)):
                stack += _list_children(entry)
            else:
                entry = entry._replace(damaged=True)
        result.append(entry)
    return result


def sale_lines(source_file: str, content: bytes) -> list[tuple]:
    numbered_lines = enumerate(content.decode(errors="replace").splitlines(), 1)
    return [
        (source_file, line_number, text)
        for line_number, text in numbered_lines
        if text[:1] == "B"
    ]


def extract_lines_by_file(landed_rows) -> dict[str, list[tuple]]:
    readable_entries = (
        entry for entry in entries(landed_rows) if entry.is_data and not entry.damaged
    )
    return {
        entry.source_file: sale_lines(entry.source_file, entry.content)
        for entry in readable_entries
    }


def extract_archive_lines(landed_rows) -> list[tuple]:
    return [row for rows in extract_lines_by_file(landed_rows).values() for row in rows]


def extract_member_lines(member_rows) -> list[tuple]:
    return [
        (*row, arrived_at)
        for path, bucket, arrived_at, content in member_rows
        if path.lower().endswith(".dat") and content
        for row in sale_lines(f"s3://{bucket}/{path}", content)
    ]


def process_messages(message_rows, landed_rows) -> tuple[list[tuple], list[tuple]]:
    """Return the lines loaded by the queue messages, and the dead-letter records."""
    lines_by_file = extract_lines_by_file(landed_rows)
    archive_prefixes = tuple(
        f"{entry.source_file}/" for entry in entries(landed_rows) if entry.depth == 0
    )
    loaded_lines, dead_letters = [], set()
    for message_id, sent_at, body in message_rows:
        path = parse_requested_file(body)
        if path in lines_by_file:
            loaded_lines += lines_by_file[path]
            continue
        reason = (
            "bad_message"
            if path is None
            else "no_data_file" if path.startswith(archive_prefixes) else "no_archive"
        )
        dead_letters.add((message_id, body, reason, sent_at + timedelta(days=14)))
    return loaded_lines, list(dead_letters)


def parse_requested_file(body: str) -> str | None:
    try:
        request = json.loads(body)
    except ValueError:
        return None
    match request:
        case {"bucket": str(bucket), "key": str(key)}:
            return f"s3://{bucket}/{key}"
    return None


def _list_children(parent: ArchiveEntry) -> list[ArchiveEntry]:
    archive = zipfile.ZipFile(io.BytesIO(parent.content))
    children = []
    for name in set(archive.namelist()):
        try:
            content = archive.read(name)
        except zipfile.BadZipFile:
            content = None
        is_corrupt = content is None and name.lower().endswith((".zip", ".dat"))
        size = archive.getinfo(name).file_size
        children.append(
            ArchiveEntry(
                *parent[:2],
                f"{parent.path}/{name}",
                parent.depth + 1,
                size,
                content,
                is_corrupt,
            )
        )
    return children
