"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial data to readers and loses the old table if the job fails. Jobs
therefore only write new folders and then commit an *edition*: a snapshot defined by a small, numbered
manifest that lists the folders of every table. Readers use the latest edition.

    <location>/_editions/0000000007.json
    <location>/sales_snapshot/write=<id>/contract_year=2023/part-....parquet

Jobs may run concurrently, e.g. an ingestion stream and a refresh. If two modify the same table, the later
commit fails (optimistic concurrency). Across applications this requires a rename that fails if the target
exists. Object stores have no such rename, so only one application at a time may write to a warehouse there.

An application deletes the folders it wrote once they are superseded. It never deletes those of another
run; `unused_folders` lists them for a retention job.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from deedbook.sources.folders import Folder, OwnedFolder
from deedbook.sources.tables import Table, empty

# Not every file system can rename without overwriting, so commits within an application are serialized.
_publication_lock = threading.Lock()


class ConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed, and the job can be retried."""


class MissingTableError(LookupError):
    """A required table was never committed and must not be treated as empty."""


@dataclass
class _TrackedWrite:
    """A folder written by this application, and its partitions that have not been deleted yet."""

    table: str
    folder: OwnedFolder
    partitions: set[str] = field(default_factory=set)


@dataclass
class _WriteRegistry:
    writes: list[_TrackedWrite] = field(default_factory=list)
    holds: int = 0


_write_registries: dict[str, _WriteRegistry] = defaultdict(_WriteRegistry)


class Warehouse:
    """The tables stored under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._editions = Folder(spark, f"{self.location}/_editions")
        self._last_seen = 0

    def current(self) -> Edition:
        """Return the latest edition, a consistent snapshot. Use `holding` to keep it readable once superseded."""
        # Edition numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._last_seen, 1
        while step:
            exists = self._editions.has(_edition_file_name(number + step))
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        self._last_seen = number
        return self._edition(number)

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def holding(self) -> Iterator[None]:
        """Defer cleanup of superseded data until the block exits. Every job runs inside this context."""
        with _publication_lock:
            registry = _write_registries[self.location]
            registry.holds += 1
        try:
            yield
        finally:
            with _publication_lock:
                registry.holds -= 1
                if not registry.holds:
                    latest = self.current()
                    registry.writes = [
                        write
                        for write in registry.writes
                        if _remove_unreferenced_data(write, latest)
                    ]

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft of the next edition, and commit it if the block exits without an error."""
        with self.holding():
            base = self.current()
            draft = Draft(
                self.spark,
                self.location,
                base.number + 1,
                dict(base.folders),
                dict(base.marks),
            )
            yield draft
            while True:
                with _publication_lock, suppress(FileExistsError):
                    latest = self.current()
                    manifest = {
                        "number": latest.number + 1,
                        "folders": _apply_draft_changes(
                            latest.folders, base.folders, draft.folders
                        ),
                        "marks": _apply_draft_changes(
                            latest.marks, base.marks, draft.marks
                        ),
                    }
                    self._editions.create_text(
                        _edition_file_name(manifest["number"]),
                        json.dumps(manifest, indent=1),
                    )
                    return

    def unused_folders(self, retained_editions: int = 2) -> list[str]:
        """List the folders that none of the latest editions references, for a retention job to delete.

        This includes the uncommitted folders of running jobs, so only delete them while no job is writing.
        """
        editions = [
            self._edition(number)
            for number in range(self.current().number + 1)[-retained_editions:]
        ]
        unused = []
        for table in Folder(self.spark, self.location).names("[!_]*"):
            used = {
                folder.split("/")[0]
                for edition in editions
                for folder in edition.folders.get(table, [])
            }
            table_dir = Folder(self.spark, f"{self.location}/{table}")
            unused += [
                f"{table_dir.uri}/{name}"
                for name in table_dir.names("write=*")
                if name not in used
            ]
        return unused

    def _edition(self, number: int) -> Edition:
        if not number:
            return Edition(self.spark, self.location, 0, {}, {})
        return Edition(
            self.spark,
            self.location,
            **json.loads(self._editions.read_text(_edition_file_name(number))),
        )


class Edition:
    """A snapshot of all tables. `marks` are counters committed with them, such as a stream's last batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        number: int,
        folders: dict[str, list[str]],
        marks: dict[str, int],
    ):
        self.spark = spark
        self.location = location
        self.number = number
        self.folders = folders
        self.marks = marks

    def paths(self, name: str) -> list[str]:
        """Return the folder paths of a table, an export or a saved model."""
        return [
            f"{self.location}/{name}/{folder}" for folder in self.folders.get(name, [])
        ]

    def has(self, table: Table) -> bool:
        return bool(self.folders.get(table.name))

    def read(
        self, table: Table, partitions: Sequence[object] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty."""
        paths = self.paths(table.name)
        if partitions is not None:
            paths = [
                path for path in paths if _is_in_partitions(path, table, partitions)
            ]
        if not paths:
            return empty(self.spark, table)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.location}/{table.name}"
        )
        return reader.parquet(*paths).selectExpr(*table.column_names)

    def require(self, table: Table) -> DataFrame:
        """Read a committed table, which may be empty. Raise `MissingTableError` if it was never committed."""
        if table.name not in self.folders:
            raise MissingTableError(
                f"{self.location} has no table {table.name}; refresh first"
            )
        return self.read(table)

    def register(self, *tables: Table) -> None:
        """Register tables as temporary views for Spark SQL."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)


class Draft(Edition):
    """An uncommitted edition. It reads its own writes, which are not yet visible to other readers."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table, and return only the new rows, read back from storage."""
        new_folders = self._write(table, df)
        self.folders[table.name] = [*self.folders.get(table.name, []), *new_folders]
        return Edition(
            self.spark, self.location, self.number, {table.name: new_folders}, {}
        ).read(table)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Sequence[object] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a table, or only the given partitions.

        Set `clustered` if `df` is already evenly partitioned by the table's layout, to sort it without a shuffle.
        """
        existing = [] if partitions is None else self.folders.get(table.name, [])
        retained = [
            folder
            for folder in existing
            if not _is_in_partitions(folder, table, partitions)
        ]
        self.folders[table.name] = [*retained, *self._write(table, df, clustered)]

    def fresh_path(self, name: str) -> str:
        """Allocate a path for files that are not a Parquet table, replacing any previous ones under `name`."""
        self.folders[name] = [self._begin_write(name).folder.name]
        return self.paths(name)[0]

    def detach(self, table: Table, partitions: Sequence[object]) -> DataFrame:
        """Remove the given partitions from a table, and return their rows."""
        df = self.read(table, partitions)
        folders = self.folders.get(table.name, [])
        self.folders[table.name] = [
            folder
            for folder in folders
            if not _is_in_partitions(folder, table, partitions)
        ]
        return df

    def _begin_write(self, name: str) -> _TrackedWrite:
        """Track a new write folder, named like a partition so Spark reads multiple writes as one table."""
        write = _TrackedWrite(
            name, OwnedFolder(self.spark, f"{self.location}/{name}", "write=")
        )
        _write_registries[self.location].writes.append(write)
        return write

    def _write(self, table: Table, df: DataFrame, clustered: bool = False) -> list[str]:
        write = self._begin_write(table.name)
        partition_cols = [table.partition_by] if table.partition_by else []
        partition_exprs = (
            [f"{table.partition_rule} AS {table.partition_by}"]
            if table.partition_rule
            else []
        )
        cast_exprs = (
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in map(str.split, table.columns)
        )
        df = df.selectExpr(*cast_exprs, *partition_exprs)
        if table.sort_by:
            # Rebalancing coalesces small partitions and splits skewed ones across several files.
            df = df if clustered else df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(
            write.folder.uri, compression=table.compression
        )
        if not partition_cols:
            return [write.folder.name]
        write.partitions = set(write.folder.names(f"{table.partition_by}=*"))
        return [f"{write.folder.name}/{name}" for name in sorted(write.partitions)]


def _edition_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _remove_unreferenced_data(write: _TrackedWrite, latest: Edition) -> bool:
    """Delete the data of a write that the latest edition does not reference, and return whether any remains."""
    folder_parts = (
        folder.partition("/") for folder in latest.folders.get(write.table, [])
    )
    referenced = {
        partition for name, _, partition in folder_parts if name == write.folder.name
    }
    if not referenced:
        write.folder.remove()
        return False
    for partition in write.partitions - referenced:
        write.folder.remove(partition)
    write.partitions &= referenced
    return True


def _apply_draft_changes(latest: dict, base: dict, draft: dict) -> dict:
    """Apply the draft's changes since `base` to `latest`, raising `ConflictError` if both changed an entry."""
    changed = {
        name for name in base.keys() | draft.keys() if base.get(name) != draft.get(name)
    }
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConflictError(f"Changed by another job meanwhile: {', '.join(conflicts)}")
    unchanged = {name: value for name, value in latest.items() if name not in changed}
    return unchanged | {name: value for name, value in draft.items() if name in changed}


def _is_in_partitions(folder: str, table: Table, partitions: Sequence[object]) -> bool:
    return folder.endswith(
        tuple(f"/{table.partition_by}={value}" for value in partitions)
    )
