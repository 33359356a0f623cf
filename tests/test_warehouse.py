import tempfile
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from deedbook.plans.maintenance import compact_small_files
from deedbook.plans.steps import publish_table, run_concurrently, upsert
from deedbook.sources import scratch
from deedbook.sources.folders import Folder
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import ConflictError, Warehouse

NUMBERS_TABLE = Table("numbers", ("id bigint",))
LETTERS_TABLE = Table("letters", ("id string",))
EVENTS_TABLE = Table(
    "events", ("name string", "at timestamp_ntz", "amount int"), "month", "month(at)"
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(EVENTS_TABLE).dtypes == [
        ("name", "string"),
        ("at", "timestamp_ntz"),
        ("amount", "int"),
    ]
    assert warehouse.read(EVENTS_TABLE).isEmpty()


def test_publish_is_atomic_across_tables(spark, warehouse):
    publish_table(warehouse, NUMBERS_TABLE, spark.range(1))
    old_version = warehouse.current()
    with warehouse.publishing() as txn:
        assert ids(txn.append(NUMBERS_TABLE, spark.range(5, 6))) == [5]
        txn.replace(LETTERS_TABLE, spark.range(7, 8))
        assert (
            ids(warehouse.read(NUMBERS_TABLE)),
            ids(warehouse.read(LETTERS_TABLE)),
        ) == ([0], [])
    assert (ids(warehouse.read(NUMBERS_TABLE)), ids(warehouse.read(LETTERS_TABLE))) == (
        [0, 5],
        ["7"],
    )
    with warehouse.holding():
        assert ids(publish_table(warehouse, NUMBERS_TABLE, spark.range(9, 10))) == [9]
        assert ids(old_version.read(NUMBERS_TABLE)) == [0]
    assert ids(spark.read.parquet(f"{warehouse.location}/numbers")) == [9]


def test_failed_job_publishes_nothing(spark, warehouse):
    publish_table(warehouse, NUMBERS_TABLE, spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.publishing() as txn:
        run_concurrently(
            spark, lambda: txn.replace(NUMBERS_TABLE, spark.range(3)), lambda: 1 / 0
        )
    assert ids(warehouse.read(NUMBERS_TABLE)) == [0]


def test_write_conflict_fails_later_commit_and_prevents_lost_update(spark, warehouse):
    with pytest.raises(ConflictError, match="numbers"), warehouse.publishing() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(3))
        publish_table(warehouse, NUMBERS_TABLE, spark.range(1))
    assert ids(warehouse.read(NUMBERS_TABLE)) == [0]


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse):
    with warehouse.publishing() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(2))
        publish_table(warehouse, LETTERS_TABLE, spark.range(1))
    assert (ids(warehouse.read(NUMBERS_TABLE)), ids(warehouse.read(LETTERS_TABLE))) == (
        [0, 1],
        ["0"],
    )


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names("*"), folder.read_text("1.json")) == (["1.json"], "first é")


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, warehouse):
    untracked_folders = [
        Path(warehouse.location, path)
        for path in ("letters/write=old", "numbers/write=old", "numbers/notes")
    ]
    for folder in untracked_folders:
        folder.mkdir(parents=True)
    for i in range(2):
        with warehouse.publishing() as txn:
            txn.append(NUMBERS_TABLE, spark.range(i, i + 1))
    assert ids(compact_small_files(warehouse, NUMBERS_TABLE)) == [0, 1]
    assert len(list(Path(warehouse.location).rglob("*.parquet"))) == 1
    assert all(folder.exists() for folder in untracked_folders)
    assert warehouse.unused_folders() == [
        str(folder) for folder in untracked_folders[:2]
    ]


def test_new_reader_finds_latest_version(spark, warehouse):
    for i in range(1, 12):
        with warehouse.publishing() as txn:
            txn.marks["count"] = i
        assert Warehouse(spark, warehouse.location).current().marks == {"count": i}


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    january, november, december = (datetime(2024, month, 1) for month in (1, 11, 12))
    existing_rows = [(None, january, 1), ("a", january, 2), ("b", november, 3)]
    publish_table(
        warehouse,
        EVENTS_TABLE,
        spark.createDataFrame(existing_rows, EVENTS_TABLE.schema),
    )
    paths_before = set(warehouse.current().paths(EVENTS_TABLE.name))
    with warehouse.publishing() as txn:
        upsert(
            txn,
            EVENTS_TABLE,
            spark.createDataFrame(
                [(None, january, 10), ("c", december, 4)], EVENTS_TABLE.schema
            ),
            ["name"],
        )
    assert dict(warehouse.read(EVENTS_TABLE).drop("at").collect()) == {
        None: 10,
        "a": 2,
        "b": 3,
        "c": 4,
    }
    assert [
        Path(path).name for path in paths_before & set(txn.paths(EVENTS_TABLE.name))
    ] == ["month=11"]
    assert spark.read.parquet(f"{warehouse.location}/events").count() == 4


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_input_path(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, lambda: get_input_path(scratch.materialize(spark.range(1)))
        )
        assert scoped_path.exists()
    assert unscoped_path.exists()
    assert not scoped_path.exists()
    root = spark.conf.get(scratch.CHECKPOINT_SETTING, None) or tempfile.gettempdir()
    assert scoped_path.is_relative_to(urlparse(root).path)
