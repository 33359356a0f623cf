from pathlib import Path

import pyarrow.parquet as pq

from deedbook.cli import main
from tests.support import make_archived_line, make_line, make_zip


def test_end_to_end_from_download_to_dashboard(spark, warehouse, tmp_path, capsys):
    weekly_lines = [
        make_line(price=900_000, settled="20240301"),
        make_line(price="POA"),
    ]
    archives = {
        "yearly/1995.zip": make_zip(
            {"w.zip": make_zip({"a.dat": make_archived_line(price=100_000)})}
        ),
        "weekly/20240624.zip": make_zip({"a.dat": "\n".join(weekly_lines)}),
    }
    for name, content in archives.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)

    def run(command, *options, status=0):
        assert main([command, warehouse.location, *options]) == status
        return "".join(capsys.readouterr())

    assert "refresh first" in run("dashboard", status=1)
    backfill_args = "--run-date", "2024-06-30", "--mode", "full"
    assert "|not_found|58" in run(
        "download",
        *backfill_args,
        "--url",
        tmp_path.as_uri() + "/{name}",
        "--feeds",
        "east",
    )
    assert "rollup_suburb" in run("update", *backfill_args)
    assert "$500,000" in run("dashboard")
    assert "$500,000" not in run("dashboard", "--years", "1995")
    assert "POA" in run("sql", "SELECT bad_value FROM rejected_records")
    assert "line 2 of s3://landing/east/Download/weekly" in run(
        "refresh", "--strict", status=1
    )

    first_export, second_export = (
        Path(run("export", "--years", year).strip()) for year in ("2024", "1995")
    )
    assert (second_export / "contract_year=1995").is_dir()
    assert not first_export.exists()
    (second_export.parent / "write=of-another-run").mkdir()
    assert run("unused", "--editions-kept", "1").splitlines() == [
        str(second_export.parent / "write=of-another-run")
    ]

    run("sql", "SELECT * FROM range(1000)", "--output", str(tmp_path / "all"))
    run("dashboard", "--output", str(tmp_path / "panels"))
    assert len(pq.read_table(tmp_path / "all")) == 1000
    assert pq.read_table(tmp_path / "panels/headline")["total_sales"].to_pylist() == [2]


def test_load_and_watch_ingest_landing_directory(spark, warehouse, tmp_path, capsys):
    archive = tmp_path / "landing/east/Download/weekly/20240624.zip"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(make_zip({"a.dat": make_line()}))
    path_args = [warehouse.location, "--landing", str(tmp_path / "landing")]
    assert (
        main(["load", *path_args, "--run-date", "2024-06-30"])
        == main(["watch", *path_args])
        == 0
    )
    main(
        [
            "sql",
            warehouse.location,
            "SELECT count(*) || ' of ' || count(DISTINCT source_file) FROM raw_records",
        ]
    )
    assert "|2 of 1" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    assert (
        main(["query", "load_health", small_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert "ingest" in pq.read_table(tmp_path / "result")["stage"].to_pylist()
