import io
from urllib.error import HTTPError, URLError

import pytest

from deedbook.plans import acquire
from deedbook.sources import publisher, tables
from deedbook.sources.publisher import Publisher
from tests.support import collect_rows

OBJECT_KEY = "feed 1/Download/yearly/2020.zip"


def make_http_error(code):
    return HTTPError(
        "https://publisher.invalid", code, "made up for the test", {}, None
    )


@pytest.mark.parametrize(
    ("replies", "status"),
    [
        ([b"zip"], "ok"),
        ([make_http_error(404)], "not_found"),
        ([make_http_error(503), TimeoutError(), b"zip"], "ok"),
        ([make_http_error(500), URLError("no route"), make_http_error(403)], "error"),
    ],
)
def test_fetch_retries_errors_except_not_found(monkeypatch, replies, status):
    requested_urls = []

    def fake_urlopen(url, timeout):
        reply = replies[len(requested_urls)]
        requested_urls.append(url)
        if isinstance(reply, Exception):
            raise reply
        return io.BytesIO(reply)

    monkeypatch.setattr(publisher, "urlopen", fake_urlopen)
    result = Publisher(
        "https://publisher.invalid/{feed}/{name}", pause_seconds=0
    ).fetch(OBJECT_KEY)
    assert result["status"] == status
    assert requested_urls == [
        "https://publisher.invalid/feed%201/yearly/2020.zip"
    ] * len(replies)


def test_download_deduplicates_tasks_and_upserts_corrected_archives(
    spark, warehouse, tmp_path
):
    archive_path = tmp_path / "site" / "feed 1" / "yearly" / "2020.zip"
    archive_path.parent.mkdir(parents=True)
    missing_key = OBJECT_KEY.replace("2020", "2021")
    tasks = spark.sql(
        "SELECT explode(array(?, ?, ?)) AS archive_key",
        [OBJECT_KEY, OBJECT_KEY, missing_key],
    )
    client = Publisher((tmp_path / "site").as_uri() + "/{feed}/{name}", connections=2)
    for content in (b"first", b"corrected"):
        archive_path.write_bytes(content)
        results = collect_rows(
            acquire.download(warehouse, tasks, client, "b"),
            "archive_key",
            "status",
            "size_bytes",
        )
        assert sorted(results) == [
            (OBJECT_KEY, "ok", len(content)),
            (missing_key, "not_found", None),
        ]
        assert collect_rows(
            warehouse.read(tables.LANDED_ARCHIVES), "archive_key", "zip_bytes"
        ) == [(OBJECT_KEY, content)]
