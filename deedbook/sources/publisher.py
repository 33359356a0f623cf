"""Download archives from the publisher in parallel on the executors."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deedbook.functions.calendar import DOWNLOAD_FOLDER

_RESULT_SCHEMA = pa.schema(
    {
        "archive_key": pa.string(),
        "status": pa.string(),
        "zip_bytes": pa.binary(),
        "error_text": pa.string(),
    }
)


@dataclass(frozen=True)
class Publisher:
    """Client for downloading archives from the publisher.

    `url_template` has the placeholders `{feed}` and `{name}`, as in `https://example.org/{feed}/{name}`.
    `connections` limits the number of concurrent requests and defaults to one per cluster core.
    """

    url_template: str
    connections: int | None = None
    timeout_seconds: float = 300
    attempts: int = 3
    pause_seconds: float = 1

    def fetch_all(self, tasks_df: DataFrame) -> DataFrame:
        """Fetch each distinct `archive_key` once, with status `ok`, `not_found` or `error` (retries exhausted)."""
        connections = (
            self.connections or tasks_df.sparkSession.sparkContext.defaultParallelism
        )
        keys_df = tasks_df.select("archive_key").distinct().repartition(connections)
        return keys_df.mapInArrow(
            self._fetch_batches, from_arrow_schema(_RESULT_SCHEMA)
        )

    def fetch(self, archive_key: str) -> dict[str, object]:
        """Fetch one archive. A missing archive is not an error, because not every period is published."""
        feed, _, name = archive_key.rpartition(DOWNLOAD_FOLDER)
        url = self.url_template.format(feed=quote(feed, safe=""), name=name)
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return {
                        "archive_key": archive_key,
                        "status": "ok",
                        "zip_bytes": response.read(),
                    }
            except (OSError, HTTPException) as error:
                if _is_not_found_error(error):
                    return {"archive_key": archive_key, "status": "not_found"}
                last_error = f"{type(error).__name__}: {error}"
        return {"archive_key": archive_key, "status": "error", "error_text": last_error}

    def _fetch_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch archives, flushing after each successful download so a worker buffers at most one archive."""
        for batch in batches:
            results = []
            for key in batch["archive_key"].to_pylist():
                results.append(self.fetch(key))
                if results[-1]["status"] == "ok":
                    yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)
                    results = []
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _is_not_found_error(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code == HTTPStatus.NOT_FOUND
    return isinstance(getattr(error, "reason", None), FileNotFoundError)
