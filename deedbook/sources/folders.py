"""File system helpers for any storage that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# By default, the file stream source ignores files over a week older than the newest, which would skip a copied backlog.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        target_path, temp_path = (
            self._to_path(self._path, child)
            for child in (name, f"_{uuid.uuid4().hex}.pending")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            error_type = FileExistsError if self._files.exists(target_path) else OSError
            raise error_type(f"Cannot create {self.uri}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder under `parent` that the current run will create and that only it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4()}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, subfolder: str | None = None) -> None:
        self._files.delete(
            self._to_path(self._path, subfolder) if subfolder else self._path, True
        )


class TemporaryFolder(OwnedFolder):
    """A temporary folder that is deleted on `close` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "deedbook-")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def close(self) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._path)
