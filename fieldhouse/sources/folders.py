"""Metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Parquet readers ignore names that start with an underscore.
STAGING, RETIRED = "_staging", "_retired"


class Folder:
    """A directory identified by a path or URI. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(root).toString().rstrip("/")

    def child(self, relative_path: str) -> str:
        """Return the full URI for a relative path."""
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the directory, or a path inside it, exists."""
        return self._system.exists(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status) for status in self._matches(pattern)]

    def names(self, relative_path: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list for a file or missing path."""
        path = self._path(relative_path)
        statuses = (
            self._system.listStatus(path) if self._system.isDirectory(path) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def last_match(self, pattern: str) -> str | None:
        """Return the last `glob` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if len(matches) else None

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(relative_path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Encode `text` as UTF-8 and write it with `create_bytes`."""
        return self.create_bytes(relative_path, text.encode())

    def create_bytes(self, relative_path: str, content: bytes) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target = self._path(relative_path)
        created = not self.exists(relative_path) and self._system.rename(
            self._path(temp_path), target
        )
        if not created:
            self.discard(temp_path)
        return created

    def create_folder(self, relative_path: str) -> None:
        """Create an empty subdirectory."""
        self._system.mkdirs(self._path(relative_path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(
                f"Could not rename {self.child(source)} to {self.child(target)}"
            )

    def etag(self, relative_path: str) -> str | None:
        """Return the unquoted ETag of a file or directory, or None if the store provides none."""
        status = self._system.getFileStatus(self._path(relative_path))
        return "getEtag" in dir(status) and (status.getEtag() or "").strip('"') or None

    def discard(self, relative_path: str) -> None:
        """Recursively delete a file or directory that the caller created in this run."""
        self._system.delete(self._path(relative_path), True)

    def _path(self, relative_path: str) -> JavaObject:
        return self._path_class(self.child(relative_path))

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._system.globStatus(self._path(pattern)) or []

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")
