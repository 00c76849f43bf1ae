"""Hadoop FileSystem wrappers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path on any file system Spark supports: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return sorted(self.names_from_last(pattern))

    def names_from_last(self, pattern: str) -> Iterator[str]:
        """Iterate over matching names in descending order, fetching them lazily from the JVM."""
        return (status.getPath().getName() for status in reversed(self._glob(pattern)))

    def paths_below(self, pattern: str) -> Iterator[str]:
        """Recursively yield paths whose basename matches a glob pattern."""
        depth_prefix = ""
        while len(self._glob(f"{depth_prefix}*")):
            yield from (
                status.getPath().toString()
                for status in self._glob(depth_prefix + pattern)
            )
            depth_prefix += "*/"

    def _glob(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._path) or []

    def uri_path(self) -> str:
        """Return the absolute, percent-encoded path, as it appears in ``_metadata.file_path``."""
        return self._file_system.makeQualified(self._path).toUri().getRawPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, with the scheme Spark would use."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")


class ManagedFolder(StoragePath):
    """A folder with a unique random name under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this folder for deletion when the application exits. The folder must already exist."""
        self._file_system.deleteOnExit(self._path)
