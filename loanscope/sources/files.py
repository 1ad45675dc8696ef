"""Path utilities for any file system Spark is configured to use: local disk, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path that supports inspection and creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def children(self) -> list[Location]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        )
        return [self / name for name in names]

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class ScratchFolder(Location):
    """A temporary directory owned by the current run and therefore safe to delete."""

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)
