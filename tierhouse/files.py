"""Lightweight metadata operations on Spark's configured file system (HDFS, S3, GCS, local)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if the path doesn't exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(path)
        stream = self._fs.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including scheme and authority, for use outside Hadoop."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        staging_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(path)


class TemporaryFolder(FileSystem):
    """A uniquely named temporary folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.create_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))
