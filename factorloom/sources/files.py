"""Directory listing and marker file utilities for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``base_path``. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(base_path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_end(self, path: str, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
        stream = self._system.open(self._path(path))
        try:
            stream.seek(max(self.size(path) - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically, so that readers never see a partial write."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        if self.exists(temp_dir) or not self._system.mkdirs(self._path(temp_dir)):
            raise OSError(f"could not create {temp_dir}")
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
