"""File utilities for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on shared storage. All names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self.own_names: set[str] = set()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def is_mounted(self) -> bool:
        """Return whether the directory is on the local file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._hadoop_path(self.path)).isDirectory()

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def matches(self, pattern: str) -> bool:
        """Return whether any path in the directory matches a glob pattern."""
        return bool(self._system.globStatus(self._hadoop_path(self / pattern)))

    def names(self, subdir: str = "") -> list[str]:
        """List the names in a subdirectory in sorted order, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._hadoop_path(self / subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_number(self, name_format: str) -> int:
        """Return the highest index among files numbered consecutively from 1, or 0, in O(log n) existence checks."""
        last, step = 0, 1
        while step:
            if self.has(name_format.format(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def size_of(self, name: str) -> int:
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, name: str) -> None:
        """Rename ``source`` to ``name``. Raises ``FileExistsError`` if the destination exists."""
        if self.has(name) or not self._system.rename(
            self._hadoop_path(self / source), self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def make(self, name: str) -> None:
        self._system.mkdirs(self._hadoop_path(self / name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this instance."""
        name = f"{prefix}{uuid4().hex}"
        self.own_names.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Recursively delete a path named by this instance's :meth:`new_name`. Other names raise ``KeyError``."""
        self.own_names.remove(name)
        self._system.delete(self._hadoop_path(self / name), True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._hadoop_path(path))
        self._system.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_path = self.new_temporary_folder(prefix)
        try:
            yield temp_path
        finally:
            self._system.delete(self._hadoop_path(temp_path), True)
            self._system.cancelDeleteOnExit(self._hadoop_path(temp_path))
