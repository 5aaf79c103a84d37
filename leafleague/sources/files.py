"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether `name` exists in the directory; by default, check the path itself."""
        return self._fs.exists(self._to_path(self._root, name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._to_path(self._root, name)).getLength()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._to_path(self._root, pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        target = self._to_path(self._root, name)
        temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory without overwriting. A no-op if it has already been moved."""
        source = self._to_path(self._root, name)
        target = self._to_path(self._root, new_name)
        self._fs.mkdirs(target.getParent())
        moved = not self._fs.exists(target) and self._fs.rename(source, target)
        if not moved and self._fs.exists(source):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}.")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self._to_path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return folder.toString()

    @contextlib.contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the `with` block exits."""
        folder = self._to_path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._fs.delete(folder, True)
