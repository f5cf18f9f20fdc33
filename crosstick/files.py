"""Lightweight metadata operations on any file system accessible to the Spark session."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for listing, renaming and small text files.

    Table data is always read and written by Spark tasks. An instance only deletes paths that it
    allocated with ``fresh``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``directory`` that match a glob pattern."""
        return sorted(
            _relative_path(match, pattern)
            for match in self._matches(directory, pattern)
        )

    def find_last(self, directory: str, pattern: str) -> str | None:
        """Return the last result of ``find``, if any, without fetching the others from the JVM."""
        matches = self._matches(directory, pattern)
        return _relative_path(matches[-1], pattern) if matches else None

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def set_time(self, path: str, modified_ms: int) -> None:
        """Set the modification time. Raise ``OSError`` if the file system silently ignores the update."""
        hadoop_path = self._path(path)
        self._fs.setTimes(hadoop_path, modified_ms, -1)
        if self._fs.getFileStatus(hadoop_path).getModificationTime() != modified_ms:
            raise OSError(f"could not set the time of {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")
        if source in self._own:
            self._own.remove(source)
            self._own.add(target)

    def fresh(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix`` and mark it as owned by this instance."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a path allocated with ``fresh``."""
        self._fs.delete(self._release(path), True)

    def discard_on_exit(self, path: str) -> None:
        """Like ``discard``, but defer deletion until the Spark application exits."""
        self._fs.deleteOnExit(self._release(path))

    def _release(self, path: str):
        if path not in self._own:
            raise PermissionError(f"{path} was not made by this run")
        self._own.remove(path)
        return self._path(path)

    def _matches(self, directory: str, pattern: str):
        """Return the ``FileStatus`` entries matching a glob pattern. Hadoop sorts them by path."""
        return self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``Files.absolute`` to a PyArrow file system and path, for use in Python workers."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
