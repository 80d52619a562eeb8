"""Directory listings and small text file I/O on any file system configured in Spark."""

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including scheme and host."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        return _visible_names(self._entries(directory))

    def folders_in(self, directory: str) -> list[str]:
        """Like ``names_in``, but return only subdirectories."""
        return _visible_names(
            entry for entry in self._entries(directory) if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, without overwriting an existing one."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run.")

    def _entries(self, directory: str) -> Iterable[Any]:
        return (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )


def _visible_names(entries: Iterable[Any]) -> list[str]:
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))
