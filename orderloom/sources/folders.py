"""Small-file I/O and directory listing on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path, for readers that would expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@lru_cache(maxsize=1)
def _path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = _path_class(spark._jvm)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.has("")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._child(""))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._child(name))

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._child("")).toString()

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )

    def names(self, pattern: str = "*") -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
