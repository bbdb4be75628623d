"""Directory listing and small text file I/O for any file system that Spark supports."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_replace,
    sha2,
    substring,
    when,
)

_UNSAFE = "[^A-Za-z0-9]+"
_NAME_CHARACTERS = 64
_HASH_DIGITS = 12


def safe_folder_name(name: str) -> str:
    """Sanitize a string into a readable directory name that stays unique on case-insensitive file systems."""
    sanitized = re.sub(_UNSAFE, "_", name).lower()[:_NAME_CHARACTERS]
    return (
        name
        if sanitized == name
        else f"{sanitized}-{hashlib.sha256(name.encode()).hexdigest()[:_HASH_DIGITS]}"
    )


def safe_folder_name_column(name: Column) -> Column:
    """Return the column expression equivalent of ``safe_folder_name``."""
    sanitized = substring(
        lower(regexp_replace(name, _UNSAFE, "_")), 1, _NAME_CHARACTERS
    )
    return when(sanitized == name, name).otherwise(
        concat_ws("-", sanitized, substring(sha2(name, 256), 1, _HASH_DIGITS))
    )


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._path_class(str(path))
        self.filesystem = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.filesystem.makeQualified(raw_path)
        self.path: str = self.hadoop_path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, with the scheme that ``pyarrow.fs`` expects."""
        return re.sub(r"^s3[an]:", "s3:", self.hadoop_path.toUri().toASCIIString())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        if not (matches := self.filesystem.globStatus(self._child(pattern))):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.removeprefix(self.path).lstrip("/")
            for path in joined_paths.split("\0")
        )

    def files(self, skip: Callable[[str], object]) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's path and size, excluding files and directories where ``skip(name)`` is truthy."""
        stack = list(self.filesystem.globStatus(self.hadoop_path) or [])
        while stack:
            status = stack.pop()
            path = status.getPath().toString()
            if path != self.path and skip(path.rpartition("/")[2]):
                continue
            if status.isDirectory():
                stack += self.filesystem.listStatus(status.getPath())
            else:
                yield path, status.getLen()

    def require_empty(self) -> str:
        """Return the path, raising if the directory is not empty to avoid mixing output from different runs."""
        if (
            self.filesystem.exists(self.hadoop_path)
            and self.filesystem.listStatusIterator(self.hadoop_path).hasNext()
        ):
            raise FileExistsError(f"{self.path} is not empty")
        return self.path

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.filesystem.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {name} in {self.path}")

    def _child(self, name: str):
        return self._path_class(self.hadoop_path, name)
