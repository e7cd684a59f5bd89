"""Directory operations on any storage the session can access, via the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A directory path or URI. Handles file listings and small files only, never table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, resolving a relative path against the working directory."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def matches(self, pattern: str) -> list[list[str]]:
        """List entries under this directory that match a glob, each as its relative path segments."""
        fs, glob = (Folder(self.spark, escape_glob(self.path)) / pattern)._resolve()
        depth = pattern.count("/") + 1
        statuses = fs.globStatus(glob) or []
        return [status.getPath().toString().split("/")[-depth:] for status in statuses]

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        fs, path = (self / name)._resolve()
        fs.create(path, True).close()

    def put(self, name: str, content: bytes) -> str:
        """Write a small file, which must not already exist, and return its path."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).absolute()

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return Folder(self.spark, temp_dir.absolute())

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
