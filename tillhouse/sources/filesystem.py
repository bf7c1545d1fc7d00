"""File listing and small-file I/O on any file system Spark supports: local, HDFS or S3."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int


def configure_storage(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply Hadoop file-system settings to a running session."""
    for key, value in settings.items():
        spark._jsc.hadoopConfiguration().set(key, value)


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up a JVM class. Cached because each lookup searches the entire classpath."""
    return getattr(jvm, name)


def _matched_path_suffix(path: str, pattern: str) -> str:
    return "/".join(path.split("/")[-len(pattern.split("/")) :])


class Folder:
    """A directory accessed through the Hadoop FileSystem for its URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._hadoop_path = _java_class(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def uri(self) -> str:
        """Return the fully qualified URI, for clients unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._at("")).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._at(rel_path))

    def files(self, rel_path: str) -> list[FileEntry]:
        """Use Spark to list all data files under `rel_path`, relative to this directory."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        file_rows = (
            reader.load(f"{self.path}/{rel_path}").select("path", "length").collect()
        )
        return sorted(
            FileEntry(rel_path + path.rpartition(rel_path)[2], size)
            for path, size in file_rows
        )

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths matching a Hadoop glob, fetched from the JVM in one batch."""
        statuses = self._fs.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = _java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            _java_class(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            _matched_path_suffix(path, pattern) for path in listing.split("\0")
        )

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        self.create_file(rel_path, text.encode())

    def create_file(self, rel_path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, rel_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory, deleted at the latest when the Spark application exits.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._at(""))
        self._fs.delete(self._at(""), True)
