"""Utilities for small files and directory listings on any file system Spark is configured to use."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array from the JVM in bulk, avoiding three Py4J calls per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class CommitLog:
    """A directory of immutable, atomically written JSON entries, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses exponential search to avoid a full listing."""
        step = 1
        while step:
            if exists(self._spark, self._path(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, version: int) -> dict[str, Any]:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._path(version))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, version: int, entry: dict[str, Any]) -> None:
        """Write an entry, failing if another writer has already committed this version."""
        fs, final_path = resolve_hadoop_path(self._spark, self._path(version))
        temp_path = final_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(f"another writer has added {self._path(version)}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
