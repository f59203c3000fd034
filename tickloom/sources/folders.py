"""Directory utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path as Spark resolves it, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path) and not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


@contextmanager
def temporary(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a uniquely named temporary directory in `parent_dir` and delete it on exit."""
    path = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
    create(spark, path)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or `[]` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def reveal(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, staged)
    _, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(source, target):
        raise OSError(f"cannot rename {staged} to {path}")


class Counters:
    """Named counters that default to 0, encoded in a single file name so updates are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> int:
        return int(dict(parse_qsl(self._file_name())).get(name, 0))

    def __setitem__(self, name: str, value: int) -> None:
        self.update(**{name: value})

    def update(self, **values: int) -> None:
        """Set multiple counters in a single operation."""
        old_name = self._file_name()
        new_name = urlencode(dict(parse_qsl(old_name)) | values)
        if not old_name:
            touch(self._spark, f"{self._folder}/{new_name}")
        elif new_name != old_name:
            reveal(
                self._spark, f"{self._folder}/{old_name}", f"{self._folder}/{new_name}"
            )

    def catch_up(self, name: str, stop: int) -> Iterator[int]:
        """Yield each pending step before `stop`, saving progress after the caller processes it."""
        for step in range(self[name], stop):
            yield step
            self[name] = step + 1

    def _file_name(self) -> str:
        return next(iter(list_children(self._spark, self._folder)), "")
