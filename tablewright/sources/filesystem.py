"""Path operations that work on any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically in every process."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all ``paths`` exist, raising a single ``FileNotFoundError`` that lists any missing ones."""
    missing_paths = [path for path in paths if not glob_paths(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Input not found: {', '.join(missing_paths)}")


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, overwriting ``target``."""
    source_fs, source_path = _resolve(spark, source)
    target_fs, target_path = _resolve(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path),
        spark._jsc.hadoopConfiguration(),
    )


def _make_new_folder(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Create a folder, failing if the path exists so that cleanup never deletes pre-existing data."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def make_application_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _make_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new folder that is deleted when the context exits."""
    fs, hadoop_path = _make_new_folder(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class ManagedFolders:
    """Tracks the folders a writer created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, {}

    def make(self, path: str) -> None:
        """Create ``path`` unless it exists."""
        with suppress(FileExistsError):
            self._made[path] = _make_new_folder(self._spark, path)

    def remove(self, path: str) -> None:
        """Delete ``path`` if this instance created it."""
        if path in self._made:
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)
