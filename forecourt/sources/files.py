"""Hadoop FileSystem helpers for listing paths and handling small marker files."""

from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

_OWNER_MARK = "_forecourt"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_location(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths resolve to the same fully qualified path."""
    resolved = [_resolve_hadoop_path(spark, path) for path in paths]
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def get_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getLen() for status in fs.globStatus(hadoop_path) or ()]


def glob(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the paths matching a glob pattern, without their scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [PurePosixPath(status.getPath().toUri().getPath()) for status in statuses]


def create(
    spark: SparkSession, path: str, content: str | bytes = "", overwrite: bool = False
) -> None:
    """Create a small file. Fails if it already exists, unless `overwrite` is set."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def read(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def is_managed_dir(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains this library's ownership marker."""
    return exists(spark, f"{folder}/{_OWNER_MARK}")


def mark_managed_dir(spark: SparkSession, folder: str) -> None:
    """Mark a directory as managed by this library; raise if it is unmanaged and not empty.

    Jobs overwrite their previous output, so they must never target a directory of unrelated files.
    """
    if not is_managed_dir(spark, folder):
        if glob(spark, f"{folder}/*"):
            raise FileExistsError(
                f"{folder} is not empty, and was not written by this library"
            )
        create(spark, f"{folder}/{_OWNER_MARK}")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch path created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
