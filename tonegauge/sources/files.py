"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_entry(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``folder`` is a directory that contains ``name``.

    Files are ruled out first because HDFS rejects lookups under a file path.
    """
    return not is_file(spark, folder) and exists(spark, f"{folder}/{name}")


def list_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or nothing if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or empty."""
    return next(list_entry_names(spark, folder), None) is None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if ``path`` already exists.

    If the file system rejects renames onto an existing path, as HDFS does, only one of several
    concurrent calls succeeds.
    """
    fs, target_path = resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return True
    fs.delete(temp_path, False)
    if not fs.exists(target_path):
        raise OSError(f"{path} cannot be created")
    return False


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    fs, source_path = resolve_path(spark, path)
    target_path = resolve_path(spark, new_path)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} cannot be renamed to {new_path}")


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def data_file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each data file under a path or glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        statuses = fs.listFiles(match.getPath(), True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total bytes under a directory, using a single request."""
    fs, hadoop_path = resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path}/_SUCCESS")
