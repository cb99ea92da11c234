"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, or ``None``. Other matches are not fetched from the JVM."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for scratch folders created by the running job."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)
