"""Helpers for small files (settings, SQL statements) on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession


@cache
def _get_path_class(jvm):
    """Return Hadoop's Path class, cached to avoid a failed class lookup per package segment."""
    return jvm.org.apache.hadoop.fs.Path


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find_parquet_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any Parquet file in a directory, or None if there is none."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (status.getPath().getName() for status in statuses)
    return next(
        (f"{directory}/{name}" for name in names if name.endswith(".parquet")), None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file, raising FileNotFoundError if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing without overwriting if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode("utf-8"))
