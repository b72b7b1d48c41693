"""File system helpers that use the Hadoop API to support the same URI schemes and credentials as Spark."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, in the format reported by Spark's file sources."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, in the format expected by Arrow's file systems."""
    filesystem, path = hadoop_path(spark, location)
    return re.sub(
        r"\As3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a location's immediate subfolders, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        return []
    return [
        entry.getPath().getName()
        for entry in filesystem.listStatus(path)
        if entry.isDirectory()
    ]


def _glob_status(
    spark: SparkSession, location: str, pattern: str
) -> Sequence[JavaObject]:
    filesystem, glob = hadoop_path(spark, f"{escape_glob(location)}/{pattern}")
    return filesystem.globStatus(glob) or []


def has_glob_match(spark: SparkSession, location: str, pattern: str) -> bool:
    """Return whether any path under a location matches a glob pattern."""
    return len(_glob_status(spark, location, pattern)) > 0


def list_committed_subfolders(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """Return the relative paths of folders that match ``pattern`` and contain a ``_SUCCESS`` marker."""
    markers = (
        marker.getPath().toString()
        for marker in _glob_status(spark, location, f"{pattern}/_SUCCESS")
    )
    return [
        "/".join(marker.split("/")[-pattern.count("/") - 2 : -1]) for marker in markers
    ]


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())
