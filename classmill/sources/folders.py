"""Directory utilities that use the same Hadoop filesystems and credentials as Spark's readers."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_fs_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    filesystem, path = _get_hadoop_fs_and_path(spark, uri)
    return filesystem.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` points to an existing file rather than a directory."""
    filesystem, path = _get_hadoop_fs_and_path(spark, uri)
    return filesystem.isFile(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _get_hadoop_fs_and_path(spark, uri)
    filesystem.mkdirs(path)


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a glob pattern."""
    filesystem, path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def has_data(spark: SparkSession, uri: str) -> bool:
    """Return whether a directory contains anything other than marker files and uncommitted output."""
    filesystem, path = _get_hadoop_fs_and_path(spark, f"{uri}/[!_.]*")
    return bool(filesystem.globStatus(path))


def size_in_bytes(spark: SparkSession, uri: str) -> int:
    """Return the total size of the files under a directory."""
    filesystem, path = _get_hadoop_fs_and_path(spark, uri)
    return filesystem.getContentSummary(path).getLength()


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return a directory's fully qualified URI, formatted and escaped as Spark's file sources report it."""
    filesystem, path = _get_hadoop_fs_and_path(spark, uri)
    return (
        spark._jvm.org.apache.hadoop.fs.Path(filesystem.makeQualified(path).toString())
        .toUri()
        .toString()
    )
