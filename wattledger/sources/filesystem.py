"""File utilities for any file system that Spark supports. None of these operations delete data."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Arrow paths omit the host for these schemes. Object store paths start with the bucket name.
_SCHEMES_WITHOUT_BUCKET = ("file", "hdfs", "viewfs")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str, glob: str = "*") -> list[str]:
    """Return the sorted names of direct children matching ``glob``, or an empty list if the directory is missing."""
    return [
        status.getPath().getName() for status in _glob_children(spark, directory, glob)
    ]


def get_last_child_name(spark: SparkSession, directory: str, glob: str) -> str | None:
    """Return the last name in ``list_child_names`` order, without fetching the others from the JVM."""
    children = _glob_children(spark, directory, glob)
    return children[-1].getPath().getName() if children else None


def make_dirs(spark: SparkSession, directory: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def normalize_path(spark: SparkSession, path: str) -> str:
    """Resolve ``..`` segments and collapse repeated slashes."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path).toString()


def resolve_arrow_path(spark: SparkSession, directory: str) -> tuple[str, str]:
    """Return the fully qualified URI and the Arrow file system path of an existing directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {directory}")
    uri = filesystem.makeQualified(hadoop_path).toUri()
    bucket = (
        ""
        if uri.getScheme() in _SCHEMES_WITHOUT_BUCKET
        else uri.getAuthority().partition("@")[0]
    )
    return uri.toASCIIString(), bucket + uri.getPath().rstrip("/")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_children(spark: SparkSession, directory: str, glob: str):
    filesystem, pattern = resolve_hadoop_path(
        spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", directory) + f"/{glob}"
    )
    return filesystem.globStatus(pattern) or []
