"""Tables that are replaced whole by one atomic step.

Each version lies in a folder of its own and counts once its marker file exists. Files are
created atomically on shared file systems, so readers never see half a version; the folder of a version that
was never marked is written over by the next try.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def version_folder(root: str, number: int) -> str:
    return f"{root}/versions/{number:06d}"


def _path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest published version, or None before the first."""
    fs, folder = _path(spark, f"{root}/published")
    if not fs.exists(folder):
        return None
    return max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=None)


def publish(spark: SparkSession, root: str, number: int) -> None:
    """Make a version the current one; fails if it was published before."""
    fs, marker = _path(spark, f"{root}/published/{number:06d}")
    fs.create(marker, False).close()
