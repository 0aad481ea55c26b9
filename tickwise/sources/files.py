"""Listing and removing folders on whatever storage the session reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _at(spark, path)
    return files.exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if it is absent."""
    files, at = _at(spark, path)
    return sorted(found.getPath().getName() for found in files.listStatus(at)) if files.exists(at) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Callers pass only folders that they made themselves in the same run."""
    files, at = _at(spark, path)
    files.delete(at, True)
