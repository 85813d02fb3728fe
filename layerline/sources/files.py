"""Listing and removing folders in any storage that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _storage(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    storage, found = _storage(spark, path)
    return storage.exists(found)


def entries_of(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Name and full path of everything right below ``folder``, sorted.

    Only this one level is listed, so the cost follows the number of entries and
    not the number of files in them.
    """
    storage, path = _storage(spark, folder)
    return sorted((entry.getPath().getName(), entry.getPath().toString()) for entry in storage.listStatus(path))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself."""
    storage, path = _storage(spark, folder)
    storage.delete(path, True)
