"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from layerline.session import checkpoint_dir
from layerline.sources.files import remove_folder


def shared_path(spark: SparkSession, name: str) -> str:
    """A path for one run's files below the session's checkpoint folder, which all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files instead of computing ``df`` again, also when an
    executor is lost. The files stay in the checkpoint folder, like Spark's own
    checkpoints.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Spark then deletes a query's shuffle files when the query ends, not when the driver happens to collect garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Staged tables of one computation that can be dropped before it ends, to keep its disk use low."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``staged``, but the table can be dropped again, and the shuffle files behind it go at once."""
        path = shared_path(self.spark, name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        rows = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(rows)] = rows, path
        return rows

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object staged and nothing reads any more."""
        for table in tables:
            remove_folder(self.spark, self._paths.pop(id(table))[1])
