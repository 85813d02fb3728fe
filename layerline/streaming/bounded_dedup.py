"""Dropping re-sent transactions from an append-only sink, with a memory of fixed length.

A micro-batch appends the transactions whose ids are not remembered. Ids are
remembered by broker time, for twice the re-send horizon and some slack: a
partition may lag one horizon behind, and its re-sends may lie another one back.
Ids lie in a folder for each day of broker time. A micro-batch adds its own and
reads those of remembered days, so both follow the horizon and not the length of
the topic. Messages are never dropped for being late, only for repeating an id.

A micro-batch that is run again after a failure ignores the ids that it noted
itself and writes the same rows, so nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.json_codec import TRANSACTION_FIELDS, TRANSACTION_SCHEMA
from layerline.sources.files import entries_of, exists
from layerline.sources.messages import Topic
from layerline.streaming.ingest import drain, parse_transactions

# For re-sends within 7 days; broker timestamps run up to six hours backwards.
MEMORY_DAYS = 15


def _remembered(spark: SparkSession, ids: str, number: int, days: int) -> DataFrame:
    """Ids that micro-batches before ``number`` noted on the newest day or within ``days`` before it."""
    folders = {name.removeprefix("day="): path for name, path in (entries_of(spark, ids) if exists(spark, ids) else [])
               if name.startswith("day=")}
    schema = "trans_id long, batch long"
    if not folders:
        return spark.createDataFrame([], schema).select("trans_id")
    first = (dt.date.fromisoformat(max(folders)) - dt.timedelta(days=days)).isoformat()
    known = spark.read.schema(schema).parquet(*[path for day, path in folders.items() if day >= first])
    return known.where(F.col("batch") < number).select("trans_id")


def dedup_within_horizon(spark: SparkSession, topic: Topic, folder: str, memory_days: int = MEMORY_DAYS) -> DataFrame:
    """Drain ``topic`` into ``folder`` and return all rows there, one per transaction id within the horizon."""
    rows, ids = f"{folder}/rows", f"{folder}/ids"

    def append(batch: DataFrame, number: int) -> None:
        own = batch.sparkSession
        first = batch.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(
            F.min(F.struct("timestamp", "partition", "offset", *TRANSACTION_FIELDS[1:])).alias("m")).select(
            *[F.col("trans_id") if f == "trans_id" else F.col(f"m.{f}") for f in TRANSACTION_FIELDS], "m.timestamp")
        first = first.join(_remembered(own, ids, number, memory_days), "trans_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{rows}/batch={number}")
        written = own.read.schema(first.schema).parquet(f"{rows}/batch={number}")
        day = F.date_format("timestamp", "yyyy-MM-dd").alias("day")
        written.select("trans_id", F.lit(number).cast("long").alias("batch"), day).write.mode("append").partitionBy(
            "day").parquet(ids)

    messages = parse_transactions(topic.read_stream(spark), keep_position=True)
    drain(messages.writeStream.foreachBatch(append).option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True).start())
    if not exists(spark, rows):
        return spark.createDataFrame([], TRANSACTION_SCHEMA)
    schema = T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(rows).select(*TRANSACTION_FIELDS)
