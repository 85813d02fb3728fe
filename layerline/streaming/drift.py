"""Watching what producers send: the fields and value types in a topic, and what the fixed schema loses.

One streaming aggregation counts them, with a row of state for each field and type.
A field that starts to be lost, or appears for the first time, tells of a changed
producer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.json_codec import TRANSACTION_FIELDS, decode_json, is_json_object, value_text
from layerline.plans.silver import transaction_topic
from layerline.session import source_tag
from layerline.sources.catalog import Lakehouse
from layerline.sources.messages import Topic
from layerline.streaming.ingest import PARSED_TRANSACTIONS_SQL
from layerline.streaming.jobs import STREAM_ZONE, checkpoint_of, drain_foreach, read_or_empty
from layerline.streaming.merge_sink import KeyedMergeSink

DRIFT = "field string, json_type string, messages long, lost long, first_seen timestamp, last_seen timestamp"


def sent_fields(messages: DataFrame) -> DataFrame:
    """``timestamp``, ``field``, ``json_type`` and ``lost`` for every top-level field of messages that are one JSON object."""
    text = value_text(F.col("value"))
    landed = F.array_compact(F.array(*[F.when(F.col(f"_m.{f}").isNotNull(), F.lit(f)) for f in TRANSACTION_FIELDS]))
    objects = messages.where(is_json_object(text)).select("timestamp", text.alias("text"), decode_json(text).alias("_m")).select(
        "timestamp", landed.alias("landed"), F.try_parse_json("text").alias("sent"))
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("sent").outer()))
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return fields.select("timestamp", F.col("key").alias("field"), json_type.alias("json_type"),
                         ((kind != "VOID") & ~F.array_contains("landed", F.col("key"))).alias("lost"))


def schema_drift(spark: SparkSession, topic: Topic, database: str, table: str, checkpoint: str) -> DataFrame:
    """Messages and lost values per field and type, kept in ``database.table``."""
    counted = sent_fields(topic.read_stream(spark)).groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("lost").alias("lost"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    sink = KeyedMergeSink(Lakehouse(spark), database, table, ["field", "json_type"], keep="replace")
    drain_foreach(counted, sink, checkpoint, output_mode="update")
    return read_or_empty(spark, database, table, spark.createDataFrame([], DRIFT).schema)


def stream_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which fields and value types the topic carries, and how many values the message schema loses."""
    table = f"schema_drift_{source_tag(source_dir)}"
    return schema_drift(spark, transaction_topic(source_dir), STREAM_ZONE, table, checkpoint_of(spark, STREAM_ZONE, table))


_LANDED = " ".join(f"WHEN '{f}' THEN p.{f} IS NOT NULL" for f in TRANSACTION_FIELDS)
# DuckDB SQL for the same report over a ``trans_messages`` view.
STREAM_SCHEMA_DRIFT_SQL = f"""
WITH texts AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS t FROM trans_messages
), fields AS (
    SELECT "partition", "offset", "timestamp", t, unnest(json_keys(t)) AS field FROM texts WHERE json_type(t) = 'OBJECT'
), typed AS (
    SELECT field, s."timestamp", json_type(json_extract(t, '$."' || field || '"')) AS kind,
           CASE field {_LANDED} ELSE FALSE END AS landed
    FROM fields s JOIN ({PARSED_TRANSACTIONS_SQL}) p USING ("partition", "offset")
)
SELECT field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages, count(*) FILTER (WHERE kind != 'NULL' AND NOT landed) AS lost,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM typed GROUP BY ALL
"""
