"""Telling other systems what changed in silver loans.

A table's versions are never altered, so the changes to report are the difference
between the version that was reported last and the current one. The version is
noted once its messages are out. A merge that fails leaves nothing to report, and
what a run could not send is part of the next run's difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.json_codec import encode_json
from layerline.operators.changes import row_changes
from layerline.plans.merges import LOAN_VERSION_ORDER, load_target
from layerline.plans.merges import LOANS_UPSERT_LATEST_WINS_SQL
from layerline.plans.silver import SILVER_LOANS_SQL, SilverLoader
from layerline.session import source_tag
from layerline.sources.catalog import Lakehouse
from layerline.sources.files import exists
from layerline.sources.landing import read_table
from layerline.sources.messages import Topic
from layerline.streaming.publish import publish


def publish_changes(lakehouse: Lakehouse, database: str, table: str, keys: list[str], topic: Topic, before: str) -> int:
    """Send one JSON message for each row that changed since the last report to ``topic``; return their number.

    ``before`` is the version to compare with if nothing has been reported yet.
    """
    spark, current = lakehouse.spark, lakehouse.location(database, table)
    reports = f"{lakehouse.root}/reported/{database}.{table}/{topic.tag}"
    number = 0
    if exists(spark, reports):
        number, before = spark.read.parquet(reports).agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    changes = row_changes(spark.read.parquet(before), spark.read.parquet(current), keys)
    messages = changes.select(*keys, encode_json(*changes.columns).alias("value"))
    sent = messages.count()
    if sent:
        publish(spark, messages, topic, batch_name=source_tag(f"{before} {current}"), order_by=keys[0])
    spark.createDataFrame([(number + 1, current)], "number long, version string").write.mode("append").parquet(reports)
    return sent


def loan_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the loan updates into silver loans, report each new or changed loan to a topic and return them."""
    loader = SilverLoader(spark)
    load_target(loader, spark, source_dir, "loans")
    lake, database = loader.lakehouse, loader.database
    before = lake.location(database, "loans")
    result = loader.upsert("loan_updates", read_table(spark, source_dir, "loan_updates"),
                           latest_by=[F.col(c) for c in LOAN_VERSION_ORDER])
    if result.status != "loaded":
        raise RuntimeError(f"merge into {result.table} failed: {result.error}")
    topic = Topic.files(f"{lake.root}/topics/{source_tag(source_dir)}/loan_changes", name="loan_changes")
    publish_changes(lake, database, "loans", ["loan_id"], topic, before)
    return row_changes(spark.read.parquet(before), loader.table("loans"), ["loan_id"])


_COLUMNS = ["account_id", "date", "amount", "duration", "payments", "status"]
_DIFFERENT = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COLUMNS)
# DuckDB SQL for the changes that the merge of the latest loan updates makes.
LOAN_CHANGE_FEED_SQL = f"""
SELECT * FROM (
    SELECT a.loan_id, CASE WHEN b.loan_id IS NULL THEN 'insert' ELSE 'update' END AS change,
           CASE WHEN b.loan_id IS NULL THEN [] ELSE list_filter([{_DIFFERENT}], lambda x: x IS NOT NULL) END AS changed,
           {', '.join(f'a.{c}' for c in _COLUMNS)}
    FROM ({LOANS_UPSERT_LATEST_WINS_SQL}) a LEFT JOIN ({SILVER_LOANS_SQL}) b ON a.loan_id = b.loan_id
) WHERE change = 'insert' OR len(changed) > 0
"""
