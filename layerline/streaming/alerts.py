"""Alerts to account owners, from the stream.

An alert is written once and never changed. Each micro-batch writes its alerts into
a folder of its own, after leaving out the transactions that earlier ones alerted.
Alerts are few beside the topic, so their ids are read back rather than kept as state,
and a transaction that is sent again after years still alerts only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.conform import int_from_text
from layerline.plans.silver import SILVER_DISPS_SQL, SilverFrames, transaction_topic
from layerline.session import source_tag
from layerline.sources.catalog import Lakehouse
from layerline.sources.files import exists
from layerline.sources.messages import Topic
from layerline.streaming.ingest import PARSED_TRANSACTIONS_SQL, drain, parse_transactions

ALERTS = "trans_id long, account_id int, client_id int, amount double, balance_before double, balance double"


def overdrafts(parsed: DataFrame) -> DataFrame:
    """Debits that take an account from zero or more to below zero."""
    before = F.round(F.col("balance") + F.col("amount"), 2)
    return parsed.where(F.lower(F.trim("type")).isin("debit", "cash_debit") & F.col("trans_id").isNotNull()).select(
        "trans_id", int_from_text(F.col("account_id")).alias("account_id"), "amount", before.alias("balance_before"), "balance"
    ).where("balance < 0 AND balance_before >= 0 AND NOT isnan(balance_before)")


def alert_overdrafts(spark: SparkSession, topic: Topic, disps: DataFrame, folder: str) -> DataFrame:
    """Drain ``topic`` into alerts below ``folder`` and return all of them, one for each transaction.

    ``client_id`` is the account's owner, of several the one with the smallest id;
    null where there is none.
    """
    alerts = f"{folder}/alerts"
    owners = disps.where("type = 'owner' AND account_id IS NOT NULL").groupBy("account_id").agg(F.min("client_id").alias("client_id"))

    def alert(batch: DataFrame, number: int) -> None:
        own = batch.sparkSession
        found = batch.groupBy("trans_id").agg(F.min(F.struct("account_id", "amount", "balance_before", "balance")).alias("m"))
        if exists(own, alerts):
            known = own.read.schema("trans_id long, batch long").parquet(alerts).where(F.col("batch") < number)
            found = found.join(known, "trans_id", "left_anti")
        found.select("trans_id", "m.*").join(owners, "account_id", "left").select(*[c.split()[0] for c in ALERTS.split(", ")]).write.mode(
            "overwrite").parquet(f"{alerts}/batch={number}")

    drain(overdrafts(parse_transactions(topic.read_stream(spark))).writeStream.foreachBatch(alert).option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    if not exists(spark, alerts):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(f"{ALERTS}, batch long").parquet(alerts).drop("batch")


def stream_overdraft_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for each transaction that took an account below zero, and whom to tell."""
    folder = f"{Lakehouse(spark).root}/alerts/{source_tag(source_dir)}/overdrafts"
    return alert_overdrafts(spark, transaction_topic(source_dir), SilverFrames(spark, source_dir).table("disps"), folder)


# DuckDB SQL for the alerts over a ``trans_messages`` view.
STREAM_OVERDRAFT_ALERTS_SQL = f"""
WITH owners AS (SELECT account_id, min(client_id) AS client_id FROM ({SILVER_DISPS_SQL}) WHERE type = 'owner' GROUP BY account_id),
found AS (
    SELECT trans_id, CASE WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) AS INTEGER) END
           AS account_id, amount, round(balance + amount, 2) AS balance_before, balance
    FROM ({PARSED_TRANSACTIONS_SQL}) WHERE trans_id IS NOT NULL AND lower(trim(type)) IN ('debit', 'cash_debit')
)
SELECT DISTINCT ON (trans_id) trans_id, account_id, client_id, amount, balance_before, balance
FROM found LEFT JOIN owners USING (account_id) WHERE balance < 0 AND balance_before >= 0
ORDER BY trans_id, account_id NULLS FIRST, amount, balance_before, balance
"""
