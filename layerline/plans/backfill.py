"""Restoring values that the transaction schema rejects from an older producer's messages.

The older producer sends dates as ``yymmdd`` numbers and partner accounts as
numbers with a decimal point. The fixed message schema reads both as missing. The
stream that keeps silver transactions current notes them beside each row when it
parses the message, so restoring them reads no message again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.plans.silver import SilverLoader
from layerline.sources.catalog import SILVER_ZONE, Lakehouse, in_partitions
from layerline.streaming.jobs import REJECTED, stream_upsert_silver_transactions
from layerline.streaming.merge_sink import BUCKET


def restore_rejected_values(lakehouse: Lakehouse, database: str, table: str) -> int:
    """Fill missing dates and accounts of a stream-kept table from the values noted beside them.

    Only ranges of ids with something to restore are written again. The table
    stays readable, and as it was if this fails. Returns the number of ranges.
    """
    rows = lakehouse.read(database, table)
    lost = " OR ".join(f"({c.removeprefix('sent_')} IS NULL AND {c} IS NOT NULL)" for c in REJECTED)
    touched = {tuple(r) for r in rows.where(lost).select(BUCKET).distinct().collect()}
    if touched:
        filled = {c.removeprefix("sent_"): F.coalesce(c.removeprefix("sent_"), c) for c in REJECTED}
        lakehouse.publish_partitions(rows.where(in_partitions([BUCKET], touched)).withColumns(filled), database, table, [BUCKET])
    return len(touched)


def legacy_transactions_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions with the dates and partner accounts of the older producer restored."""
    current = stream_upsert_silver_transactions(spark, source_dir)
    if not current.limit(1).count():
        return current
    restore_rejected_values(Lakehouse(spark), SILVER_ZONE, "transactions")
    return SilverLoader(spark).table("transactions")
