"""The daily job: drain the transaction stream, load silver, rebuild gold.

Steps run in one session, in order, each a Spark job of its own:

1. the transaction topic is drained into the landing folder and the stream stops;
2. every landing dataset is refreshed into its silver table, with a report;
3. if any silver table failed, the job stops before gold and names the tables;
4. otherwise the client dimension is rebuilt from the silver tables and
   replaces ``gold_zone.dim_clients``.

A rerun on unchanged inputs adds nothing to the stream sink (its checkpoint has
consumed every message) and rewrites silver and gold with the same rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layerline.plans.gold import dim_clients, materialize
from layerline.plans.silver import (
    BANKING_LANDING,
    LoadResult,
    SilverLoader,
    landing_transactions_dir,
    transaction_topic,
)
from layerline.sources.landing import read_table
from layerline.sources.messages import Topic
from layerline.streaming.ingest import ingest_transactions, read_landed_transactions


log = logging.getLogger(__name__)


class SilverLoadFailed(RuntimeError):
    def __init__(self, failed: list[LoadResult]):
        self.failed = failed
        names = ", ".join(f"{r.table} ({r.error})" for r in failed)
        super().__init__(f"silver load failed for: {names}; gold was not rebuilt")


@dataclass(frozen=True)
class DailyRun:
    report: DataFrame
    gold: DataFrame


def run_daily(spark: SparkSession, source_dir: str, topic: Topic | None = None) -> DailyRun:
    """One day's run over the landing folder ``source_dir``.

    With a ``topic``, a broker's or one kept in files, the folder is scanned and
    every dataset in it is loaded with the reader its name asks for, CSV and
    Parquet mixed. Without one, the folder holds the topic and the banking
    datasets as ``<name>.parquet``, and perhaps other tables, which stay unread.
    Each topic has a landing folder and a checkpoint of its own, so another topic
    over the same folder starts from its own beginning.
    """
    sink = landing_transactions_dir(spark, source_dir, topic)
    ingest_transactions(spark, topic or transaction_topic(source_dir), sink)

    loader = SilverLoader(spark)
    transactions = {"transactions": lambda: read_landed_transactions(spark, sink)}
    if topic:
        results = loader.load_folder(source_dir, more=transactions)
    else:
        readers = {name: (lambda n=name: read_table(spark, source_dir, n)) for name in BANKING_LANDING}
        results = loader.load_all(readers | transactions)
    for r in results:
        log.info("silver %s: %s rows=%s error=%s", r.table, r.status, r.rows, r.error)
    failed = [r for r in results if r.status != "loaded"]
    if failed:
        raise SilverLoadFailed(failed)

    model = dim_clients(loader.table("clients"), loader.table("disps"), loader.table("accounts"),
                        loader.table("districts"))
    gold = materialize(model, loader.lakehouse, "dim_clients", mode="table")
    return DailyRun(loader.report(results), gold)


def daily_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily job over ``source_dir`` and return the rebuilt gold client dimension."""
    return run_daily(spark, source_dir).gold
