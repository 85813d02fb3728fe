"""Streaming jobs over the transaction topic.

Every job reads the topic as a stream from its earliest messages and drains it
with ``availableNow``; state lives in the query checkpoint, so a restart
resumes and a rerun over the same messages changes nothing.

- ingest / quarantine: append-only Parquet file sinks (exactly-once);
- dedup and silver upsert: keyed merge sinks (earliest / latest message wins),
  exact over the whole topic whatever the arrival order, because the message
  position is stored with each row and compared on every merge;
- hourly volume and latest balance: Spark streaming aggregations in update
  mode, whose new totals replace the stored rows by key. Their state is one row
  per hour or account and is kept for good, so a message counts however far its
  partition lags behind the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.functions.conform import int_from_text
from layerline.functions.json_codec import TRANSACTION_FIELDS, TRANSACTION_SCHEMA, is_json_object, value_text
from layerline.mapping import banking_mapping
from layerline.operators.cleaning import preprocess
from layerline.operators.projection import mapped_projection
from layerline.plans.silver import landing_transactions_dir, transaction_topic
from layerline.session import source_tag
from layerline.sources.catalog import SILVER_ZONE, Lakehouse
from layerline.sources.landing import read_table
from layerline.sources.messages import Topic
from layerline.streaming.bounded_dedup import dedup_within_horizon
from layerline.streaming.ingest import (
    checkpoint_beside,
    drain,
    ingest_transactions,
    parse_transactions,
    read_landed_transactions,
    read_quarantine,
)
from layerline.streaming.merge_sink import KeyedMergeSink, range_bucket
from layerline.streaming.publish import content_tag, encode_transactions, head_rows, publish

STREAM_ZONE = "stream_zone"
POSITION = ["timestamp", "partition", "offset"]
REJECTED = ["sent_date", "sent_account"]
# Transaction ids per partition of the stream-maintained transaction tables.
TRANS_ID_RANGE = 1_000_000
# Hash buckets of the per-account latest-balance table.
ACCOUNT_BUCKETS = 64

HOURLY_VOLUME_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("messages", T.LongType()),
    T.StructField("parsed", T.LongType()),
    T.StructField("amount_sum", T.DoubleType()),
])
LATEST_BALANCE_SCHEMA = T.StructType([
    T.StructField("account_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("trans_id", T.LongType()),
    T.StructField("balance", T.DoubleType()),
])


# Table property with the id of the stream checkpoint a sink table belongs to. It holds no path, because Spark
# masks property values that look like addresses.
CHECKPOINT_PROPERTY = "layerline.checkpoint"


def _feeding_run(spark: SparkSession, database: str, table: str) -> str | None:
    """The id of the checkpoint that ``database.table`` belongs to, if a stream keeps it."""
    if Lakehouse(spark).exists(database, table):
        for row in spark.sql(f"SHOW TBLPROPERTIES {Lakehouse.qualified(database, table)}").collect():
            if row["key"] == CHECKPOINT_PROPERTY:
                return row["value"]
    return None


def checkpoint_of(spark: SparkSession, database: str, table: str, source: str = "") -> str:
    """The checkpoint that feeds ``database.table`` from ``source``, or a fresh one if there is none yet.

    Table and checkpoint go together: a later run resumes where the last one
    stopped, and a table that the catalog has lost, or that something else has
    written since, is built anew from the topic's start.
    """
    run = _feeding_run(spark, database, table)
    if run is None or not run.startswith(source):
        run = source + uuid.uuid4().hex
    return f"{Lakehouse(spark).root}/checkpoints/{run}"


def read_or_empty(spark: SparkSession, database: str, table: str, schema: T.StructType) -> DataFrame:
    """The sink table, or no rows of ``schema`` when no micro-batch ever created it (empty topic)."""
    lake = Lakehouse(spark)
    if lake.exists(database, table):
        return lake.read(database, table).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def drain_foreach(stream: DataFrame, sink: KeyedMergeSink, checkpoint: str, output_mode: str = "append") -> int:
    run = checkpoint.rsplit("/", 1)[1]

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = sink.lakehouse.exists(sink.database, sink.table) and not sink.start_anew
        sink(batch, batch_id)
        if not known and not sink.start_anew and sink.lakehouse.exists(sink.database, sink.table):
            name = Lakehouse.qualified(sink.database, sink.table)
            batch.sparkSession.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{run}')")

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def silver_typed_transactions(parsed: DataFrame) -> DataFrame:
    """Parsed messages typed as silver transactions, followed by the message's position and its rejected values."""
    spec = banking_mapping().tables["transactions"]
    return mapped_projection(preprocess("transactions", parsed), spec, keep=[*POSITION, *REJECTED])


# ---------------------------------------------------------------------------
# Jobs over the topic kept in ``source_dir``
# ---------------------------------------------------------------------------


def stream_ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the topic into the landing folder ``transactions`` and read it back."""
    sink = landing_transactions_dir(spark, source_dir)
    ingest_transactions(spark, transaction_topic(source_dir), sink)
    return read_landed_transactions(spark, sink)


def stream_corrupt_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the topic, setting messages that are not one JSON object aside with their position."""
    sink = landing_transactions_dir(spark, source_dir)
    quarantine = sink.rsplit("/", 1)[0] + "/quarantine_transactions"
    ingest_transactions(spark, transaction_topic(source_dir), sink, quarantine=quarantine)
    return read_quarantine(spark, quarantine)


def dedup_transactions(spark: SparkSession, topic: Topic, database: str, table: str,
                       checkpoint: str) -> DataFrame:
    """Keep one row per transaction id in ``database.table``; the earliest message version wins."""
    sink = KeyedMergeSink(Lakehouse(spark), database, table, ["trans_id"], POSITION, keep="earliest",
                          bucket=range_bucket("trans_id", TRANS_ID_RANGE))
    parsed = parse_transactions(topic.read_stream(spark), keep_position=True)
    drain_foreach(parsed.where(F.col("trans_id").isNotNull()), sink, checkpoint)
    return read_or_empty(spark, database, table, TRANSACTION_SCHEMA)


def latest_transactions(spark: SparkSession, topic: Topic, database: str, table: str,
                        checkpoint: str) -> DataFrame:
    """Keep one silver-typed row per transaction id in ``database.table``; the latest message version wins.

    Returns the rows as the message schema reads them. A table that another
    checkpoint or load has written is replaced by the first rows.
    """
    anew = _feeding_run(spark, database, table) != checkpoint.rsplit("/", 1)[1]
    sink = KeyedMergeSink(Lakehouse(spark), database, table, ["trans_id"], POSITION, keep="latest",
                          bucket=range_bucket("trans_id", TRANS_ID_RANGE), start_anew=anew)
    parsed = parse_transactions(topic.read_stream(spark), keep_position=True, keep_rejected=True)
    typed = silver_typed_transactions(parsed).where(F.col("trans_id").isNotNull())
    drain_foreach(typed, sink, checkpoint)
    schema = banking_mapping().tables["transactions"].schema
    if sink.start_anew:  # nothing has arrived yet
        return spark.createDataFrame([], schema)
    as_read = {c: F.when(F.col(f"sent_{c}").isNull(), F.col(c)).alias(c) for c in ("date", "account")}
    return Lakehouse(spark).read(database, table).select(*[as_read.get(c, F.col(c)) for c in schema.fieldNames()])


def stream_dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction id; of differing messages the earliest (timestamp, partition, offset) wins."""
    table = f"transactions_dedup_{source_tag(source_dir)}"
    return dedup_transactions(spark, transaction_topic(source_dir), STREAM_ZONE, table,
                              checkpoint_of(spark, STREAM_ZONE, table))


def stream_dedup_transactions_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions without re-sends in an append-only sink that remembers the ids of a fixed time only."""
    folder = f"{Lakehouse(spark).root}/landing/{source_tag(source_dir)}/dedup_bounded"
    return dedup_within_horizon(spark, transaction_topic(source_dir), folder)


def stream_upsert_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions kept current by merging each micro-batch on trans_id (latest message wins).

    ``silver_zone.transactions`` itself is merged into, and only in the ranges of
    ids that a micro-batch has. Beside the silver columns it holds what the merge
    compares, and the values that the message schema rejects. The result shows the
    rows as that schema reads them, also after a backfill has restored values in
    the table. Another load may refresh the table; the next run then builds it anew.
    """
    return latest_transactions(spark, transaction_topic(source_dir), SILVER_ZONE, "transactions",
                               checkpoint_of(spark, SILVER_ZONE, "transactions", f"{source_tag(source_dir)}-"))


def hourly_volume(spark: SparkSession, topic: Topic, database: str, table: str, checkpoint: str) -> DataFrame:
    """Messages, parsed messages and amount sum per broker-time UTC hour, kept in ``database.table``."""
    messages = topic.read_stream(spark)
    text = value_text(F.col("value"))
    parsed = messages.select(
        "timestamp",
        is_json_object(text).alias("is_object"),
        F.from_json(text, "amount DOUBLE").getField("amount").alias("amount"),
    )
    hourly = (
        parsed.groupBy(F.window("timestamp", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("is_object")).alias("parsed"),
            F.sum(F.when(F.col("is_object"), F.col("amount"))).alias("amount_sum"),
        )
        .select(F.col("window.start").alias("window_start"), "messages", "parsed", "amount_sum")
    )
    day = F.floor(F.unix_seconds(F.col("window_start")) / F.lit(86400)).cast("long")
    sink = KeyedMergeSink(Lakehouse(spark), database, table, ["window_start"], keep="replace", bucket=day)
    drain_foreach(hourly, sink, checkpoint, output_mode="update")
    return read_or_empty(spark, database, table, HOURLY_VOLUME_SCHEMA)


def account_latest_balance(spark: SparkSession, topic: Topic, database: str, table: str,
                           checkpoint: str) -> DataFrame:
    """Per account: date, trans_id and balance of its newest message, kept in ``database.table``."""
    parsed = parse_transactions(topic.read_stream(spark))
    valid = parsed.select(
        int_from_text(F.col("account_id")).alias("account_id"), "date", "trans_id", "balance"
    ).where(
        F.col("account_id").isNotNull() & F.col("date").isNotNull() & F.col("trans_id").isNotNull()
        & F.col("balance").isNotNull()
    )
    latest = valid.groupBy("account_id").agg(F.max(F.struct("date", "trans_id", "balance")).alias("m")).select(
        "account_id", "m.date", "m.trans_id", "m.balance"
    )
    # Hash buckets of accounts: a micro-batch rewrites only the buckets whose accounts changed.
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_BUCKETS))
    sink = KeyedMergeSink(Lakehouse(spark), database, table, ["account_id"], keep="replace", bucket=bucket)
    drain_foreach(latest, sink, checkpoint, output_mode="update")
    return read_or_empty(spark, database, table, LATEST_BALANCE_SCHEMA)


def stream_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, parsed messages and amount sum per broker-time UTC hour."""
    table = f"hourly_volume_{source_tag(source_dir)}"
    return hourly_volume(spark, transaction_topic(source_dir), STREAM_ZONE, table,
                         checkpoint_of(spark, STREAM_ZONE, table))


def stream_account_latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: date, trans_id and balance of its newest message (greatest date, then trans_id)."""
    table = f"account_latest_balance_{source_tag(source_dir)}"
    return account_latest_balance(spark, transaction_topic(source_dir), STREAM_ZONE, table,
                                  checkpoint_of(spark, STREAM_ZONE, table))


def publish_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction file row as one JSON message; also sent to the file topic."""
    return _publish_file(spark, source_dir)[0]


def head_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 500 transactions by trans_id, missing numbers as NULL, for a trial publish."""
    return head_rows(read_table(spark, source_dir, "trans_records"))


def _publish_file(spark: SparkSession, source_dir: str) -> tuple[DataFrame, Topic, str]:
    """Send the transaction file to a topic of its own, unless just these rows were sent before.

    Returns the messages, the topic and the tag of the file's content. A changed
    file has another tag, and so another topic and landing folder.
    """
    encoded = encode_transactions(read_table(spark, source_dir, "trans_records"))
    content = content_tag(encoded)
    topic = Topic.files(f"{Lakehouse(spark).root}/topics/{source_tag(source_dir)}/{content}/transactions")
    publish(spark, encoded, topic, batch_name="trans_records")
    return encoded, topic, content


def transactions_file_to_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the transaction file to the topic, drain the topic into landing and read it back."""
    _, topic, content = _publish_file(spark, source_dir)
    sink = f"{Lakehouse(spark).root}/landing/{source_tag(source_dir)}/from_file/{content}/transactions"
    ingest_transactions(spark, topic, sink, checkpoint=checkpoint_beside(sink))
    return read_landed_transactions(spark, sink)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each stream job ends with, over a ``trans_messages``
# (or ``trans_records``) view; the tests compare the jobs with them.
# ---------------------------------------------------------------------------


def _stream_sql() -> dict[str, str]:
    from layerline.plans.silver import SILVER_TRANSACTIONS_SQL
    from layerline.streaming.ingest import PARSED_TRANSACTIONS_SQL

    fields = ", ".join(TRANSACTION_FIELDS)
    parsed = f"({PARSED_TRANSACTIONS_SQL})"
    typed_with_position = SILVER_TRANSACTIONS_SQL.replace(
        "k_symbol, bank, TRY_CAST(account AS DECIMAL(10,0)) AS account\n",
        "k_symbol, bank, TRY_CAST(account AS DECIMAL(10,0)) AS account, \"timestamp\", \"partition\", \"offset\"\n",
    )
    is_obj = ("COALESCE(CASE WHEN json_valid(decode(value)) THEN json_type(CASE WHEN json_valid(decode(value)) "
              "THEN decode(value) END) = 'OBJECT' END, FALSE)")
    nan = "lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"
    clean = {c: f"CASE WHEN {nan.format(c=c)} THEN NULL ELSE {c} END" for c in ("amount", "balance", "account")}
    return {
        "ingest": f"SELECT {fields} FROM {parsed}",
        "quarantine": f"SELECT \"partition\", \"offset\", \"timestamp\", decode(value) AS raw FROM trans_messages "
                      f"WHERE value IS NULL OR NOT {is_obj}",
        "dedup": f"SELECT {fields} FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY \"timestamp\", "
                 f"\"partition\", \"offset\") AS rn FROM {parsed} WHERE trans_id IS NOT NULL) WHERE rn = 1",
        "upsert": f"SELECT {fields} FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY "
                  f"\"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) AS rn FROM ({typed_with_position}) "
                  f"WHERE trans_id IS NOT NULL) WHERE rn = 1",
        "hourly": f"SELECT date_trunc('hour', m.\"timestamp\") AS window_start, count(*) AS messages, "
                  f"count(*) FILTER (WHERE {is_obj}) AS parsed, sum(p.amount) AS amount_sum "
                  f"FROM trans_messages m LEFT JOIN {parsed} p USING (\"partition\", \"offset\") GROUP BY 1",
        "latest_balance": "SELECT account_id, date, trans_id, balance FROM (SELECT *, row_number() OVER (PARTITION "
                          "BY account_id ORDER BY date DESC, trans_id DESC, balance DESC) AS rn FROM (SELECT CASE "
                          "WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) "
                          f"AS INTEGER) END AS account_id, date, trans_id, balance FROM {parsed}) WHERE account_id "
                          "IS NOT NULL AND date IS NOT NULL AND trans_id IS NOT NULL AND balance IS NOT NULL) "
                          "WHERE rn = 1",
        "head": f"SELECT trans_id, account_id, date, type, operation, {clean['amount']} AS amount, "
                f"{clean['balance']} AS balance, k_symbol, bank, {clean['account']} AS account "
                "FROM trans_records ORDER BY trans_id LIMIT 500",
        "file_to_landing": "SELECT trans_id, CAST(account_id AS VARCHAR) AS account_id, "
                           "make_date(1900 + date // 10000, (date // 100) % 100, date % 100) AS date, type, operation, "
                           f"{clean['amount']} AS amount, {clean['balance']} AS balance, k_symbol, bank, "
                           f"CAST({clean['account']} AS BIGINT) AS account FROM trans_records",
    }


_SQL = _stream_sql()
STREAM_INGEST_TRANSACTIONS_SQL = _SQL["ingest"]
STREAM_CORRUPT_QUARANTINE_SQL = _SQL["quarantine"]
STREAM_DEDUP_TRANSACTIONS_SQL = _SQL["dedup"]
STREAM_UPSERT_SILVER_TRANSACTIONS_SQL = _SQL["upsert"]
STREAM_HOURLY_VOLUME_SQL = _SQL["hourly"]
STREAM_ACCOUNT_LATEST_BALANCE_SQL = _SQL["latest_balance"]
HEAD_TRANSACTIONS_SQL = _SQL["head"]
TRANSACTIONS_FILE_TO_LANDING_SQL = _SQL["file_to_landing"]
