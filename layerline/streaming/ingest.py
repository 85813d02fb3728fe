"""Transaction stream ingestion: parse messages and land them as Parquet.

The ingest reads the topic from its earliest messages, parses each value with
the fixed transaction schema and appends the flat rows to a Parquet folder. The
file sink and its checkpoint give exactly-once output: a restart resumes from
the checkpoint, a rerun with no new messages writes nothing, and readers of the
sink folder root only see files of committed batches (``_spark_metadata``).

Draining uses ``trigger(availableNow=True)``: the query processes everything
available when it starts, in as many micro-batches as the source limits allow,
and then stops by itself, so batch steps can follow it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layerline.functions.dates import yymmdd_to_date
from layerline.functions.json_codec import (
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
    decode_json,
    is_json_object,
    sent_numbers,
    value_text,
)
from layerline.sources.messages import Topic, rewritten_files

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

POSITION_COLUMNS = ["partition", "offset", "timestamp"]


def rejected_values(text: Column) -> list[Column]:
    """``sent_date`` and ``sent_account``: what an older producer sends as numbers that the schema rejects.

    It writes dates as ``yymmdd`` and partner accounts with a decimal point. A
    number that is no calendar date, or no whole account number that fits, gives
    NULL.
    """
    sent = sent_numbers(text, "date", "account")
    date, account = sent["date"], sent["account"]
    return [
        yymmdd_to_date(F.when((date % 1 == 0) & date.between(0, 999_999), date.cast("int"))).alias("sent_date"),
        F.when(account % 1 == 0, account.try_cast("decimal(10,0)")).alias("sent_account"),
    ]


def parse_transactions(messages: DataFrame, keep_position: bool = False,
                       corrupt_column: str | None = None, keep_rejected: bool = False) -> DataFrame:
    """The ten transaction fields of each message; bad messages give a row of NULLs.

    With ``keep_position`` the message's ``partition``, ``offset`` and broker
    ``timestamp`` are kept after the fields. With ``corrupt_column`` a column of
    that name holds the message text when it is not one JSON object (NULL
    otherwise), so bad input stays visible next to its empty row. With
    ``keep_rejected`` the columns of ``rejected_values`` follow, where the field
    itself is missing.
    """
    text = value_text(F.col("value"))
    extra = [F.col(c) for c in POSITION_COLUMNS] if keep_position else []
    if corrupt_column:
        extra.append(F.when(~is_json_object(text), text).alias(corrupt_column))
    parsed = decode_json(text).alias("_m")
    kept = [F.col(c) for c in POSITION_COLUMNS if keep_position] + ([F.col(corrupt_column)] if corrupt_column else [])
    if keep_rejected:
        extra += rejected_values(text)
        kept += [F.when(F.col(f"_m.{f}").isNull(), F.col(f"sent_{f}")).alias(f"sent_{f}") for f in ("date", "account")]
    return messages.select(parsed, *extra).select(*[F.col(f"_m.{f}").alias(f) for f in TRANSACTION_FIELDS], *kept)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose value is NULL or not one JSON object, with their topic position."""
    text = value_text(F.col("value"))
    return messages.where(~is_json_object(text)).select(
        F.col("partition"), F.col("offset"), F.col("timestamp"), text.alias("raw")
    )


@dataclass(frozen=True)
class StreamRun:
    sink: str
    checkpoint: str
    batches: int
    rewritten: list[str]  # files that changed after they had been read, and so miss in the sink


def drain(query: StreamingQuery) -> int:
    """Wait for an ``availableNow`` query to finish, however long; return its number of micro-batches."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    progress = query.recentProgress
    return sum(1 for p in progress if p.get("numInputRows", 0) > 0)


def _start_file_sink(df: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def checkpoint_beside(sink: str) -> str:
    """Checkpoint folder next to a sink folder (hidden from landing scans by its underscore)."""
    parent, _, leaf = sink.rstrip("/").rpartition("/")
    return f"{parent}/_checkpoints/{leaf}"


def ingest_transactions(spark: SparkSession, topic: Topic, sink: str, checkpoint: str | None = None,
                        quarantine: str | None = None) -> StreamRun:
    """Drain ``topic`` into the Parquet folder ``sink``; optionally set bad messages aside.

    The quarantine runs as its own query with its own checkpoint, so each sink is
    exactly-once on its own. Files of the topic that changed after an earlier run
    had read them are named in the result and in a warning.
    """
    checkpoint = checkpoint or checkpoint_beside(sink)
    messages = topic.read_stream(spark)
    rewritten = [r["path"] for r in rewritten_files(spark, topic, checkpoint).select("path").collect()]
    if rewritten:
        log.warning("changed after they had been read, and not read again: %s", ", ".join(rewritten))
    batches = drain(_start_file_sink(parse_transactions(messages), sink, checkpoint))
    if quarantine:
        q_ck = checkpoint_beside(quarantine)
        drain(_start_file_sink(quarantined(topic.read_stream(spark)), quarantine, q_ck))
    return StreamRun(sink=sink, checkpoint=checkpoint, batches=batches, rewritten=rewritten)


def read_landed_transactions(spark: SparkSession, sink: str) -> DataFrame:
    """The sink folder read through its commit log: only committed batches."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(sink)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folder)


# DuckDB SQL over a ``trans_messages`` view that parses messages the way the
# ingest does; tests compare the landed rows with it.
_STR = "CASE json_type(t, '$.{f}') WHEN 'VARCHAR' THEN t->>'$.{f}' WHEN 'NULL' THEN NULL ELSE json_extract(t, '$.{f}')::VARCHAR END"
_INT = "CASE WHEN json_type(t, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t->>'$.{f}' AS BIGINT) END"
_DBL = "CASE WHEN json_type(t, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(t->>'$.{f}' AS DOUBLE) END"
_DATE = "CASE WHEN json_type(t, '$.{f}') = 'VARCHAR' THEN TRY_CAST(t->>'$.{f}' AS DATE) END"
_FIELD_SQL = {
    "trans_id": _INT, "account_id": _STR, "date": _DATE, "type": _STR, "operation": _STR,
    "amount": _DBL, "balance": _DBL, "k_symbol": _STR, "bank": _STR, "account": _INT,
}
PARSED_TRANSACTIONS_SQL = (
    "SELECT "
    + ", ".join(f"{_FIELD_SQL[f].format(f=f)} AS {f}" for f in TRANSACTION_FIELDS)
    + ", \"partition\", \"offset\", \"timestamp\""
    + " FROM (SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'OBJECT' THEN j END AS t"
    + " FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM trans_messages))"
)
