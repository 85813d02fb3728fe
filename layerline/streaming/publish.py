"""Publishing table rows as transaction messages.

Each row becomes one UTF-8 JSON object with every field present (NULL and NaN
written as ``null``), the ``yymmdd`` date written as ``yyyy-mm-dd`` with an
explicit century, and the partner account as an integer. Messages carry no key.
Encoding is a built-in ``to_json`` expression, so publishing is a plain Spark
job over the whole table, with no row cap and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.conform import nan_to_null
from layerline.functions.dates import date_to_iso, yymmdd_to_date
from layerline.functions.json_codec import encode_json
from layerline.session import warehouse_dir
from layerline.sources.files import exists
from layerline.sources.messages import MESSAGE_SCHEMA, Topic

# First rows taken for a trial publish.
TRIAL_ROWS = 500
FLOAT_FIELDS = ("amount", "balance", "account")


def head_rows(records: DataFrame, n: int = TRIAL_ROWS, order_by: str = "trans_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``, NaN numbers as NULL.

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its own
    ``n`` best rows and only those are merged.
    """
    cleaned = records.withColumns({c: nan_to_null(F.col(c)) for c in FLOAT_FIELDS if c in records.columns})
    return cleaned.orderBy(order_by).limit(n)


def encode_transactions(records: DataFrame, century: int = 1900) -> DataFrame:
    """``trans_id`` and the JSON message ``value`` of every transaction row."""
    value = encode_json(
        F.col("trans_id").cast("bigint").alias("trans_id"),
        F.col("account_id").cast("bigint").alias("account_id"),
        date_to_iso(yymmdd_to_date(F.col("date"), century)).alias("date"),
        F.col("type"),
        F.col("operation"),
        nan_to_null(F.col("amount")).alias("amount"),
        nan_to_null(F.col("balance")).alias("balance"),
        F.col("k_symbol"),
        F.col("bank"),
        nan_to_null(F.col("account")).cast("bigint").alias("account"),
    )
    return records.select(F.col("trans_id").cast("bigint").alias("trans_id"), value.alias("value"))


def as_messages(encoded: DataFrame, topic: str, partitions: int, order_by: str = "trans_id") -> DataFrame:
    """Broker-layout records: range-partitioned on ``order_by`` so offsets follow it."""
    ranged = encoded.repartitionByRange(partitions, order_by).sortWithinPartitions(order_by)
    return ranged.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def content_tag(encoded: DataFrame) -> str:
    """A short tag of all messages in ``encoded``; row order doesn't matter, repeats do."""
    both = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("value").cast("decimal(38,0)")), F.lit(0))).first()
    return f"{both[0]}-{int(both[1]) % (1 << 64):016x}"


def publish(spark: SparkSession, encoded: DataFrame, topic: Topic, batch_name: str,
            partitions: int | None = None, order_by: str = "trans_id") -> bool:
    """Send ``encoded`` (``value`` column) to ``topic`` once per ``batch_name``.

    Returns False when that batch was already published, so a rerun over the
    same input sends nothing new. A broker topic receives unkeyed messages
    through Spark's Kafka sink; a file topic receives Parquet files in the
    broker's record layout. What was published is noted once it is sent, beside a
    file topic or, for a broker, in the warehouse. A run that fails half-way notes
    nothing: its messages are sent again, as Spark's sink for brokers does too.
    """
    noted = f"{warehouse_dir(spark)}/published/{topic.tag}" if topic.is_broker else f"{topic.folder}_published"
    marker = f"{noted}/{batch_name}"
    if exists(spark, f"{marker}/_SUCCESS"):
        return False
    if topic.is_broker:
        (encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name).save())
    else:
        partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        messages = as_messages(encoded, topic.name, partitions, order_by)
        if exists(spark, topic.folder):  # offsets go on after those of earlier batches
            last = topic.read_batch(spark).agg(F.max("offset")).first()[0]
            messages = messages.withColumn("offset", F.col("offset") + F.lit(0 if last is None else last + 1))
        messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(
            topic.folder)
    spark.range(1).withColumn("published_at", F.current_timestamp()).write.mode("overwrite").parquet(marker)
    return True
