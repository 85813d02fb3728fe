"""Message topics: a broker topic or a folder of message files with the same record layout.

A record has the broker's layout: ``key, value, topic, partition, offset,
timestamp, timestampType``. With a broker, the topic is read through Spark's
Kafka source (the connector must be on the classpath). Without one, a folder of
Parquet files in the same layout serves as the topic; Spark's file stream source
then tracks which files it has consumed in the query checkpoint, so a restart
resumes where it stopped and a rerun with no new files reads nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.session import source_tag
from layerline.sources.files import exists

GLOB = re.compile(r"[*?\[\]{}]")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass(frozen=True)
class Topic:
    """Where messages come from.

    ``bootstrap_servers`` selects a broker topic named ``name``; otherwise
    ``folder`` holds the message files. A single Parquet file, or a path with a
    glob in it, is read the same way. Files are only ever added to a file topic:
    a stream reads each file once, and ``rewritten_files`` names those that changed
    after it did. ``options`` pass through to the source, e.g.
    ``maxOffsetsPerTrigger``/``minPartitions`` for a broker or
    ``maxFilesPerTrigger`` for files.
    """

    name: str
    folder: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def broker(cls, name: str, bootstrap_servers: str, **options: str) -> Topic:
        return cls(name=name, bootstrap_servers=bootstrap_servers, options=dict(options))

    @classmethod
    def files(cls, folder: str, name: str = "transactions", **options: str) -> Topic:
        return cls(name=name, folder=folder.rstrip("/"), options=dict(options))

    @property
    def is_broker(self) -> bool:
        return self.bootstrap_servers is not None

    @property
    def pattern(self) -> str:
        """The topic's files as a glob. The file stream takes folders and globs but no single file; one for the last letter covers both."""
        return self.folder if GLOB.search(self.folder) else f"{self.folder[:-1]}[{self.folder[-1]}]"

    def _file_reader(self, reader):
        reader = reader.schema(MESSAGE_SCHEMA)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.parquet(self.pattern)

    @property
    def tag(self) -> str:
        """A short stable tag of this topic, used to keep its progress apart from that of others."""
        return source_tag(f"{self.bootstrap_servers}/{self.name}" if self.is_broker else f"{self.folder}/{self.name}")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream, from its earliest messages."""
        if self.is_broker:
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
            )
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load()
        if not self.folder:
            raise ValueError("a topic needs bootstrap servers or a folder")
        self._file_reader(spark.read)  # a stream over a missing path would wait for files; this raises an error
        return self._file_reader(spark.readStream)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """Every message currently in the topic, as a batch DataFrame."""
        if self.is_broker:
            reader = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
            )
            return reader.load()
        if not self.folder:
            raise ValueError("a topic needs bootstrap servers or a folder")
        return self._file_reader(spark.read)


def _plain_path(path: Column) -> Column:
    """A path with a single slash after its scheme; listings and checkpoints differ in that."""
    return F.regexp_replace(path, r"^(\w[\w+.-]*:)/+", "$1/")


def rewritten_files(spark: SparkSession, topic: Topic, checkpoint: str) -> DataFrame:
    """Files that changed after the stream of ``checkpoint`` had read them: ``path``, ``read_as_of``, ``modified``.

    The stream doesn't read them again, so what they gained is missing from its
    sink. Put such messages into a new file. A broker's topic has none.
    """
    consumed = f"{checkpoint.rstrip('/')}/sources/0"
    if topic.is_broker or not exists(spark, consumed):
        return spark.createDataFrame([], "path string, read_as_of timestamp, modified timestamp")
    # One JSON object a line for each file, after a line with the log's version.
    read = spark.read.schema("path string, timestamp long").json(consumed).where("path IS NOT NULL").select(
        _plain_path(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))).alias("file"),
        F.timestamp_millis("timestamp").alias("read_as_of")).groupBy("file").agg(F.max("read_as_of").alias("read_as_of"))
    there = spark.read.format("binaryFile").load(topic.pattern).select("path", F.col("modificationTime").alias("modified"))
    return there.join(read, _plain_path(F.col("path")) == F.col("file")).where("modified > read_as_of").select(
        "path", "read_as_of", "modified")
