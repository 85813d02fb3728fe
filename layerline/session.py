"""Session settings and the shared working folder.

Tables, stream checkpoints and lineage checkpoints all live under one shared
folder. It is taken from the session: ``layerline.warehouse.dir`` when set,
else a ``layerline`` folder inside ``spark.checkpoint.dir``. Only a local-mode
session without either setting gets a private temporary folder; on a cluster
that case is an error, because executors could not see a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "layerline.warehouse.dir"

# Settings a job session should carry: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, time
# functions run in UTC, and streaming state lives in RocksDB (off the JVM heap,
# checkpointed incrementally) so large state does not stress garbage collection.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "layerline", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="layerline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables, landing folders and stream checkpoints."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = f"{checkpoint_dir(spark).rstrip('/')}/layerline"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def source_tag(path: str) -> str:
    """A short stable tag for an input location, used to keep its work folders apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
