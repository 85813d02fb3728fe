"""A ``foreachBatch`` sink that keeps a keyed table current from a stream.

Each micro-batch is reduced to one row per key and merged into the table by a
rule that is idempotent: replaying a batch after a failure (Structured
Streaming may re-run the last uncommitted batch) leaves the same table.

- ``latest`` / ``earliest``: keep, per key, the row with the greatest /
  smallest ordering tuple over everything seen so far (the ordering columns
  are stored with the row so later batches can be compared);
- ``replace``: rows of the batch replace stored rows with the same key (for
  update-mode aggregations, whose batches carry the new totals).

Every merge writes new files and then swaps catalog locations, so readers
never see a half-merged table. Without a ``bucket`` the whole table is
rewritten per non-empty micro-batch, which suits small tables. With a
``bucket`` expression of the key, the table is
partitioned by it and a micro-batch rewrites only the buckets its keys fall
in: for keys that grow over time (transaction ids, hours) a range bucket keeps
each micro-batch on the newest few partitions, however large the table becomes,
and hash buckets confine a small micro-batch to the buckets of its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.operators.merge import earliest_per_key, keyed_upsert, latest_per_key
from layerline.sources.catalog import Lakehouse

_REDUCERS = {"latest": latest_per_key, "earliest": earliest_per_key}
BUCKET = "_bucket"


def range_bucket(key: str, width: int) -> Column:
    """Bucket of an integer key by ranges of ``width`` consecutive values."""
    return F.floor(F.col(key) / F.lit(width)).cast("long")


class KeyedMergeSink:
    def __init__(self, lakehouse: Lakehouse, database: str, table: str, keys: Sequence[str],
                 order: Sequence[str] = (), keep: str = "latest", bucket: Column | None = None,
                 start_anew: bool = False):
        """With ``start_anew`` the first rows replace a table that is there already, whoever wrote it."""
        if keep not in ("latest", "earliest", "replace"):
            raise ValueError(f"unknown merge rule {keep!r}")
        if keep != "replace" and not order:
            raise ValueError("latest/earliest merges need ordering columns")
        self.lakehouse = lakehouse
        self.database = database
        self.table = table
        self.keys = list(keys)
        self.order = list(order)
        self.keep = keep
        self.bucket = bucket
        self.start_anew = start_anew

    def reset(self) -> None:
        """Start from an empty table (the next batch creates it)."""
        self.lakehouse.drop(self.database, self.table)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return _REDUCERS[self.keep](df, self.keys, self.order)

    def _merge(self, current: DataFrame, incoming: DataFrame) -> DataFrame:
        if self.keep == "replace":
            return keyed_upsert(current, incoming, self.keys)
        return self._reduce(current.unionByName(incoming.select(*current.columns)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        incoming = batch if self.keep == "replace" else self._reduce(batch)
        lake = self.lakehouse
        lake.ensure_database(self.database)
        exists = lake.exists(self.database, self.table) and not self.start_anew
        if self.bucket is None:
            merged = self._merge(lake.read(self.database, self.table), incoming) if exists else incoming
            lake.publish(merged, self.database, self.table)
            self.start_anew = False
            return
        incoming = incoming.withColumn(BUCKET, self.bucket).persist()
        try:
            merged = incoming
            if exists:
                touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
                current = lake.read(self.database, self.table)
                if BUCKET not in current.columns:
                    raise ValueError(
                        f"{self.database}.{self.table} exists but was not written by a bucketed merge; "
                        "drop it or merge into another table"
                    )
                current = current.where(F.col(BUCKET).isin(touched))
                merged = self._merge(current, incoming)
            lake.publish_partitions(merged, self.database, self.table, [BUCKET], replace=self.start_anew)
            self.start_anew = False
        finally:
            incoming.unpersist()
