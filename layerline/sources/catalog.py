"""Catalog tables with staged publishing.

Every table is an external Parquet table whose files lie in version folders. A
refresh, merge or append writes a folder of its own first and only then lets the
catalog point at it, so:

- readers always see a complete version, never a half-written one;
- a write that fails (bad value, lost job) leaves the previous version in place;
- a merge can read the current version while writing the next one.

A merge into a partitioned table replaces the partitions it touches, and an append
adds a partition of its own, so both cost what they change and not what the table
holds.

This is a single-writer scheme: two concurrent publishers of one table race on the
final swap. Old version folders are kept unless ``keep_versions`` says otherwise.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.session import warehouse_dir
from layerline.sources.files import entries_of, remove_folder

SILVER_ZONE = "silver_zone"
GOLD_ZONE = "gold_zone"

# Partition column that numbers the appends to a table; readers of the table don't see it.
LOAD = "_load"
# How a partition folder names a missing value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

PartitionValues = tuple[str | None, ...]


@dataclass(frozen=True)
class PublishResult:
    table: str
    location: str
    rows: int | None


def _partition(columns: list[str], values: PartitionValues) -> str:
    """A partition in SQL."""
    def literal(value: str | None) -> str:
        return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return "PARTITION (" + ", ".join(f"`{c}` = {literal(v)}" for c, v in zip(columns, values)) + ")"


def _values(folder: str) -> PartitionValues:
    """The values in a partition's folder name, such as ``region=north/year=1998``."""
    found = (unquote(part.split("=", 1)[1]) for part in folder.split("/"))
    return tuple(None if value == NO_VALUE else value for value in found)


def in_partitions(partition_by: list[str], wanted: Iterable[tuple]) -> Column:
    """A filter for rows in the partitions ``wanted``, which Spark uses to skip the others."""
    def one_of(column: str, values: set) -> Column:
        found = F.col(column).isin(*[v for v in values if v is not None]) if values - {None} else F.lit(False)
        return found | F.col(column).isNull() if None in values else found

    wanted = set(wanted)
    if len(partition_by) == 1:
        return one_of(partition_by[0], {value for value, in wanted})
    # Rows that share all values but the last one are found together.
    groups: dict[tuple, set] = {}
    for values in wanted:
        groups.setdefault(values[:-1], set()).add(values[-1])
    found = F.lit(False)
    for outer, last in groups.items():
        inside = one_of(partition_by[-1], last)
        for column, value in zip(partition_by, outer):
            inside = one_of(column, {value}) & inside
        found = found | inside
    return found


class Lakehouse:
    """Databases and versioned tables under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None, keep_versions: int | None = None):
        """With ``keep_versions``, a table that is replaced keeps that many of the versions written through this object.

        Older ones are removed, so results that still read them fail. Versions
        that other runs wrote always stay.
        """
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("a table keeps at least its current version")
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")
        self.keep_versions = keep_versions
        self._written: dict[tuple[str, str], list[str]] = {}

    # -- databases --------------------------------------------------------
    def ensure_database(self, database: str) -> str:
        """Create the database if absent (idempotent) and return its name."""
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}.db'"
            )
        return database

    # -- tables -------------------------------------------------------------
    @staticmethod
    def qualified(database: str, table: str) -> str:
        return f"`{database}`.`{table}`"

    def exists(self, database: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{database}.{table}")

    def read(self, database: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(database, table)).drop(LOAD)

    def location(self, database: str, table: str) -> str | None:
        if not self.exists(database, table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(database, table)}")
        for r in rows.filter("col_name = 'Location'").collect():
            return r["data_type"]
        return None

    def _new_version(self, database: str, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{self.root}/{database}.db/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault((database, table), []).append(path)
        return path

    def stage(self, df: DataFrame, database: str, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh version folder and return its path; the table is not touched."""
        self.ensure_database(database)
        path = self._new_version(database, table)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def point_to(self, database: str, table: str, path: str, schema_df: DataFrame,
                 partitioned: bool = False) -> None:
        """Make the table read ``path``; recreate it only when the schema changed.

        An unpartitioned table swaps its location in one statement. A
        partitioned one is recreated at ``path`` and its partitions are
        recovered from the folder layout, so it is briefly absent between the
        two statements.
        """
        name = self.qualified(database, table)
        if self.exists(database, table):
            current = self.read(database, table).schema
            if not partitioned and current == schema_df.schema and not self.partition_columns(database, table):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(name)

    def partition_columns(self, database: str, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]

    def publish(self, df: DataFrame, database: str, table: str, partition_by: list[str] | None = None,
                count_rows: bool = False) -> PublishResult:
        """Replace the table's rows and schema with ``df``, staged first (full refresh).

        With ``count_rows`` the written version is counted (from Parquet footers).
        """
        path = self.stage(df, database, table, partition_by)
        written = self.spark.read.parquet(path)
        self.point_to(database, table, path, written, partitioned=bool(partition_by))
        self._forget_versions(database, table)
        return PublishResult(f"{database}.{table}", path, written.count() if count_rows else None)

    def _forget_versions(self, database: str, table: str) -> None:
        """Remove what this object wrote for the table and nothing points to, but for the newest versions."""
        written = self._written[database, table]
        while self.keep_versions and len(written) > self.keep_versions:
            remove_folder(self.spark, written.pop(0))

    def append(self, df: DataFrame, database: str, table: str) -> PublishResult:
        """Add rows to the table, creating it on first use.

        The rows get a version folder of their own, which joins the table as one
        more partition once it is complete. A table that is partitioned by its own
        columns takes them into those partitions instead.
        """
        name = self.qualified(database, table)
        if not self.exists(database, table):
            path = self.stage(df, database, table)
            self._create_partitioned(database, table, self.spark.read.parquet(path), [LOAD], {("0",): path})
            return PublishResult(f"{database}.{table}", path, None)
        target = self.read(database, table)
        if df.columns != target.columns:
            raise ValueError(f"append to {database}.{table}: columns differ from the table")
        typed = df.select(*[df[c].cast(target.schema[c].dataType) for c in target.columns])
        partitions = self.partition_columns(database, table)
        if partitions and partitions != [LOAD]:
            # Inserting through the catalog places rows in their partitions and shows them once the job commits.
            typed.write.insertInto(name)
            return PublishResult(f"{database}.{table}", self.location(database, table), None)
        path = self.stage(typed, database, table)
        if partitions:
            number = max(self.partition_values(database, table), default=-1) + 1
            self.spark.sql(f"ALTER TABLE {name} ADD {_partition([LOAD], (str(number),))} LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            current = self.location(database, table)
            self.drop(database, table)
            self._create_partitioned(database, table, target, [LOAD], {("0",): current, ("1",): path})
        return PublishResult(f"{database}.{table}", path, None)

    def create_table(self, database: str, table: str, schema) -> bool:
        """Create an empty table with ``schema`` unless it exists; True when it was created."""
        self.ensure_database(database)
        if self.exists(database, table):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.point_to(database, table, self.stage(empty, database, table), empty)
        return True

    # -- partitioned tables with per-partition versions ---------------------------
    def partitions(self, database: str, table: str) -> set[PartitionValues]:
        """The values, as text, of every partition that the catalog knows."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(database, table)}").collect()
        return {_values(r[0]) for r in rows}

    def partition_values(self, database: str, table: str) -> set[int]:
        """Values of the single integer partition column that the catalog knows."""
        return {int(value) for value, in self.partitions(database, table)}

    def _create_partitioned(self, database: str, table: str, rows: DataFrame, partition_by: list[str],
                            folders: dict[PartitionValues, str]) -> None:
        """Create the table over ``folders``, one for each partition; integers unless ``rows`` has the columns."""
        kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
        columns = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items() if c not in partition_by)
        columns += "".join(f", `{c}` {kinds.get(c, 'int')}" for c in partition_by)
        name = self.qualified(database, table)
        root = f"{self.root}/{database}.db/{table}"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{root}'")
        self._add_partitions(name, partition_by, folders)

    def _add_partitions(self, name: str, partition_by: list[str], folders: dict[PartitionValues, str]) -> None:
        if folders:
            specs = " ".join(f"{_partition(partition_by, values)} LOCATION '{path}'" for values, path in folders.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {specs}")
        self.spark.catalog.refreshTable(name)

    def _partition_folders(self, version: str, depth: int) -> dict[PartitionValues, str]:
        """The partition folders of a version."""
        folders = {"": version}
        for _ in range(depth):
            folders = {f"{below}/{entry}".strip("/"): path for below, above in folders.items()
                       for entry, path in entries_of(self.spark, above) if "=" in entry}
        return {_values(folder): path for folder, path in folders.items()}

    def publish_partitions(self, df: DataFrame, database: str, table: str, partition_by: list[str],
                           touched: Iterable[tuple] = (), replace: bool = False) -> None:
        """Replace the partitions that ``df`` has rows in, and those in ``touched``, with the rows of ``df``.

        The rows are written under a fresh version folder, then each partition is
        pointed at its new folder. Partitions in ``touched`` that got no rows are
        dropped from the table. All others are neither read nor rewritten. Each
        swap is atomic on its own; rows whose key maps to one partition are
        therefore never seen twice or missing. A table that doesn't exist is
        created, and with ``replace`` an existing one starts anew with these rows.
        """
        self.ensure_database(database)
        version = self._new_version(database, table)
        # Gathers a partition's rows in few files, and splits partitions that are too large for one task.
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
        folders = self._partition_folders(version, len(partition_by))
        name = self.qualified(database, table)
        if replace:
            self.drop(database, table)
        if not self.exists(database, table):
            self._create_partitioned(database, table, df, partition_by, folders)
            return
        known = self.partitions(database, table)
        for values in sorted(folders.keys() & known, key=str):
            self.spark.sql(f"ALTER TABLE {name} {_partition(partition_by, values)} SET LOCATION '{folders[values]}'")
        self._add_partitions(name, partition_by, {v: path for v, path in folders.items() if v not in known})
        # Folders name an empty text as a missing value.
        emptied = {tuple(None if v is None or v == "" else str(v) for v in values) for values in touched} & known - folders.keys()
        if emptied:
            specs = ", ".join(_partition(partition_by, values) for values in emptied)
            self.spark.sql(f"ALTER TABLE {name} DROP {specs}")
            self.spark.catalog.refreshTable(name)

    def drop(self, database: str, table: str) -> None:
        """Forget the table in the catalog; its version folders stay on storage."""
        if self.exists(database, table):
            self.spark.sql(f"DROP TABLE {self.qualified(database, table)}")
