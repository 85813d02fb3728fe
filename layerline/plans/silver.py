"""Silver zone: landing datasets cleaned, mapped, typed and published as tables.

A load is one lazy projection per table (clean-up, mapped projection, type
conformance with explicit checks) written once; Catalyst collapses it into a
single scan-project-write stage with no shuffle. Each table is staged before
the catalog points at it, so a failed load keeps the previous table readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from layerline.mapping import Mapping, banking_mapping
from layerline.operators.cleaning import null_markers, preprocess
from layerline.operators.merge import key_set, keyed_upsert, latest_per_key, merge_parts, require_keys
from layerline.operators.projection import mapped_projection
from layerline.sources.catalog import LOAD, SILVER_ZONE, Lakehouse, in_partitions
from layerline.sources.landing import landing_scan, read_landing, read_table
from layerline.sources.messages import Topic
from layerline.sources.staging import staged
from layerline.streaming.ingest import ingest_transactions, read_landed_transactions
from layerline.session import source_tag

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])

MERGE_REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("retained", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])

# Landing datasets of the banking example and the silver table each feeds.
BANKING_LANDING = {
    "districts": "districts",
    "bank_clients": "clients",
    "accounts": "accounts",
    "disps": "disps",
    "cards": "cards",
    "loans": "loans",
    "payment_orders": "orders",
}
TRANSACTION_TOPIC_FILE = "trans_messages.parquet"


@dataclass(frozen=True)
class LoadResult:
    table: str
    status: str
    rows: int | None
    error: str | None


@dataclass(frozen=True)
class MergeResult:
    table: str
    status: str
    updated: int | None
    inserted: int | None
    retained: int | None
    rows_after: int | None
    error: str | None


def _short_error(exc: BaseException) -> str:
    text = str(exc).strip().splitlines()
    return (text[0] if text else type(exc).__name__)[:1000]


class SilverLoader:
    """Loads landing datasets into silver tables by a column mapping."""

    def __init__(self, spark: SparkSession, mapping: Mapping | None = None,
                 lakehouse: Lakehouse | None = None, database: str = SILVER_ZONE,
                 partition_by: dict[str, list[str]] | None = None):
        """``partition_by`` maps silver tables to the columns their files are partitioned by
        (e.g. ``{"transactions": ["date"]}``), so filters on them prune whole folders."""
        self.spark = spark
        self.mapping = mapping or banking_mapping()
        self.lakehouse = lakehouse or Lakehouse(spark)
        self.database = database
        self.partition_by = dict(partition_by or {})

    # -- shaping -------------------------------------------------------------
    def prepare(self, dataset: str, df: DataFrame, markers: Iterable[str] = ()) -> DataFrame:
        """Landing rows of ``dataset`` shaped as its silver table (lazy)."""
        table = self.mapping.table_for(dataset)
        df = null_markers(df, markers)
        df = preprocess(table, df)
        return mapped_projection(df, self.mapping.tables[table])

    def create_table(self, table: str) -> DataFrame:
        """Create silver ``table`` empty, with the mapping's columns and types, unless it exists."""
        self.lakehouse.create_table(self.database, table, self.mapping.tables[table].schema)
        return self.table(table)

    # -- full refresh ----------------------------------------------------------
    def refresh(self, dataset: str, df: DataFrame, markers: Iterable[str] = ()) -> LoadResult:
        """Replace the silver table of ``dataset``; report instead of raising on failure."""
        table = self.mapping.table_for(dataset) if dataset in self.mapping else dataset
        try:
            self.lakehouse.ensure_database(self.database)
            result = self.lakehouse.publish(self.prepare(dataset, df, markers), self.database, table,
                                            partition_by=self.partition_by.get(table), count_rows=True)
            return LoadResult(table, "loaded", result.rows, None)
        except Exception as exc:  # a failed table is reported, the others still load
            return LoadResult(table, "failed", None, _short_error(exc))

    def refresh_or_raise(self, dataset: str, df: DataFrame, markers: Iterable[str] = ()) -> DataFrame:
        result = self.refresh(dataset, df, markers)
        if result.status != "loaded":
            raise RuntimeError(f"silver load of {result.table} failed: {result.error}")
        return self.table(result.table)

    def _load_one(self, dataset: str, make: Callable[[], DataFrame]) -> LoadResult:
        try:
            df = make()
        except Exception as exc:
            table = self.mapping.table_for(dataset) if dataset in self.mapping else dataset
            return LoadResult(table, "failed", None, _short_error(exc))
        return self.refresh(dataset, df)

    def load_all(self, datasets: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> list[LoadResult]:
        """Refresh every dataset; a failing dataset (even one that cannot be read) does not stop the rest.

        Tables are independent, so up to ``parallel`` loads run as concurrent
        Spark jobs; results come back in the order of ``datasets``.
        """
        self.lakehouse.ensure_database(self.database)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            # Worker threads inherit the caller's job group and scheduler pool.
            load = inheritable_thread_target(self.spark)(self._load_one)
            futures = [pool.submit(load, d, make) for d, make in datasets.items()]
            return [f.result() for f in futures]

    def _read_entry(self, dataset: str, path: str, fmt: str) -> DataFrame:
        """One landing entry. In CSV, columns that silver keeps as text are read as text, so ``1.50`` stays so."""
        df = read_landing(self.spark, path, fmt)
        if fmt != "csv":
            return df
        text = {c.source for c in self.mapping.spec(dataset).columns if isinstance(c.data_type, T.StringType)}
        schema = T.StructType([
            T.StructField(f.name, T.StringType() if f.name in text else f.dataType) for f in df.schema.fields])
        return read_landing(self.spark, path, fmt, schema)

    def load_folder(self, folder: str, parallel: int = 4,
                    more: dict[str, Callable[[], DataFrame]] | None = None) -> list[LoadResult]:
        """Scan a landing folder and refresh the silver table of every dataset the mapping knows.

        Each entry is read by the reader its name implies (CSV with a header and
        inferred types, or Parquet). Entries without a reader or without a
        mapping are reported as failed instead of stopping the load. Only the
        entry list (one row per dataset) reaches the driver. ``more`` holds
        readers of datasets that lie elsewhere.
        """
        entries = landing_scan(self.spark, folder).collect()
        readers: dict[str, Callable[[], DataFrame]] = {}
        results: list[LoadResult] = []
        for e in sorted(entries, key=lambda r: r["name"]):
            if e["format"] is None:
                results.append(LoadResult(e["name"], "failed", None, f"no reader for {e['path']}"))
            elif e["name"] not in self.mapping:
                results.append(LoadResult(e["name"], "failed", None, f"no mapping for dataset {e['name']}"))
            else:
                readers[e["name"]] = lambda n=e["name"], p=e["path"], f=e["format"]: self._read_entry(n, p, f)
        readers |= more or {}
        return self.load_all(readers, parallel) + results

    def report(self, results: list[LoadResult]) -> DataFrame:
        return self.spark.createDataFrame(
            [(r.table, r.status, r.rows, r.error) for r in results], LOAD_REPORT_SCHEMA
        )

    def table(self, table: str) -> DataFrame:
        """A silver table, with the mapping's columns in their order."""
        df = self.lakehouse.read(self.database, table)
        spec = self.mapping.tables.get(table)
        if spec is not None and set(spec.target_columns) <= set(df.columns):
            return df.select(*spec.target_columns)
        return df

    # -- keyed merge ------------------------------------------------------------
    def upsert(self, dataset: str, batch: DataFrame, keys: list[str] | None = None,
               latest_by: list | None = None) -> MergeResult:
        """Merge a landing batch into its silver table by key.

        ``keys`` default to the mapping's key columns. With ``latest_by`` the
        batch is first reduced to its greatest version per key. The merged rows are
        staged, then published; a failure leaves the target as it was. In a
        partitioned table only the partitions that the batch's rows go to, or that
        held their keys, are read whole and written again.
        """
        table = self.mapping.table_for(dataset)
        try:
            keys = require_keys(keys if keys is not None else self.mapping.tables[table].key_columns)
            if latest_by is None:
                typed = self.prepare(dataset, batch)
            else:
                typed = self._latest(dataset, batch, keys, latest_by)
            typed = staged(typed, "batch")  # it is read for the merge and for each count
            target = self.table(table)
            # The merged table is the batch plus the retained target rows, so
            # two key-level counts give all three parts.
            batch_rows = typed.count()
            updated = merge_parts(target, typed, keys).updated.count()
            partitions = self.lakehouse.partition_columns(self.database, table)
            if partitions and partitions != [LOAD]:
                self._merge_partitions(table, target, typed, keys, partitions)
            else:
                self.lakehouse.publish(keyed_upsert(target, typed, keys), self.database, table)
            rows_after = self.table(table).count()
            inserted, retained = batch_rows - updated, rows_after - batch_rows
            return MergeResult(table, "loaded", updated, inserted, retained, rows_after, None)
        except Exception as exc:  # the target keeps its current version
            return MergeResult(table, "failed", None, None, None, None, _short_error(exc))

    def _merge_partitions(self, table: str, target: DataFrame, batch: DataFrame, keys: list[str],
                          partitions: list[str]) -> None:
        """Merge ``batch`` into the partitions of ``target`` that it changes."""
        replaced = target.select(*dict.fromkeys([*keys, *partitions])).join(key_set(batch, keys), keys, "left_semi")
        # A row for each partition, as the catalog has them too.
        touched = {tuple(r) for r in batch.select(*partitions).union(replaced.select(*partitions)).distinct().collect()}
        merged = keyed_upsert(target.where(in_partitions(partitions, touched)), batch, keys)
        self.lakehouse.publish_partitions(merged, self.database, table, partitions, touched)

    def _latest(self, dataset: str, batch: DataFrame, keys: list[str], latest_by: list) -> DataFrame:
        spec = self.mapping.spec(dataset)
        source_keys = [spec.column(k).source for k in keys]
        reduced = latest_per_key(batch, source_keys, latest_by)
        return self.prepare(dataset, reduced)

    def merge_report(self, results: list[MergeResult]) -> DataFrame:
        return self.spark.createDataFrame(
            [(r.table, r.status, r.updated, r.inserted, r.retained, r.rows_after) for r in results],
            MERGE_REPORT_SCHEMA,
        )


# ---------------------------------------------------------------------------
# Landing folders of the banking example
# ---------------------------------------------------------------------------


def transaction_topic(source_dir: str) -> Topic:
    """The transaction topic kept in ``source_dir``, as one file or a folder of part files."""
    return Topic.files(f"{source_dir.rstrip('/')}/{TRANSACTION_TOPIC_FILE}")


def landing_transactions_dir(spark: SparkSession, source_dir: str, topic: Topic | None = None) -> str:
    """Landing folder that a topic drains into, by default the transaction topic of ``source_dir``."""
    topic = topic or transaction_topic(source_dir)
    return f"{Lakehouse(spark).root}/landing/{source_tag(source_dir)}/{topic.tag}/transactions"


def drain_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest of the transaction topic into landing and read the landed rows."""
    sink = landing_transactions_dir(spark, source_dir)
    ingest_transactions(spark, transaction_topic(source_dir), sink)
    return read_landed_transactions(spark, sink)


def landing_datasets(spark: SparkSession, source_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Readers of every landing dataset, the drained transaction stream included."""
    readers: dict[str, Callable[[], DataFrame]] = {
        name: (lambda n=name: read_table(spark, source_dir, n)) for name in BANKING_LANDING
    }
    readers["transactions"] = lambda: drain_transactions(spark, source_dir)
    return readers


class SilverFrames:
    """Silver tables derived lazily from landing data, without writing them.

    Models that only need silver rows as input use these frames, so a
    standalone run reads each landing file once and writes only its own output.
    Transactions come from the landing folder of the stream ingest, which first
    takes in what is new in the topic: each message is parsed once, and models
    scan only the columns they use.
    """

    def __init__(self, spark: SparkSession, source_dir: str, mapping: Mapping | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.mapping = mapping or banking_mapping()

    def _prepare(self, dataset: str, df: DataFrame) -> DataFrame:
        table = self.mapping.table_for(dataset)
        return mapped_projection(preprocess(table, df), self.mapping.tables[table])

    def landing(self, dataset: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, dataset)

    def table(self, table: str) -> DataFrame:
        if table == "transactions":
            return self._prepare("transactions", drain_transactions(self.spark, self.source_dir))
        dataset = {v: k for k, v in BANKING_LANDING.items()}[table]
        return self._prepare(dataset, self.landing(dataset))

    def batch(self, dataset: str) -> DataFrame:
        """A landing batch (e.g. ``account_updates``) shaped as its silver table."""
        return self._prepare(dataset, self.landing(dataset))


# ---------------------------------------------------------------------------
# Jobs: each refreshes one silver table from the landing data in ``source_dir``
# and returns the stored table.
# ---------------------------------------------------------------------------


def _refresh_from_landing(spark: SparkSession, source_dir: str, dataset: str,
                          markers: Iterable[str] = ()) -> DataFrame:
    loader = SilverLoader(spark)
    return loader.refresh_or_raise(dataset, read_table(spark, source_dir, dataset), markers)


def silver_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients with the birth number decoded into gender and date of birth."""
    return _refresh_from_landing(spark, source_dir, "bank_clients")


def silver_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """District facts with the coded columns A1..A16 renamed and typed."""
    return _refresh_from_landing(spark, source_dir, "districts")


def silver_districts_null_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """District facts where the landing marker ``?`` is read as a missing value."""
    return _refresh_from_landing(spark, source_dir, "districts", markers=("?",))


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts into silver by the column mapping."""
    return _refresh_from_landing(spark, source_dir, "accounts")


def silver_disps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispositions, the client-account bridge, into silver by the column mapping."""
    return _refresh_from_landing(spark, source_dir, "disps")


def silver_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards into silver by the column mapping."""
    return _refresh_from_landing(spark, source_dir, "cards")


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans into silver by the column mapping, payments rounded to whole units."""
    return _refresh_from_landing(spark, source_dir, "loans")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standing payment orders into the silver ``orders`` table."""
    return _refresh_from_landing(spark, source_dir, "payment_orders")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drained transaction stream, account text cast to int and money to decimals."""
    loader = SilverLoader(spark)
    return loader.refresh_or_raise("transactions", drain_transactions(spark, source_dir))


def silver_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every silver table from landing and return the per-table report."""
    loader = SilverLoader(spark)
    return loader.report(loader.load_all(landing_datasets(spark, source_dir)))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each silver table holds, over views named like the
# landing datasets; tests compare the jobs with them.
# ---------------------------------------------------------------------------

_BIRTH = (
    "SELECT client_id, district_id, (birth_number // 10000) AS yy, ((birth_number // 100) % 100) AS mm,"
    " (birth_number % 100) AS dd FROM bank_clients"
)
SILVER_CLIENTS_SQL = f"""
SELECT CAST(client_id AS INTEGER) AS client_id, CAST(district_id AS INTEGER) AS district_id,
       CASE WHEN ok THEN (CASE WHEN mm > 50 THEN 'F' ELSE 'M' END) END AS gender,
       CASE WHEN ok THEN CAST(yy AS VARCHAR) || '-' || lpad(CAST(CASE WHEN mm > 50 THEN mm - 50 ELSE mm END AS VARCHAR), 2, '0')
                         || '-' || lpad(CAST(dd AS VARCHAR), 2, '0') END AS dob
FROM (SELECT *, ((mm BETWEEN 1 AND 12) OR (mm BETWEEN 51 AND 62)) AND (dd BETWEEN 1 AND 31) AS ok FROM ({_BIRTH}))
"""


def _districts_sql(text) -> str:
    return f"""
SELECT CAST(A1 AS INTEGER) AS district_id, {text('A2')} AS district_name, {text('A3')} AS region,
       CAST(A4 AS INTEGER) AS total_population, CAST(A5 AS INTEGER) AS small_municipalities,
       CAST(A6 AS INTEGER) AS medium_municipalities, CAST(A7 AS INTEGER) AS large_municipalities,
       CAST(A8 AS INTEGER) AS metropolitan_municipalities, CAST(A9 AS INTEGER) AS total_cities,
       CAST(A10 AS DECIMAL(10,0)) AS urbanization_rate, CAST(A11 AS INTEGER) AS average_income,
       {text('A12')} AS unemployment_rate_1995, CAST(A13 AS DECIMAL(10,0)) AS unemployment_rate_1996,
       CAST(A14 AS INTEGER) AS entrepreneurship_rate, {text('A15')} AS crime_rate_1995,
       CAST(A16 AS INTEGER) AS crime_rate_1996
FROM districts
"""


SILVER_DISTRICTS_SQL = _districts_sql(lambda c: c)
SILVER_DISTRICTS_NULL_MARKERS_SQL = _districts_sql(lambda c: f"NULLIF({c}, '?')")
SILVER_ACCOUNTS_SQL = """
SELECT CAST(account_id AS INTEGER) AS account_id, CAST(district_id AS INTEGER) AS district_id,
       frequency, CAST(date AS INTEGER) AS date FROM accounts
"""
SILVER_DISPS_SQL = """
SELECT CAST(disp_id AS INTEGER) AS disp_id, CAST(client_id AS INTEGER) AS client_id,
       CAST(account_id AS INTEGER) AS account_id, type FROM disps
"""
SILVER_CARDS_SQL = """
SELECT CAST(card_id AS INTEGER) AS card_id, CAST(disp_id AS INTEGER) AS disp_id, type, issued FROM cards
"""
SILVER_LOANS_SQL = """
SELECT CAST(loan_id AS INTEGER) AS loan_id, CAST(account_id AS INTEGER) AS account_id, CAST(date AS INTEGER) AS date,
       CAST(amount AS INTEGER) AS amount, CAST(duration AS INTEGER) AS duration,
       CAST(payments AS DECIMAL(10,0)) AS payments, status FROM loans
"""
SILVER_ORDERS_SQL = """
SELECT CAST(order_id AS INTEGER) AS order_id, CAST(account_id AS INTEGER) AS account_id, bank_to,
       CAST(account_to AS INTEGER) AS account_to, CAST(amount AS DECIMAL(10,0)) AS amount, k_symbol
FROM payment_orders
"""


def _silver_transactions_sql() -> str:
    from layerline.streaming.ingest import PARSED_TRANSACTIONS_SQL

    return f"""
SELECT CAST(trans_id AS INTEGER) AS trans_id,
       CASE WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) AS INTEGER) END AS account_id,
       date, type, operation,
       TRY_CAST(amount AS DECIMAL(10,0)) AS amount, TRY_CAST(balance AS DECIMAL(10,0)) AS balance,
       k_symbol, bank, TRY_CAST(account AS DECIMAL(10,0)) AS account
FROM ({PARSED_TRANSACTIONS_SQL})
"""


SILVER_TRANSACTIONS_SQL = _silver_transactions_sql()

# The load report of a run where every table loads: one row per silver table
# with the landing row count.
SILVER_LOAD_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS \"table\", 'loaded' AS status, count(*)::BIGINT AS rows, NULL::VARCHAR AS error "
    f"FROM {dataset}"
    for dataset, table in [*BANKING_LANDING.items(), ("trans_messages", "transactions")]
)
