"""Data-quality reports over landing data: repeated keys, dangling references,
inconsistent loans and datasets that do not fit the column mapping.

The reports are aggregations keyed by the checked value, pre-aggregated before
any join: a reference check first counts child rows per value (partial
aggregation absorbs hot values) and only then anti-joins the distinct values
against the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.mapping import Mapping, banking_mapping
from layerline.operators.cleaning import preprocess
from layerline.operators.projection import column_issues
from layerline.plans.silver import drain_transactions
from layerline.sources.landing import landing_scan, read_table

DUPLICATE_KEYS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("key_value", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("distinct_rows", T.LongType()),
])

MAPPING_ISSUES_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("issue", T.StringType()),
])

# Landing datasets whose key is checked for repeats, with the key column.
BANKING_KEYS = {
    "districts": "A1",
    "bank_clients": "client_id",
    "accounts": "account_id",
    "disps": "disp_id",
    "cards": "card_id",
    "loans": "loan_id",
    "payment_orders": "order_id",
    "trans_records": "trans_id",
    "trans_messages": "trans_id",
    "account_updates": "account_id",
    "loan_updates": "loan_id",
}

# Child column -> parent key references between landing datasets.
BANKING_REFERENCES = [
    ("disps", "client_id", "bank_clients", "client_id"),
    ("disps", "account_id", "accounts", "account_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("payment_orders", "account_id", "accounts", "account_id"),
    ("trans_records", "account_id", "accounts", "account_id"),
    ("cards", "disp_id", "disps", "disp_id"),
    ("bank_clients", "district_id", "districts", "A1"),
    ("accounts", "district_id", "districts", "A1"),
]


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values found in more than one row, with the number of distinct whole rows among them.

    Keys are counted first. Whole rows are compared, by all their columns, only
    for the keys that repeat.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    per_row = df.join(repeated, key, "left_semi").groupBy(*cols).count()
    per_key = per_row.groupBy(key).agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table).alias("table"), F.col(key).cast("bigint").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"), F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def dangling_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Non-NULL child values that match no parent key, with the number of child rows holding each."""
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    keys = parent.select(F.col(parent_key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counts.join(keys, "value", "left_anti").select(
        F.lit(name).alias("reference"), F.col("value").cast("bigint").alias("value"),
        F.col("count").cast("bigint").alias("rows"),
    )


def loan_amount_mismatches(loans: DataFrame) -> DataFrame:
    """Loans whose amount is not exactly duration times the monthly payment."""
    expected = F.col("duration").cast("double") * F.col("payments")
    complete = (
        F.col("loan_id").isNotNull() & F.col("amount").isNotNull() & F.col("duration").isNotNull()
        & F.col("payments").isNotNull()
    )
    return loans.where(complete & (F.col("amount").cast("double") != expected)).select(
        F.col("loan_id").cast("bigint"), F.col("amount").cast("bigint"), F.col("duration").cast("int"),
        F.col("payments").cast("double"), expected.alias("expected"),
    )


def mapping_issues(spark: SparkSession, datasets: dict[str, DataFrame], mapping: Mapping) -> DataFrame:
    """Mapped columns missing from each dataset and dataset columns the mapping does not know.

    Datasets are checked after their table's clean-up. Only schemas are
    compared, on the driver; no data is read.
    """
    rows = []
    for dataset, df in datasets.items():
        table = mapping.table_for(dataset)
        cleaned = preprocess(table, df)
        rows += [(i.dataset, i.column, i.issue) for i in column_issues(dataset, cleaned.columns, mapping.tables[table])]
    return spark.createDataFrame(rows, MAPPING_ISSUES_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over the landing data in ``source_dir``
# ---------------------------------------------------------------------------


def _landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name == "trans_messages":
        return drain_transactions(spark, source_dir)
    return read_table(spark, source_dir, name)


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values found in more than one landing row, exact repeats told from conflicting versions."""
    parts = [duplicate_keys(_landing(spark, source_dir, t), k, t) for t, k in BANKING_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def dangling_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference values in landing tables that point to no parent row."""
    parts = [
        dangling_references(read_table(spark, source_dir, c), cc, read_table(spark, source_dir, p), pk, f"{c}.{cc}")
        for c, cc, p, pk in BANKING_REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def loan_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose amount is not the instalment times the duration."""
    return loan_amount_mismatches(read_table(spark, source_dir, "loans"))


MAPPED_DATASETS = [
    "districts", "bank_clients", "accounts", "disps", "cards", "loans", "payment_orders", "account_updates",
    "loan_updates",
]


def mapping_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped columns missing from each landing dataset, and columns the mapping does not know."""
    datasets = {d: read_table(spark, source_dir, d) for d in MAPPED_DATASETS}
    return mapping_issues(spark, datasets, banking_mapping())


def landing_scan_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Datasets of a landing folder with their reader."""
    return landing_scan(spark, landing_dir)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the exact reports; used by the tests.
# ---------------------------------------------------------------------------


def _duplicate_keys_sql() -> str:
    from layerline.streaming.ingest import PARSED_TRANSACTIONS_SQL

    parts = []
    for t, k in BANKING_KEYS.items():
        src = t
        if t == "trans_messages":
            src = f"(SELECT * EXCLUDE (\"partition\", \"offset\", \"timestamp\") FROM ({PARSED_TRANSACTIONS_SQL}))"
        parts.append(
            f"SELECT '{t}' AS \"table\", CAST({k} AS BIGINT) AS key_value, sum(c)::BIGINT AS rows, "
            f"count(*)::BIGINT AS distinct_rows FROM (SELECT *, count(*) AS c FROM {src} x "
            f"WHERE {k} IS NOT NULL GROUP BY ALL) GROUP BY {k} HAVING sum(c) > 1"
        )
    return " UNION ALL ".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()

DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS reference, CAST({cc} AS BIGINT) AS value, count(*)::BIGINT AS rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pk in BANKING_REFERENCES
)

LOAN_AMOUNT_CHECK_SQL = """
SELECT loan_id, amount, duration, payments, duration * payments AS expected FROM loans
WHERE loan_id IS NOT NULL AND amount IS NOT NULL AND duration IS NOT NULL AND payments IS NOT NULL
  AND CAST(amount AS DOUBLE) <> duration * payments
"""
