"""Keyed merges of landing batches into silver tables.

Each job first (re)loads the silver target from its landing dataset, then merges
the batch by the mapping's key: the merged table is written as a new version
before the catalog points at it, so the target stays readable throughout and
is untouched when the merge fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.operators.merge import merge_parts
from layerline.plans.gold import dim_clients, dim_clients_sql
from layerline.plans.silver import MergeResult, SilverFrames, SilverLoader
from layerline.sources.landing import read_table

# Version order of loan updates: latest report first, then the listed columns.
LOAN_VERSION_ORDER = ["reported_at", "status", "amount", "duration", "payments", "date", "account_id"]


def load_target(loader: SilverLoader, spark: SparkSession, source_dir: str, dataset: str) -> None:
    result = loader.refresh(dataset, read_table(spark, source_dir, dataset))
    if result.status != "loaded":
        raise RuntimeError(f"could not load merge target {result.table}: {result.error}")


def _merged(spark: SparkSession, source_dir: str, target: str, batch: str, keys: list[str] | None = None,
            latest_by: list | None = None) -> tuple[SilverLoader, MergeResult]:
    loader = SilverLoader(spark)
    load_target(loader, spark, source_dir, target)
    result = loader.upsert(batch, read_table(spark, source_dir, batch), keys=keys, latest_by=latest_by)
    if result.status != "loaded":
        raise RuntimeError(f"merge into {result.table} failed: {result.error}")
    return loader, result


def accounts_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver accounts after merging the accounts batch by account_id."""
    loader, result = _merged(spark, source_dir, "accounts", "account_updates")
    return loader.table(result.table)


def _account_parts(spark: SparkSession, source_dir: str):
    s = SilverFrames(spark, source_dir)
    return merge_parts(s.table("accounts"), s.batch("account_updates"), ["account_id"])


def accounts_upsert_updated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch accounts whose key already exists in silver accounts."""
    return _account_parts(spark, source_dir).updated


def accounts_upsert_inserted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch accounts whose key is new or NULL."""
    return _account_parts(spark, source_dir).inserted


def accounts_upsert_retained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver accounts the batch does not name."""
    return _account_parts(spark, source_dir).retained


def loans_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loans after merging every row of the loans batch by loan_id."""
    loader, result = _merged(spark, source_dir, "loans", "loan_updates")
    return loader.table(result.table)


def loans_upsert_latest_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loans after merging only the latest reported version of each loan."""
    loader, result = _merged(spark, source_dir, "loans", "loan_updates",
                             latest_by=[F.col(c) for c in LOAN_VERSION_ORDER])
    return loader.table(result.table)


def loans_upsert_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loans after merging the batch on (loan_id, account_id)."""
    loader, result = _merged(spark, source_dir, "loans", "loan_updates", keys=["loan_id", "account_id"])
    return loader.table(result.table)


def silver_upsert_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each landing batch into its silver table and report the counts per table."""
    loader = SilverLoader(spark)
    results = []
    for target, batch in (("accounts", "account_updates"), ("loans", "loan_updates")):
        try:
            load_target(loader, spark, source_dir, target)
            results.append(loader.upsert(batch, read_table(spark, source_dir, batch)))
        except Exception as exc:  # one table failing does not stop the other
            table = loader.mapping.table_for(target)
            results.append(MergeResult(table, "failed", None, None, None, None, str(exc)[:1000]))
    return loader.merge_report(results)


def dim_clients_after_account_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension over the accounts merged with their batch."""
    merged = accounts_upsert(spark, source_dir)
    s = SilverFrames(spark, source_dir)
    return dim_clients(s.table("clients"), s.table("disps"), merged, s.table("districts"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the merge results over the landing views; used by tests.
# ---------------------------------------------------------------------------


def _merge_sql():
    from layerline.plans.silver import SILVER_ACCOUNTS_SQL, SILVER_LOANS_SQL

    batch_accounts = SILVER_ACCOUNTS_SQL.replace("FROM accounts", "FROM account_updates")
    batch_loans = SILVER_LOANS_SQL.replace("FROM loans", "FROM loan_updates")
    acc = f"WITH t AS ({SILVER_ACCOUNTS_SQL}), b AS ({batch_accounts}) "
    lo = f"WITH t AS ({SILVER_LOANS_SQL}), b AS ({batch_loans}) "
    return {
        "updated": acc + "SELECT * FROM b WHERE account_id IN (SELECT account_id FROM t)",
        "inserted": acc + "SELECT * FROM b WHERE account_id IS NULL OR account_id NOT IN "
                          "(SELECT account_id FROM t WHERE account_id IS NOT NULL)",
        "retained": acc + "SELECT * FROM t WHERE account_id IS NULL OR account_id NOT IN "
                          "(SELECT account_id FROM b WHERE account_id IS NOT NULL)",
        "accounts": acc + "SELECT * FROM b UNION ALL SELECT * FROM t WHERE account_id IS NULL OR account_id NOT IN "
                          "(SELECT account_id FROM b WHERE account_id IS NOT NULL)",
        "loans": lo + "SELECT * FROM b UNION ALL SELECT * FROM t WHERE loan_id IS NULL OR loan_id NOT IN "
                      "(SELECT loan_id FROM b WHERE loan_id IS NOT NULL)",
        "loans_composite": lo + "SELECT * FROM b UNION ALL SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b "
                                "WHERE b.loan_id = t.loan_id AND b.account_id = t.account_id)",
        "loans_latest": f"""
WITH t AS ({SILVER_LOANS_SQL}),
raw AS (SELECT DISTINCT * FROM loan_updates WHERE loan_id IS NOT NULL),
best AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC,
         status DESC, amount DESC, duration DESC, payments DESC, date DESC, account_id DESC) AS rn FROM raw)
         WHERE rn = 1),
b AS ({SILVER_LOANS_SQL.replace("FROM loans", "FROM best")})
SELECT * FROM b UNION ALL SELECT * FROM t WHERE loan_id NOT IN (SELECT loan_id FROM b)
""",
    }


_MERGE_SQL = _merge_sql()
ACCOUNTS_UPSERT_UPDATED_SQL = _MERGE_SQL["updated"]
ACCOUNTS_UPSERT_INSERTED_SQL = _MERGE_SQL["inserted"]
ACCOUNTS_UPSERT_RETAINED_SQL = _MERGE_SQL["retained"]
ACCOUNTS_UPSERT_SQL = _MERGE_SQL["accounts"]
LOANS_UPSERT_SQL = _MERGE_SQL["loans"]
LOANS_UPSERT_COMPOSITE_KEY_SQL = _MERGE_SQL["loans_composite"]
LOANS_UPSERT_LATEST_WINS_SQL = _MERGE_SQL["loans_latest"]


DIM_CLIENTS_AFTER_ACCOUNT_UPDATES_SQL = dim_clients_sql(ACCOUNTS_UPSERT_SQL)


def _upsert_report_sql() -> str:
    from layerline.plans.silver import SILVER_ACCOUNTS_SQL, SILVER_LOANS_SQL

    merges = [
        ("accounts", "account_id", SILVER_ACCOUNTS_SQL, SILVER_ACCOUNTS_SQL.replace("FROM accounts", "FROM account_updates")),
        ("loans", "loan_id", SILVER_LOANS_SQL, SILVER_LOANS_SQL.replace("FROM loans", "FROM loan_updates")),
    ]
    ctes = ", ".join(f"t_{t} AS ({target}), b_{t} AS ({batch})" for t, _, target, batch in merges)
    rows = []
    for t, k, _, _ in merges:
        updated = f"(SELECT count(*) FROM b_{t} WHERE {k} IN (SELECT {k} FROM t_{t}))::BIGINT"
        inserted = (f"(SELECT count(*) FROM b_{t} WHERE {k} IS NULL OR {k} NOT IN "
                    f"(SELECT {k} FROM t_{t} WHERE {k} IS NOT NULL))::BIGINT")
        retained = (f"(SELECT count(*) FROM t_{t} WHERE {k} IS NULL OR {k} NOT IN "
                    f"(SELECT {k} FROM b_{t} WHERE {k} IS NOT NULL))::BIGINT")
        rows.append(
            f"SELECT '{t}' AS \"table\", 'loaded' AS status, u AS updated, i AS inserted, r AS retained, "
            f"u + i + r AS rows_after FROM (SELECT {updated} AS u, {inserted} AS i, {retained} AS r)"
        )
    return f"WITH {ctes} " + " UNION ALL ".join(rows)


# The merge report of a run where both merges succeed.
SILVER_UPSERT_ALL_SQL = _upsert_report_sql()
