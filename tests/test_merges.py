"""Keyed merges: results against DuckDB statements, and the merge laws."""

from __future__ import annotations

import pytest

from layerline.plans import merges
from tests.support import assert_same_rows

CASES = [
    ("accounts_upsert", merges.ACCOUNTS_UPSERT_SQL),
    ("accounts_upsert_updated", merges.ACCOUNTS_UPSERT_UPDATED_SQL),
    ("accounts_upsert_inserted", merges.ACCOUNTS_UPSERT_INSERTED_SQL),
    ("accounts_upsert_retained", merges.ACCOUNTS_UPSERT_RETAINED_SQL),
    ("loans_upsert", merges.LOANS_UPSERT_SQL),
    ("loans_upsert_latest_wins", merges.LOANS_UPSERT_LATEST_WINS_SQL),
    ("loans_upsert_composite_key", merges.LOANS_UPSERT_COMPOSITE_KEY_SQL),
    ("dim_clients_after_account_updates", merges.DIM_CLIENTS_AFTER_ACCOUNT_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_merge_matches_sql(spark, odd, duck_odd, job, sql):
    assert_same_rows(getattr(merges, job)(spark, odd), duck_odd.execute(sql).fetchall())


def test_upsert_report(spark, odd, duck_odd):
    report = {r.table: r for r in merges.silver_upsert_all(spark, odd).collect()}
    assert set(report) == {"accounts", "loans"}
    for table, sql in (("accounts", merges.ACCOUNTS_UPSERT_SQL), ("loans", merges.LOANS_UPSERT_SQL)):
        r = report[table]
        assert r.status == "loaded"
        assert r.updated + r.inserted + r.retained == r.rows_after
        assert r.rows_after == len(duck_odd.execute(sql).fetchall())
    acc = report["accounts"]
    assert acc.updated == len(duck_odd.execute(merges.ACCOUNTS_UPSERT_UPDATED_SQL).fetchall())
    assert acc.inserted == len(duck_odd.execute(merges.ACCOUNTS_UPSERT_INSERTED_SQL).fetchall())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_laws(spark):
    from layerline.operators.merge import keyed_upsert

    schema = "k int, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    batch = spark.createDataFrame([(2, "x"), (3, "c")], schema)
    assert _rows(keyed_upsert(target, batch, ["k"])) == [(1, "a"), (2, "x"), (3, "c")]
    empty = spark.createDataFrame([], schema)
    assert _rows(keyed_upsert(target, empty, ["k"])) == _rows(target)
    once = keyed_upsert(target, batch, ["k"])
    assert _rows(keyed_upsert(once, batch, ["k"])) == _rows(once)
    with_null = spark.createDataFrame([(None, "n")], schema)
    assert (None, "n") in _rows(keyed_upsert(target, with_null, ["k"]))
    with pytest.raises(ValueError):
        keyed_upsert(target, batch, [])


def test_failed_merge_keeps_target(spark, sf01):
    from pyspark.sql import functions as F

    from layerline.plans.silver import SilverLoader
    from layerline.sources.landing import read_table

    loader = SilverLoader(spark)
    assert loader.refresh("accounts", read_table(spark, sf01, "accounts")).status == "loaded"
    before = _rows(loader.table("accounts"))
    # made-up batch whose frequency overflows varchar(1023)
    bad = read_table(spark, sf01, "account_updates").withColumn("frequency", F.repeat(F.lit("x"), 1024))
    result = loader.upsert("account_updates", bad)
    assert result.status == "failed"
    assert _rows(loader.table("accounts")) == before
    assert loader.upsert("account_updates", bad, keys=[]).status == "failed"
