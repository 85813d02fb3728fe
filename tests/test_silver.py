"""Silver loads compared with DuckDB statements of what each table holds."""

from __future__ import annotations

import pytest

from layerline.plans import silver
from tests.support import assert_same_rows, schema_of

SILVER_CASES = [
    ("silver_clients", silver.SILVER_CLIENTS_SQL,
     [("client_id", "int"), ("district_id", "int"), ("gender", "string"), ("dob", "string")]),
    ("silver_districts", silver.SILVER_DISTRICTS_SQL, None),
    ("silver_districts_null_markers", silver.SILVER_DISTRICTS_NULL_MARKERS_SQL, None),
    ("silver_accounts", silver.SILVER_ACCOUNTS_SQL,
     [("account_id", "int"), ("district_id", "int"), ("frequency", "string"), ("date", "int")]),
    ("silver_disps", silver.SILVER_DISPS_SQL, None),
    ("silver_cards", silver.SILVER_CARDS_SQL, None),
    ("silver_loans", silver.SILVER_LOANS_SQL,
     [("loan_id", "int"), ("account_id", "int"), ("date", "int"), ("amount", "int"), ("duration", "int"),
      ("payments", "decimal(10,0)"), ("status", "string")]),
    ("silver_orders", silver.SILVER_ORDERS_SQL, None),
    ("silver_transactions", silver.SILVER_TRANSACTIONS_SQL,
     [("trans_id", "int"), ("account_id", "int"), ("date", "date"), ("type", "string"), ("operation", "string"),
      ("amount", "decimal(10,0)"), ("balance", "decimal(10,0)"), ("k_symbol", "string"), ("bank", "string"),
      ("account", "decimal(10,0)")]),
]


@pytest.mark.parametrize("job,sql,schema", SILVER_CASES, ids=[c[0] for c in SILVER_CASES])
def test_silver_matches_sql(spark, odd, duck_odd, job, sql, schema):
    df = getattr(silver, job)(spark, odd)
    if schema is not None:
        assert schema_of(df) == schema
    assert_same_rows(df, duck_odd.execute(sql).fetchall())


def test_districts_schema_and_rounding(spark, sf01):
    df = silver.silver_districts(spark, sf01)
    assert df.columns[:3] == ["district_id", "district_name", "region"]
    assert dict(schema_of(df))["urbanization_rate"] == "decimal(10,0)"
    marker = silver.silver_districts(spark, sf01).where("unemployment_rate_1995 = '?'").count()
    nulls = silver.silver_districts_null_markers(spark, sf01).where("unemployment_rate_1995 IS NULL").count()
    assert marker == nulls == 1


def test_birth_number_edge_cases(spark):
    from layerline.operators.cleaning import clean_clients

    rows = [(1, 450204), (2, 706213), (3, 50101), (4, None), (5, 701301), (6, 705200), (7, 706232), (8, 706300)]
    df = spark.createDataFrame(rows, "client_id int, birth_number bigint")
    got = {r.client_id: (r.gender, r.dob) for r in clean_clients(df).collect()}
    assert got == {
        1: ("M", "45-02-04"), 2: ("F", "70-12-13"), 3: ("M", "5-01-01"), 4: (None, None),
        5: (None, None), 6: (None, None), 7: (None, None), 8: (None, None),
    }


def test_rounding_halves_away_from_zero(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from layerline.functions.conform import conform

    df = spark.createDataFrame([(46.7,), (0.43,), (2.5,), (-2.5,), (3373.5,), (float("nan"),)], "d double")
    out = [r[0] for r in df.select(conform(F.col("d"), T.DoubleType(), T.DecimalType(10, 0))).collect()]
    assert [None if v is None else int(v) for v in out] == [47, 0, 3, -3, 3374, None]


def test_text_overflow_fails_and_keeps_old_table(spark, sf01):
    from pyspark.sql import functions as F

    from layerline.plans.silver import SilverLoader
    from layerline.sources.landing import read_table

    loader = SilverLoader(spark)
    clients = read_table(spark, sf01, "bank_clients")
    first = loader.refresh("bank_clients", clients)
    assert first.status == "loaded"
    before = sorted(tuple(r) for r in loader.table("clients").collect())
    # made-up landing rows whose decoded gender would exceed varchar(7)
    from layerline.operators import cleaning

    bad_registry = dict(cleaning.CLEANUPS)
    bad_registry["clients"] = lambda df: cleaning.clean_clients(df).withColumn("gender", F.lit("unknown!"))
    original = cleaning.CLEANUPS["clients"]
    cleaning.CLEANUPS["clients"] = bad_registry["clients"]
    try:
        second = loader.refresh("bank_clients", clients)
    finally:
        cleaning.CLEANUPS["clients"] = original
    assert second.status == "failed" and "exceeds 7" in second.error
    assert sorted(tuple(r) for r in loader.table("clients").collect()) == before


def test_transaction_account_text(spark):
    from pyspark.sql import functions as F

    from layerline.functions.conform import int_from_text

    df = spark.createDataFrame([("12",), (" 123",), ("?",), ("",), (None,), ("12.0",)], "s string")
    assert [r[0] for r in df.select(int_from_text(F.col("s"))).collect()] == [12, 123, None, None, None, None]


def test_load_all_reports_every_table(spark, sf01):
    report = {r.table: r for r in silver.silver_load_all(spark, sf01).collect()}
    assert set(report) == {"districts", "clients", "accounts", "disps", "cards", "loans", "orders", "transactions"}
    assert all(r.status == "loaded" and r.error is None for r in report.values())
    assert report["transactions"].rows == 14000 and report["disps"].rows == 539


def test_load_all_continues_after_failure(spark, sf01):
    from layerline.plans.silver import SilverLoader, landing_datasets

    loader = SilverLoader(spark)
    datasets = landing_datasets(spark, sf01)
    del datasets["transactions"]

    def broken():
        raise FileNotFoundError("landing file vanished")  # made-up failure for the test

    datasets["cards"] = broken
    results = {r.table: r for r in loader.load_all(datasets)}
    assert results["cards"].status == "failed" and "vanished" in results["cards"].error
    assert results["accounts"].status == "loaded"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_in_any_session(spark, ansi):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from layerline.functions.conform import conform

    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        ok = spark.createDataFrame([(2**31 - 1, 9999999999.4), (None, float("nan"))], "i long, d double")
        rows = ok.select(conform(F.col("i"), T.LongType(), T.IntegerType(), label="t.i"),
                         conform(F.col("d"), T.DoubleType(), T.DecimalType(10, 0), label="t.d")).collect()
        assert rows[0][0] == 2**31 - 1 and int(rows[0][1]) == 9999999999
        assert rows[1][0] is None and rows[1][1] is None
        for value, source, target in [(2**31, "long", T.IntegerType()), (9999999999.5, "double", T.DecimalType(10, 0)),
                                      (-(10**10), "long", T.DecimalType(10, 0))]:
            df = spark.createDataFrame([(value,)], f"x {source}")
            src = df.schema["x"].dataType
            with pytest.raises(Exception, match="does not fit"):
                df.select(conform(F.col("x"), src, target, label="t.x")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_partitioned_silver_table_prunes_and_keeps_column_order(spark, sf01, capsys):
    from layerline.plans.silver import SilverLoader
    from layerline.sources.landing import read_table

    loader = SilverLoader(spark, database="partitioned_zone", partition_by={"loans": ["status"]})
    landing = read_table(spark, sf01, "loans")
    assert loader.refresh("loans", landing).status == "loaded"
    table = loader.table("loans")
    assert table.columns == ["loan_id", "account_id", "date", "amount", "duration", "payments", "status"]
    assert table.count() == landing.count()
    running = table.where("status = 'C'")
    capsys.readouterr()
    running.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(status" in plan and "(status#" in plan
    assert running.count() == landing.where("status = 'C'").count()
