"""Quality reports against DuckDB statements."""

from __future__ import annotations

from layerline.plans import quality
from tests.support import assert_same_rows


def test_duplicate_keys(spark, odd, duck_odd):
    df = quality.duplicate_keys_report(spark, odd)
    assert df.columns == ["table", "key_value", "rows", "distinct_rows"]
    assert_same_rows(df, duck_odd.execute(quality.DUPLICATE_KEYS_SQL).fetchall())


def test_dangling_references(spark, odd, duck_odd):
    df = quality.dangling_references_report(spark, odd)
    assert_same_rows(df, duck_odd.execute(quality.DANGLING_REFERENCES_SQL).fetchall(), ["reference", "value", "rows"])


def test_loan_amount_check(spark, sf01, duck01):
    df = quality.loan_amount_check(spark, sf01)
    assert_same_rows(df, duck01.execute(quality.LOAN_AMOUNT_CHECK_SQL).fetchall(),
                     ["loan_id", "amount", "duration", "payments", "expected"])


def test_mapping_validation(spark, sf01):
    rows = [tuple(r) for r in quality.mapping_validation(spark, sf01).collect()]
    assert rows == [("loan_updates", "reported_at", "unmapped")]


def test_mapping_validation_reports_missing(spark):
    from layerline.mapping import banking_mapping

    df = spark.createDataFrame([(1, 2)], "account_id int, Frequency int")
    rows = {tuple(r) for r in quality.mapping_issues(spark, {"accounts": df}, banking_mapping()).collect()}
    assert rows == {("accounts", "district_id", "missing"), ("accounts", "frequency", "missing"),
                    ("accounts", "date", "missing"), ("accounts", "Frequency", "unmapped")}
