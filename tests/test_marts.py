"""Dimensions, facts and summaries against DuckDB statements on tables with odd rows."""

from __future__ import annotations

import pytest

from layerline.plans import marts
from tests.support import assert_same_rows, schema_of

CASES = [
    ("dim_accounts_job", marts.DIM_ACCOUNTS_SQL,
     ["account_id", "district_id", "frequency", "opened", "district_name", "region", "owner_client_id",
      "dispositions"]),
    ("dim_cards_job", marts.DIM_CARDS_SQL,
     ["card_id", "type", "issued_date", "disp_id", "client_id", "account_id", "disposition_type"]),
    ("fact_transactions_job", marts.FACT_TRANSACTIONS_SQL, None),
    ("fact_loans_job", marts.FACT_LOANS_SQL, None),
    ("fact_payment_orders_job", marts.FACT_PAYMENT_ORDERS_SQL, None),
    ("client_product_summary_job", marts.CLIENT_PRODUCT_SUMMARY_SQL,
     ["client_id", "accounts_owned", "accounts_authorized", "cards", "loans"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_sql(spark, odd, duck_odd, job, sql, columns):
    df = getattr(marts, job)(spark, odd)
    assert_same_rows(df, duck_odd.execute(sql).fetchall(), columns)


def test_fact_transactions_schema(spark, sf001):
    df = marts.fact_transactions_job(spark, sf001)
    assert schema_of(df)[-2:] == [("district_id", "int"), ("owner_client_id", "int")]
    assert dict(schema_of(df))["amount"] == "decimal(10,0)"


def test_product_summary_counts_zero(spark):
    clients = spark.createDataFrame([(1,), (2,)], "client_id int")
    disps = spark.createDataFrame([(10, 1, 100, "owner"), (11, 1, 101, "authorized"), (12, 1, 999, "owner"),
                                   (13, 1, 100, "Owner")], "disp_id int, client_id int, account_id int, type string")
    accounts = spark.createDataFrame([(100,), (101,)], "account_id int")
    cards = spark.createDataFrame([(7, 10), (8, 12)], "card_id int, disp_id int")
    loans = spark.createDataFrame([(50, 100), (51, 101)], "loan_id int, account_id int")
    got = {tuple(r) for r in marts.client_product_summary(clients, disps, accounts, cards, loans).collect()}
    assert got == {(1, 1, 1, 2, 1), (2, 0, 0, 0, 0)}
