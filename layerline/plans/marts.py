"""Dimensions and facts around accounts: who owns them, where they are, what they hold.

Shared building block: ``account_profile`` — one row per account with its
district and owner, built from one aggregate over dispositions and one join on
account id. It is written once, and facts join it on account id. With a plain
scan on that side, adaptive execution can split the partition of a hot account
(the bank's clearing account carries a tenth of all transactions). District and region come from the district table, broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.dates import yymmdd_to_date
from layerline.operators.joins import broadcast_if_small
from layerline.plans.silver import SilverFrames
from layerline.sources.staging import staged


def account_dispositions(disps: DataFrame) -> DataFrame:
    """Per account: smallest owner client id and number of distinct dispositions."""
    return disps.groupBy("account_id").agg(
        F.min(F.when(F.col("type") == "owner", F.col("client_id"))).alias("owner_client_id"),
        F.count_distinct("disp_id").alias("dispositions"),
    )


def account_owners(disps: DataFrame) -> DataFrame:
    """Per account: the smallest client id among its dispositions of type exactly ``owner``."""
    return (
        disps.where(F.col("type") == "owner")
        .groupBy("account_id")
        .agg(F.min("client_id").alias("owner_client_id"))
    )


def account_profile(accounts: DataFrame, disps: DataFrame) -> DataFrame:
    """One row per account id: ``account_id, district_id, owner_client_id``.

    Accounts that only dispositions name have an owner but no district.
    """
    known = accounts.where(F.col("account_id").isNotNull()).select("account_id", "district_id")
    return staged(known.join(account_owners(disps), "account_id", "full"), "account-profile")


def district_regions(districts: DataFrame) -> DataFrame:
    return broadcast_if_small(districts.select("district_id", "district_name", "region"))


def dim_accounts(accounts: DataFrame, disps: DataFrame, districts: DataFrame) -> DataFrame:
    a = accounts.select("account_id", "district_id", "frequency", F.col("date").alias("opened"))
    return (
        a.join(district_regions(districts), "district_id", "left")
        .join(account_dispositions(disps), "account_id", "left")
        .select(
            "account_id", "district_id", "frequency", "opened", "district_name", "region", "owner_client_id",
            F.coalesce(F.col("dispositions"), F.lit(0)).alias("dispositions"),
        )
    )


def dim_cards(cards: DataFrame, disps: DataFrame) -> DataFrame:
    d = disps.select("disp_id", "client_id", "account_id", F.col("type").alias("disposition_type"))
    # Repeated disposition rows count once: one row per disp_id, chosen deterministically.
    one = d.groupBy("disp_id").agg(F.min(F.struct("client_id", "account_id", "disposition_type")).alias("d"))
    one = one.select("disp_id", "d.client_id", "d.account_id", "d.disposition_type")
    return cards.join(one, "disp_id", "left").select(
        "card_id", "type", yymmdd_to_date(F.substring("issued", 1, 6)).alias("issued_date"),
        "disp_id", "client_id", "account_id", "disposition_type",
    )


def fact_transactions(transactions: DataFrame, accounts: DataFrame, disps: DataFrame) -> DataFrame:
    """Ingested transactions with their account's district and owner.

    NULL trans ids are dropped and exact repeats count once (a distinct over all
    columns, which spreads a hot account's rows over many tasks); differing rows
    of one trans id are all kept.
    """
    tx = transactions.where(F.col("trans_id").isNotNull()).distinct()
    return tx.join(account_profile(accounts, disps), "account_id", "left").select(
        *transactions.columns, "district_id", "owner_client_id"
    )


def fact_loans(loans: DataFrame, accounts: DataFrame, disps: DataFrame, districts: DataFrame) -> DataFrame:
    regions = broadcast_if_small(districts.select("district_id", "region"))
    return (
        loans.join(account_profile(accounts, disps), "account_id", "left")
        .join(regions, "district_id", "left")
        .select(*loans.columns, "district_id", "region", "owner_client_id")
    )


def fact_payment_orders(orders: DataFrame, accounts: DataFrame, disps: DataFrame) -> DataFrame:
    return orders.join(account_profile(accounts, disps), "account_id", "left").select(
        *orders.columns, "district_id", "owner_client_id"
    )


def client_product_summary(clients: DataFrame, disps: DataFrame, accounts: DataFrame, cards: DataFrame,
                           loans: DataFrame) -> DataFrame:
    """Per client: distinct owned and authorized accounts, cards and loans (zero when none).

    Accounts count only when they exist in silver accounts; loans count on
    accounts the client owns by that rule. Each count is an aggregate keyed by
    client, then one left join per count onto the clients.
    """
    known = accounts.select("account_id").distinct()
    d = disps.select("disp_id", "client_id", "account_id", "type")
    linked = d.join(known, "account_id", "left_semi")
    account_counts = linked.groupBy("client_id").agg(
        F.count_distinct(F.when(F.col("type") == "owner", F.col("account_id"))).alias("accounts_owned"),
        F.count_distinct(F.when(F.col("type") == "authorized", F.col("account_id"))).alias("accounts_authorized"),
    )
    card_counts = (
        cards.select("card_id", "disp_id")
        .join(d.select("disp_id", "client_id").distinct(), "disp_id")
        .groupBy("client_id")
        .agg(F.count_distinct("card_id").alias("cards"))
    )
    owned = linked.where(F.col("type") == "owner").select("client_id", "account_id").distinct()
    loan_counts = (
        loans.select("loan_id", "account_id")
        .join(owned, "account_id")
        .groupBy("client_id")
        .agg(F.count_distinct("loan_id").alias("loans"))
    )
    out = (
        clients.select("client_id")
        .join(account_counts, "client_id", "left")
        .join(card_counts, "client_id", "left")
        .join(loan_counts, "client_id", "left")
    )
    return out.select(
        "client_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("accounts_owned", "accounts_authorized", "cards", "loans")],
    )


# ---------------------------------------------------------------------------
# Jobs over the landing data in ``source_dir`` (silver frames derived lazily)
# ---------------------------------------------------------------------------


def dim_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension: district, region, owner and number of dispositions per account."""
    s = SilverFrames(spark, source_dir)
    return dim_accounts(s.table("accounts"), s.table("disps"), s.table("districts"))


def dim_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card dimension: issue date, holder, account and disposition type per card."""
    s = SilverFrames(spark, source_dir)
    return dim_cards(s.table("cards"), s.table("disps"))


def fact_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact: ingested transactions with their account's district and owner."""
    s = SilverFrames(spark, source_dir)
    return fact_transactions(s.table("transactions"), s.table("accounts"), s.table("disps"))


def fact_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan fact: loans with their account's district, region and owner."""
    s = SilverFrames(spark, source_dir)
    return fact_loans(s.table("loans"), s.table("accounts"), s.table("disps"), s.table("districts"))


def fact_payment_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standing order fact: payment orders with their account's district and owner."""
    s = SilverFrames(spark, source_dir)
    return fact_payment_orders(s.table("orders"), s.table("accounts"), s.table("disps"))


def client_product_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owned and authorized accounts, cards and loans per client."""
    s = SilverFrames(spark, source_dir)
    return client_product_summary(s.table("clients"), s.table("disps"), s.table("accounts"), s.table("cards"),
                                  s.table("loans"))


# ---------------------------------------------------------------------------
# DuckDB SQL over the landing views, stating each result; used by the tests.
# ---------------------------------------------------------------------------


def _with_silver() -> str:
    from layerline.plans.silver import (
        SILVER_ACCOUNTS_SQL,
        SILVER_CARDS_SQL,
        SILVER_CLIENTS_SQL,
        SILVER_DISPS_SQL,
        SILVER_DISTRICTS_SQL,
        SILVER_LOANS_SQL,
        SILVER_ORDERS_SQL,
        SILVER_TRANSACTIONS_SQL,
    )

    return (
        f"WITH s_clients AS ({SILVER_CLIENTS_SQL}), s_disps AS ({SILVER_DISPS_SQL}), "
        f"s_accounts AS ({SILVER_ACCOUNTS_SQL}), s_districts AS ({SILVER_DISTRICTS_SQL}), "
        f"s_cards AS ({SILVER_CARDS_SQL}), s_loans AS ({SILVER_LOANS_SQL}), s_orders AS ({SILVER_ORDERS_SQL}), "
        f"s_transactions AS ({SILVER_TRANSACTIONS_SQL}), "
        "owners AS (SELECT account_id, min(client_id) AS owner_client_id FROM s_disps WHERE type = 'owner' "
        "GROUP BY account_id), "
        "profile AS (SELECT a.account_id, a.district_id, o.owner_client_id FROM s_accounts a "
        "LEFT JOIN owners o ON a.account_id = o.account_id)"
    )


# Common table expressions: every silver table and the account profile, in DuckDB SQL.
SILVER_CTES_SQL = _with_silver()

DIM_ACCOUNTS_SQL = SILVER_CTES_SQL + """
SELECT a.account_id, a.district_id, a.frequency, a.date AS opened, d.district_name, d.region, o.owner_client_id,
       (SELECT count(DISTINCT disp_id) FROM s_disps x WHERE x.account_id = a.account_id) AS dispositions
FROM s_accounts a LEFT JOIN s_districts d ON a.district_id = d.district_id
LEFT JOIN owners o ON a.account_id = o.account_id
"""

DIM_CARDS_SQL = SILVER_CTES_SQL + """
SELECT c.card_id, c.type,
       TRY_CAST(printf('%04d-%s-%s', 1900 + CAST(substr(c.issued, 1, 2) AS INTEGER), substr(c.issued, 3, 2),
                       substr(c.issued, 5, 2)) AS DATE) AS issued_date,
       c.disp_id, d.client_id, d.account_id, d.type AS disposition_type
FROM s_cards c LEFT JOIN (SELECT DISTINCT * FROM s_disps) d ON c.disp_id = d.disp_id
"""

FACT_TRANSACTIONS_SQL = SILVER_CTES_SQL + """
SELECT t.*, p.district_id, p.owner_client_id
FROM (SELECT DISTINCT * FROM s_transactions WHERE trans_id IS NOT NULL) t
LEFT JOIN profile p ON t.account_id = p.account_id
"""

FACT_LOANS_SQL = SILVER_CTES_SQL + """
SELECT l.*, p.district_id, d.region, p.owner_client_id
FROM s_loans l LEFT JOIN profile p ON l.account_id = p.account_id
LEFT JOIN s_districts d ON p.district_id = d.district_id
"""

FACT_PAYMENT_ORDERS_SQL = SILVER_CTES_SQL + """
SELECT o.*, p.district_id, p.owner_client_id
FROM s_orders o LEFT JOIN profile p ON o.account_id = p.account_id
"""

CLIENT_PRODUCT_SUMMARY_SQL = SILVER_CTES_SQL + """,
linked AS (SELECT * FROM s_disps WHERE account_id IN (SELECT account_id FROM s_accounts))
SELECT c.client_id,
       (SELECT count(DISTINCT account_id) FROM linked l WHERE l.client_id = c.client_id AND l.type = 'owner')
           AS accounts_owned,
       (SELECT count(DISTINCT account_id) FROM linked l WHERE l.client_id = c.client_id AND l.type = 'authorized')
           AS accounts_authorized,
       (SELECT count(DISTINCT k.card_id) FROM s_cards k JOIN s_disps x ON k.disp_id = x.disp_id
         WHERE x.client_id = c.client_id) AS cards,
       (SELECT count(DISTINCT n.loan_id) FROM s_loans n JOIN linked l ON n.account_id = l.account_id
         WHERE l.client_id = c.client_id AND l.type = 'owner') AS loans
FROM s_clients c
"""
