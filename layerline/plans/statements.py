"""Account statements at the interval each account asked for.

Transactions are first summed per account and period. An opening balance is the
closing balance of the statement before. Statements are numbered in blocks of
one month, and each block takes over the balance that the month before ended
with, so an account with very many statements doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions.dates import yymmdd_to_date
from layerline.sources.landing import read_table
from layerline.sources.staging import staged


def account_statements(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account and period with transactions.

    Weekly statements run from Monday to Sunday; ``after_transaction`` gives each
    transaction its own; all other accounts, unknown ones too, get calendar months.
    """
    interval = F.lower(F.trim("frequency"))
    day, each = F.col("day"), F.col("interval") == "after_transaction"
    weekly = F.col("interval") == "weekly"
    week = F.date_trunc("week", day).cast("date")
    kind, amount = F.lower(F.trim("type")), F.when(~F.isnan("amount"), F.col("amount"))
    dated = records.join(accounts.select("account_id", interval.alias("interval")), "account_id", "left").withColumn(
        "day", yymmdd_to_date(F.col("date")))
    periods = dated.groupBy(
        "account_id",
        F.when(each, day).when(weekly, week).otherwise(F.trunc(day, "month")).alias("period_start"),
        F.when(each, day).when(weekly, F.date_add(week, 6)).otherwise(F.last_day(day)).alias("period_end"),
        F.when(each, F.col("trans_id")).alias("single"),
    ).agg(
        F.max(F.struct("day", "trans_id", "balance")).alias("last"),
        F.coalesce(F.sum(F.when(kind == "credit", amount)), F.lit(0.0)).alias("credits"),
        F.coalesce(F.sum(F.when(kind.isin("debit", "cash_debit"), amount)), F.lit(0.0)).alias("debits"),
        F.count(F.lit(1)).alias("transactions"),
    )
    periods = staged(periods.withColumn("month", F.trunc("period_start", "month")), "statements")
    months = periods.groupBy("account_id", "month").agg(F.max("last").alias("end"))
    carried = months.select("account_id", "month", F.lag("end.balance").over(
        Window.partitionBy("account_id").orderBy("month")).alias("carried"))
    order = Window.partitionBy("account_id", "month").orderBy("last")
    first = F.row_number().over(order) == 1
    return periods.join(carried, ["account_id", "month"]).select(
        "account_id", F.col("last.trans_id").alias("last_trans_id"), "period_start", "period_end",
        F.when(first, F.col("carried")).otherwise(F.lag("last.balance").over(order)).alias("opening_balance"),
        "credits", "debits", F.col("last.balance").alias("closing_balance"), "transactions")


def account_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements of all accounts from the transaction file."""
    return account_statements(read_table(spark, source_dir, "trans_records"), read_table(spark, source_dir, "accounts"))


# DuckDB SQL for the statements over the landing tables.
ACCOUNT_STATEMENTS_SQL = """
WITH dated AS (
    SELECT t.*, make_date(1900 + date // 10000, date // 100 % 100, date % 100) AS day, lower(trim(frequency)) AS every,
           lag(balance) OVER (PARTITION BY account_id ORDER BY t.date, trans_id) AS before, lower(trim(type)) AS kind
    FROM trans_records t LEFT JOIN (SELECT account_id, frequency FROM accounts) USING (account_id)
), placed AS (
    SELECT *, CASE every WHEN 'after_transaction' THEN day WHEN 'weekly' THEN date_trunc('week', day)::DATE
                         ELSE date_trunc('month', day)::DATE END AS period_start,
           CASE every WHEN 'after_transaction' THEN trans_id END AS single
    FROM dated
)
SELECT account_id, arg_max(trans_id, (day, trans_id)) AS last_trans_id, period_start,
       CASE any_value(every) WHEN 'after_transaction' THEN period_start WHEN 'weekly' THEN period_start + 6
                             ELSE last_day(period_start) END AS period_end,
       first(before ORDER BY day, trans_id) AS opening_balance,
       coalesce(sum(amount) FILTER (kind = 'credit' AND NOT isnan(amount)), 0) AS credits,
       coalesce(sum(amount) FILTER (kind IN ('debit', 'cash_debit') AND NOT isnan(amount)), 0) AS debits,
       last(balance ORDER BY day, trans_id) AS closing_balance, count(*) AS transactions
FROM placed GROUP BY account_id, period_start, single
"""
