"""Average daily balances, the base for interest.

A balance holds from its day until the account's next one. Each such stretch is
cut at month ends and weighted with its days, so days without transactions count
without a row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.functions.dates import yymmdd_to_date
from layerline.sources.landing import read_table


def account_average_balance(records: DataFrame) -> DataFrame:
    """One row per account and calendar month, from its first transaction to the last month of any account.

    Rows without a balance or a date are left out. The last month counts to its end.
    """
    dated = records.select("account_id", "trans_id", "balance", yymmdd_to_date(F.col("date")).alias("day")).where(
        F.col("day").isNotNull() & F.col("balance").isNotNull())
    end = dated.agg(F.date_add(F.last_day(F.max("day")), 1)).first()[0]
    valid = dated.where(~F.isnan("balance"))
    # At most one row per account and day goes on, however busy the account is.
    closing = valid.groupBy("account_id", "day").agg(F.max(F.struct("trans_id", "balance"))["balance"].alias("balance"))
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    stretches = closing.withColumn("until", F.coalesce(following, F.lit(end).cast("date")))
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.date_diff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    return stretches.select("*", F.explode(months).alias("month")).withColumn("days", days).groupBy("account_id", "month").agg(
        F.sum("days").cast("int").alias("days"),
        (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("average_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("days_overdrawn"))


def account_average_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily balance per account and calendar month."""
    return account_average_balance(read_table(spark, source_dir, "trans_records"))


# DuckDB SQL for the same figures, day by day.
ACCOUNT_AVERAGE_BALANCE_SQL = """
WITH dated AS (
    SELECT account_id, trans_id, balance, make_date(1900 + date // 10000, (date // 100) % 100, date % 100) AS day,
           lower(CAST(balance AS VARCHAR)) IN ('nan', '-nan') AS missing
    FROM trans_records
), closing AS (
    SELECT account_id, day, arg_max(balance, trans_id) AS balance FROM dated WHERE NOT missing GROUP BY ALL
), calendar AS (
    SELECT account_id, unnest(generate_series(min(day), (SELECT last_day(max(day)) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM closing GROUP BY account_id
), daily AS (
    SELECT account_id, calendar.day, closing.balance FROM calendar ASOF JOIN closing USING (account_id, day)
)
SELECT account_id, date_trunc('month', day)::DATE AS month, count(*)::INT AS days, avg(balance) AS average_balance,
       count(*) FILTER (WHERE balance < 0)::INT AS days_overdrawn
FROM daily GROUP BY ALL
"""
