"""Status history of loans: which status held from when to when.

A loan has a handful of status reports, so its history is a window over few
rows. Reports that repeat the status before them start no new period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.sources.landing import read_table


def loan_status_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per loan and unbroken run of equal status, numbered from 1 in time order.

    The status in ``loans`` comes first and has no known start. Of several
    reports at one time the greatest status counts.
    """
    reported = updates.groupBy("loan_id", "reported_at").agg(F.max("status").alias("status"))
    first = loans.groupBy("loan_id").agg(F.max("status").alias("status"))
    known = first.select("loan_id", F.lit(None).cast("timestamp").alias("valid_from"), "status").unionByName(
        reported.withColumnRenamed("reported_at", "valid_from"))
    in_time = Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("valid_from"))
    changes = known.withColumn("before", F.lag("status").over(in_time)).where(~F.col("status").eqNullSafe(F.col("before")))
    until = F.lead("valid_from").over(in_time)
    return changes.select("loan_id", F.row_number().over(in_time).alias("version"), "status", "valid_from",
                          until.alias("valid_to"), F.lead("loan_id").over(in_time).isNull().alias("current"))


def loan_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of every loan in the loans and loan updates of ``source_dir``."""
    return loan_status_history(read_table(spark, source_dir, "loans"), read_table(spark, source_dir, "loan_updates"))


# DuckDB SQL for the history over the landing tables.
LOAN_STATUS_HISTORY_SQL = """
WITH known AS (
    SELECT loan_id, NULL::TIMESTAMPTZ AS valid_from, status FROM loans
    UNION ALL SELECT loan_id, reported_at::TIMESTAMPTZ, max(status) FROM loan_updates GROUP BY ALL
), changes AS (
    SELECT * FROM known
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST)
)
SELECT loan_id, row_number() OVER w AS version, status, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(loan_id) OVER w IS NULL AS current
FROM changes WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST)
"""
