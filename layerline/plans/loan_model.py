"""Loan default model: predict from an account's history whether its loan ends badly.

A loan ends badly when its status is ``B`` (repaid with a loss) or ``D``
(running in arrears). Features come from the account's booked transactions
*before* the loan date (so the outcome cannot leak into them) and from the loan
terms. Feature building is one join of transactions to loans on account and
one aggregation per loan; training and scoring use Spark ML (standardised
logistic regression with class weights, since bad loans are rare).

Loans are split into training and held-out sets by a hash of the loan id, so
the split is stable across runs and scales without sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.functions.dates import yymmdd_to_date
from layerline.operators.joins import broadcast_if_small
from layerline.plans.analytics import settled_transactions
from layerline.plans.silver import SilverFrames

BAD_STATUSES = ("B", "D")
HOLDOUT_BUCKETS = 5  # one bucket in five is held out

FEATURES = [
    "amount", "duration", "payments", "tx_count", "has_history", "balance_mean", "balance_min", "balance_max",
    "balance_last", "credit_sum", "debit_sum", "cash_share", "negative_share",
]


def loan_features(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per loan: id, account, status, label, split and the numeric features."""
    ln = loans.select(
        "loan_id", "account_id", "status",
        yymmdd_to_date(F.col("date")).alias("loan_date"),
        F.col("amount").cast("double").alias("amount"),
        F.col("duration").cast("double").alias("duration"),
        F.col("payments").cast("double").alias("payments"),
    )
    tx = settled_transactions(transactions, "type").select(
        "account_id", F.col("date").alias("tx_date"), "trans_id",
        F.col("balance").cast("double").alias("balance"), F.col("amount").cast("double").alias("tx_amount"),
        F.lower(F.trim("type")).alias("kind"),
    )
    history = tx.join(broadcast_if_small(ln.select("loan_id", "account_id", "loan_date")), "account_id").where(
        F.col("tx_date") < F.col("loan_date")
    )
    agg = history.groupBy("loan_id").agg(
        F.count("trans_id").cast("double").alias("tx_count"),
        F.avg("balance").alias("balance_mean"),
        F.min("balance").alias("balance_min"),
        F.max("balance").alias("balance_max"),
        F.max(F.struct("tx_date", "trans_id", "balance")).getField("balance").alias("balance_last"),
        F.sum(F.when(F.col("kind") == "credit", F.col("tx_amount"))).alias("credit_sum"),
        F.sum(F.when(F.col("kind").isin("debit", "cash_debit"), F.col("tx_amount"))).alias("debit_sum"),
        F.avg((F.col("kind") == "cash_debit").cast("double")).alias("cash_share"),
        F.avg((F.col("balance") < 0).cast("double")).alias("negative_share"),
    )
    out = ln.join(agg, "loan_id", "left").withColumn(
        "has_history", F.col("tx_count").isNotNull().cast("double")
    )
    filled = out.fillna(0.0, subset=[c for c in FEATURES if c not in ("amount", "duration", "payments")])
    return filled.select(
        "loan_id", "account_id", "status",
        F.col("status").isin(*BAD_STATUSES).cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("loan_id"), F.lit(HOLDOUT_BUCKETS)) == 0, F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )


def _with_weights(df: DataFrame) -> DataFrame:
    """Weight each class by the inverse of its share so rare bad loans count as much as good ones."""
    share = df.groupBy().agg(F.avg("label").alias("p")).collect()[0]["p"] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    return df.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
    )


def default_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100,
                           regParam=0.05, elasticNetParam=0.0),
    ])


def train(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training split."""
    return default_pipeline().fit(_with_weights(features.where(F.col("split") == "train")))


def held_out_auc(model: PipelineModel, features: DataFrame) -> float | None:
    """Area under ROC on the held-out split; None when it lacks one of the classes."""
    test_df = features.where(F.col("split") == "test")
    if test_df.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test_df))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per loan: probability that it ends badly and the predicted class."""
    scored = model.transform(features)
    return scored.select(
        "loan_id", "account_id", "status", F.col("label").cast("int").alias("label"), "split",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def loan_default_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the loans of ``source_dir`` and score every loan, held-out ones included."""
    s = SilverFrames(spark, source_dir)
    features = loan_features(s.table("loans"), s.table("transactions")).checkpoint()
    return score(train(features), features)
