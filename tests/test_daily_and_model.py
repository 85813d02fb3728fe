"""The daily job end to end, and the loan default model on held-out loans."""

from __future__ import annotations

import pytest

from layerline.plans import daily
from layerline.plans.loan_model import loan_default_model


def test_daily_job_stops_before_gold_on_failure(spark, sf001, monkeypatch):
    from layerline.plans import silver as silver_plan

    real = silver_plan.SilverLoader.refresh

    def failing(self, dataset, df, markers=()):
        if dataset == "cards":
            return silver_plan.LoadResult("cards", "failed", None, "made-up failure for the test")
        return real(self, dataset, df, markers)

    monkeypatch.setattr(silver_plan.SilverLoader, "refresh", failing)
    with pytest.raises(daily.SilverLoadFailed, match="cards"):
        daily.run_daily(spark, sf001)


def test_loan_model_beats_chance_on_held_out_loans(spark):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = loan_default_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert scored.columns == ["loan_id", "account_id", "status", "label", "split", "probability", "prediction"]
    assert scored.count() == scored.select("loan_id").distinct().count() == 680
    test = scored.where("split = 'test'").selectExpr("cast(label as double) label", "probability")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(test)
    assert auc > 0.6
