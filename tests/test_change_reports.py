"""Change feeds, alerts, schema drift and average balances, against DuckDB and across restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from layerline.operators.changes import row_changes
from layerline.plans import interest_base, loan_feed
from layerline.sources.catalog import Lakehouse
from layerline.sources.landing import read_table
from layerline.sources.messages import Topic
from layerline.streaming import alerts, drift
from tests.support import assert_same_rows


@pytest.mark.parametrize(("job", "sql"), [
    (loan_feed.loan_change_feed, loan_feed.LOAN_CHANGE_FEED_SQL),
    (interest_base.account_average_balance_job, interest_base.ACCOUNT_AVERAGE_BALANCE_SQL),
    (drift.stream_schema_drift, drift.STREAM_SCHEMA_DRIFT_SQL),
    (alerts.stream_overdraft_alerts, alerts.STREAM_OVERDRAFT_ALERTS_SQL),
])
def test_reports_equal_their_sql(spark, sf01, duck01, odd, duck_odd, job, sql):
    for folder, duck in ((sf01, duck01), (odd, duck_odd)):
        expected = duck.execute(sql).fetchall()
        for _ in range(2):
            assert_same_rows(job(spark, folder), expected)


def test_changes_between_versions(spark):
    schema = "id long, a string, b long"
    before = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "z", None), (9, "gone", 0)], schema)
    after = spark.createDataFrame([(1, "x", 1), (2, None, 5), (3, None, 7), (4, "new", None)], schema)
    assert sorted(tuple(r) for r in row_changes(before, after, ["id"]).collect()) == [
        (2, "update", ["b"], None, 5), (3, "update", ["a", "b"], None, 7), (4, "insert", [], "new", None)]


def test_changes_are_sent_once_and_none_is_lost(spark, tmp_path):
    """Rows made up for the test; one merge is not reported, as if the run had been lost after it."""
    lake, topic = Lakehouse(spark), Topic.files(str(tmp_path / "feed"), name="feed")
    lake.drop("feed_tests", "things")

    def publish(*rows):
        lake.publish(spark.createDataFrame(rows, "id long, a string"), "feed_tests", "things")
        return lake.location("feed_tests", "things")

    first = publish((1, "x"))
    publish((1, "x"), (2, "y"))
    assert loan_feed.publish_changes(lake, "feed_tests", "things", ["id"], topic, first) == 1
    assert loan_feed.publish_changes(lake, "feed_tests", "things", ["id"], topic, first) == 0
    publish((1, "z"), (2, "y"))
    publish((1, "z"), (2, "y"), (3, None))
    assert loan_feed.publish_changes(lake, "feed_tests", "things", ["id"], topic, first) == 2
    messages = topic.read_batch(spark).orderBy("offset").collect()
    assert len({(r["partition"], r["offset"]) for r in messages}) == 3
    assert sorted(json.loads(r["value"])["id"] for r in messages) == [1, 2, 3]
    assert {"id": 3, "change": "insert", "changed": [], "a": None} in [json.loads(r["value"]) for r in messages]


def test_alerts_go_out_once_over_many_micro_batches(spark, odd, tmp_path):
    messages, folder = read_table(spark, odd, "trans_messages"), str(tmp_path / "topic")
    disps = read_table(spark, odd, "disps")
    for _ in range(2):  # everything is sent a second time
        for number in range(3):
            messages.where(F.pmod("offset", F.lit(3)) == number).coalesce(1).write.mode("append").parquet(folder)
        found = alerts.alert_overdrafts(spark, Topic.files(folder, maxFilesPerTrigger="1"), disps, str(tmp_path / "out"))
    expected = alerts.stream_overdraft_alerts(spark, odd).select("trans_id")
    assert expected.count() and sorted(map(tuple, found.select("trans_id").collect())) == sorted(map(tuple, expected.collect()))
