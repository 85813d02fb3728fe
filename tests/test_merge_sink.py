"""Keyed merge sinks across micro-batches: order of arrival, replays and bucketed rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layerline.sources.catalog import Lakehouse
from layerline.streaming.merge_sink import KeyedMergeSink, range_bucket

SCHEMA = "trans_id long, v string, timestamp timestamp, partition int, offset long"


def _ts(h):
    return dt.datetime(2026, 11, 1, h, 0, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.select("trans_id", "v").collect())


def test_earliest_wins_across_batches_and_replays(spark):
    lake = Lakehouse(spark)
    for bucket in (None, range_bucket("trans_id", 10)):
        table = "earliest_plain" if bucket is None else "earliest_bucketed"
        sink = KeyedMergeSink(lake, "sink_tests", table, ["trans_id"], ["timestamp", "partition", "offset"],
                              keep="earliest", bucket=bucket)
        sink.reset()
        first = spark.createDataFrame([(1, "a", _ts(5), 0, 10), (2, "b", _ts(5), 0, 11), (25, "c", _ts(6), 1, 3)],
                                      SCHEMA)
        # a differing version of id 1 stamped earlier arrives in a later batch; id 2 is re-sent later
        second = spark.createDataFrame([(1, "a-early", _ts(1), 3, 99), (2, "b-late", _ts(9), 0, 500),
                                        (31, "d", _ts(7), 2, 4), (25, "c-tie", _ts(6), 0, 3)], SCHEMA)
        sink(first, 0)
        sink(second, 1)
        sink(second, 1)  # a replayed micro-batch changes nothing
        got = _rows(lake.read("sink_tests", table))
        assert got == [(1, "a-early"), (2, "b"), (25, "c-tie"), (31, "d")], (table, got)


def test_latest_wins_and_untouched_buckets_stay(spark):
    lake = Lakehouse(spark)
    sink = KeyedMergeSink(lake, "sink_tests", "latest_bucketed", ["trans_id"], ["timestamp", "partition", "offset"],
                          keep="latest", bucket=range_bucket("trans_id", 10))
    sink.reset()
    sink(spark.createDataFrame([(i, f"v{i}", _ts(1), 0, i) for i in range(40)], SCHEMA), 0)
    before = {r.trans_id: r.v for r in lake.read("sink_tests", "latest_bucketed").collect()}
    sink(spark.createDataFrame([(3, "new", _ts(2), 0, 100), (4, "old", _ts(0), 0, 101)], SCHEMA), 1)
    after = {r.trans_id: r.v for r in lake.read("sink_tests", "latest_bucketed").collect()}
    assert after == {**before, 3: "new"}
    assert lake.partition_values("sink_tests", "latest_bucketed") == {0, 1, 2, 3}


def test_dedup_stream_over_many_micro_batches(spark, odd, duck_odd, tmp_path):
    from layerline.sources.landing import read_table
    from layerline.sources.messages import Topic
    from layerline.streaming import jobs
    from tests.support import assert_same_rows

    folder = str(tmp_path / "topic")
    messages = read_table(spark, odd, "trans_messages")
    for part in range(4):
        messages.where(f"partition = {part}").write.mode("append").parquet(folder)
    topic = Topic.files(folder, maxFilesPerTrigger="1")
    out = jobs.dedup_transactions(spark, topic, "sink_tests", "dedup_many", str(tmp_path / "ck"))
    assert_same_rows(out, duck_odd.execute(jobs.STREAM_DEDUP_TRANSACTIONS_SQL).fetchall())
    upserted = jobs.latest_transactions(spark, topic, "sink_tests", "upsert_many", str(tmp_path / "ck2"))
    assert_same_rows(upserted, duck_odd.execute(jobs.STREAM_UPSERT_SILVER_TRANSACTIONS_SQL).fetchall())


def test_stream_jobs_on_an_empty_topic(spark, sf001, tmp_path):
    from layerline.sources.landing import read_table
    from layerline.sources.messages import Topic
    from layerline.streaming import jobs

    folder = str(tmp_path / "topic")
    read_table(spark, sf001, "trans_messages").limit(0).write.parquet(folder)
    topic = Topic.files(folder)
    out = jobs.dedup_transactions(spark, topic, "sink_tests", "dedup_empty", str(tmp_path / "ck"))
    assert out.count() == 0 and out.columns[0] == "trans_id"
    upserted = jobs.latest_transactions(spark, topic, "sink_tests", "upsert_empty", str(tmp_path / "ck2"))
    assert upserted.count() == 0 and len(upserted.columns) == 10


def test_bucketed_sink_refuses_a_foreign_table(spark):
    import pytest

    lake = Lakehouse(spark)
    lake.drop("sink_tests", "foreign")
    lake.publish(spark.createDataFrame([(1, "x", _ts(1), 0, 1)], SCHEMA), "sink_tests", "foreign")
    sink = KeyedMergeSink(lake, "sink_tests", "foreign", ["trans_id"], ["timestamp", "partition", "offset"],
                          keep="latest", bucket=range_bucket("trans_id", 10))
    with pytest.raises(ValueError, match="not written by a bucketed merge"):
        sink(spark.createDataFrame([(1, "y", _ts(2), 0, 2)], SCHEMA), 0)
    assert _rows(lake.read("sink_tests", "foreign")) == [(1, "x")]


def test_aggregating_streams_over_time_ordered_micro_batches(spark, odd, duck_odd, tmp_path):
    from pyspark.sql import Window

    from layerline.sources.landing import read_table
    from layerline.sources.messages import Topic
    from layerline.streaming import jobs
    from tests.support import assert_same_rows

    folder = str(tmp_path / "topic")
    messages = read_table(spark, odd, "trans_messages")
    # four time slices, each holding a quarter of every partition, as a broker delivers them
    sliced = messages.withColumn("slice", F.ntile(4).over(Window.partitionBy("partition").orderBy("offset")))
    for q in range(1, 5):
        sliced.where(F.col("slice") == q).drop("slice").coalesce(1).write.mode("append").parquet(folder)
    topic = Topic.files(folder, maxFilesPerTrigger="1")
    hourly = jobs.hourly_volume(spark, topic, "sink_tests", "hourly_many", str(tmp_path / "ck"))
    assert_same_rows(hourly, duck_odd.execute(jobs.STREAM_HOURLY_VOLUME_SQL).fetchall())
    latest = jobs.account_latest_balance(spark, topic, "sink_tests", "latest_many", str(tmp_path / "ck2"))
    assert_same_rows(latest, duck_odd.execute(jobs.STREAM_ACCOUNT_LATEST_BALANCE_SQL).fetchall())
