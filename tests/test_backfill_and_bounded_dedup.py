"""Restored legacy values, and deduplication with a bounded memory."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from layerline.plans.backfill import legacy_transactions_backfill, restore_rejected_values
from layerline.plans.silver import SilverLoader
from layerline.sources.catalog import Lakehouse
from layerline.sources.landing import read_table
from layerline.sources.messages import MESSAGE_SCHEMA, Topic
from layerline.streaming import jobs
from layerline.streaming.bounded_dedup import dedup_within_horizon
from layerline.streaming.ingest import parse_transactions
from tests.support import assert_same_rows


def test_legacy_dates_and_accounts_come_back(spark, odd):
    before = {r["trans_id"]: r.asDict() for r in jobs.stream_upsert_silver_transactions(spark, odd).collect()}
    latest = {}
    for r in read_table(spark, odd, "trans_messages").orderBy("timestamp", "partition", "offset").collect():
        try:
            value = json.loads(bytes(r["value"] or b""))
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("trans_id"), int):
            latest[value["trans_id"]] = value
    for trans_id, row in before.items():
        sent = latest[trans_id]
        if row["date"] is None and isinstance(sent.get("date"), int):
            try:
                row["date"] = dt.datetime.strptime(f"19{sent['date']:06d}", "%Y%m%d").date()
            except ValueError:
                pass
        if row["account"] is None and isinstance(sent.get("account"), float) and sent["account"].is_integer():
            row["account"] = int(sent["account"])
    for _ in range(2):  # running it again changes nothing
        after = {r["trans_id"]: r.asDict() for r in legacy_transactions_backfill(spark, odd).collect()}
        assert after == before
    assert any(isinstance(v.get("date"), int) for v in latest.values())


def test_restored_values_stay_when_the_stream_runs_again(spark, odd):
    restored = [tuple(r) for r in legacy_transactions_backfill(spark, odd).collect()]
    as_sent = jobs.stream_upsert_silver_transactions(spark, odd)
    assert_same_rows(SilverLoader(spark).table("transactions"), restored)
    assert as_sent.where("date IS NULL").count() > sum(r[2] is None for r in restored)
    assert restore_rejected_values(Lakehouse(spark), "silver_zone", "transactions") == 0


def test_numbers_that_are_no_dates_or_accounts(spark):
    """Values made up for the test."""
    sent = {
        '{"date": 930101, "account": 41403269.0}': (dt.date(1993, 1, 1), 41403269),
        '{"date": 3000000000, "account": 1e12}': (None, None), '{"date": 9301011, "account": 1.5}': (None, None),
        '{"date": 930231, "account": 1e300}': (None, None), '{"date": -1, "account": "5"}': (None, None),
        '{"date": 50101, "account": 12}': (dt.date(1905, 1, 1), None), '{"date": "1993-01-01"}': (None, None),
        '{"date": 930101} x': (None, None), '{"date": "NaN", "account": NaN}': (None, None), "": (None, None),
    }
    messages = spark.createDataFrame([(text.encode(),) for text in sent], "value binary")
    rows = parse_transactions(messages.coalesce(1), keep_rejected=True).select("sent_date", "sent_account").collect()
    assert [tuple(r) for r in rows] == list(sent.values())


def test_an_empty_topic_gives_no_rows(spark, odd, tmp_path):
    read_table(spark, odd, "trans_messages").limit(0).write.parquet(str(tmp_path / "trans_messages.parquet"))
    for job in (legacy_transactions_backfill, jobs.stream_dedup_transactions_bounded, jobs.stream_upsert_silver_transactions):
        assert job(spark, str(tmp_path)).count() == 0


def test_bounded_memory_loses_nothing_and_repeats_far_apart_only(spark, tmp_path):
    """Messages made up for the test: id 1 is sent again after an hour and after 40 days, id 2 arrives very late."""
    start, topic = dt.datetime(2026, 11, 1, 12), str(tmp_path / "topic")
    sends = [[(1, 0), (1, 1), (3, 2)], [(1, 5), (4, 24 * 20)], [(2, 0), (1, 24 * 40), (4, 24 * 21), (None, 24 * 21)]]
    for number, batch in enumerate(sends):
        rows = [(None, json.dumps({"trans_id": i}).encode(), "t", 0, number * 10 + n, start + dt.timedelta(hours=h), 0)
                for n, (i, h) in enumerate(batch)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        out = dedup_within_horizon(spark, Topic.files(topic), str(tmp_path / "sink"))
        again = dedup_within_horizon(spark, Topic.files(topic), str(tmp_path / "sink"))
        assert out.count() == again.count()
    assert Counter(r["trans_id"] for r in out.collect()) == {1: 2, 2: 1, 3: 1, 4: 1}


def test_every_transaction_once_in_one_part_file_at_a_time(spark, odd, tmp_path):
    messages, topic = read_table(spark, odd, "trans_messages"), str(tmp_path / "topic")
    for number in sorted(r[0] for r in messages.select("partition").distinct().collect()):
        messages.where(F.col("partition") == number).coalesce(1).write.mode("append").parquet(topic)
    out = dedup_within_horizon(spark, Topic.files(topic, maxFilesPerTrigger="1"), str(tmp_path / "sink"), 400)
    expected = jobs.stream_dedup_transactions(spark, odd).select("trans_id")
    assert sorted(map(tuple, out.select("trans_id").collect())) == sorted(map(tuple, expected.collect()))
