"""Stream jobs against DuckDB statements, plus the exactly-once laws."""

from __future__ import annotations

import json
import math

import pytest

from layerline.streaming import jobs
from tests.support import assert_same_rows, schema_of

TX_SCHEMA = [
    ("trans_id", "bigint"), ("account_id", "string"), ("date", "date"), ("type", "string"), ("operation", "string"),
    ("amount", "double"), ("balance", "double"), ("k_symbol", "string"), ("bank", "string"), ("account", "bigint"),
]

CASES = [
    ("stream_ingest_transactions", jobs.STREAM_INGEST_TRANSACTIONS_SQL),
    ("stream_corrupt_quarantine", jobs.STREAM_CORRUPT_QUARANTINE_SQL),
    ("stream_dedup_transactions", jobs.STREAM_DEDUP_TRANSACTIONS_SQL),
    ("stream_upsert_silver_transactions", jobs.STREAM_UPSERT_SILVER_TRANSACTIONS_SQL),
    ("stream_hourly_volume", jobs.STREAM_HOURLY_VOLUME_SQL),
    ("stream_account_latest_balance", jobs.STREAM_ACCOUNT_LATEST_BALANCE_SQL),
    ("head_transactions", jobs.HEAD_TRANSACTIONS_SQL),
    ("transactions_file_to_landing", jobs.TRANSACTIONS_FILE_TO_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, odd, duck_odd, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, odd), duck_odd.execute(sql).fetchall())


def test_ingest_schema_and_rerun_adds_nothing(spark, sf001):
    first = jobs.stream_ingest_transactions(spark, sf001)
    assert schema_of(first) == TX_SCHEMA
    n = first.count()
    again = jobs.stream_ingest_transactions(spark, sf001)
    assert again.count() == n == spark.read.parquet(f"{sf001}/trans_messages.parquet").count()


def test_file_to_landing_rerun_adds_nothing(spark, sf001):
    n = jobs.transactions_file_to_landing(spark, sf001).count()
    assert jobs.transactions_file_to_landing(spark, sf001).count() == n


def test_publish_round_trip(spark, sf01):
    import pyarrow.parquet as pq

    got = {r.trans_id: json.loads(r.value) for r in jobs.publish_transactions(spark, sf01).collect()}
    rows = pq.read_table(f"{sf01}/trans_records.parquet").to_pylist()
    assert len(got) == len(rows)
    keys = ["trans_id", "account_id", "date", "type", "operation", "amount", "balance", "k_symbol", "bank", "account"]
    for r in rows:
        msg = got[r["trans_id"]]
        assert sorted(msg) == sorted(keys)
        d = r["date"]
        assert msg["date"] == f"{1900 + d // 10000:04d}-{d // 100 % 100:02d}-{d % 100:02d}"
        for k in ("amount", "balance"):
            v = r[k]
            assert msg[k] == (None if v is None or math.isnan(v) else v)
        acc = r["account"]
        assert msg["account"] == (None if acc is None or math.isnan(acc) else int(acc))
        assert isinstance(msg["trans_id"], int) and msg["account_id"] == r["account_id"]
        for k in ("type", "operation", "k_symbol", "bank"):
            assert msg[k] == r[k]


def test_hourly_counts_every_message(spark, odd):
    df = jobs.stream_hourly_volume(spark, odd)
    assert schema_of(df) == [("window_start", "timestamp"), ("messages", "bigint"), ("parsed", "bigint"),
                             ("amount_sum", "double")]
    total = df.agg({"messages": "sum"}).collect()[0][0]
    assert total == spark.read.parquet(f"{odd}/trans_messages.parquet").count()


def test_is_json_object(spark):
    from pyspark.sql import functions as F

    from layerline.functions.json_codec import is_json_object

    # made-up message texts, including broken ones
    texts = ['{"a": 1}', '{"a": ', "heartbeat", "", None, "[1, 2]", '"x"', ' {"b": [1]} ']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        is_json_object(F.col("t"))).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_parse_keeps_corrupt_text_on_request(spark):
    from layerline.streaming.ingest import parse_transactions

    # made-up message values: one good, one cut off, one not JSON, one missing
    values = ['{"trans_id": 7, "account_id": 968, "date": 930101}', '{"trans_id": 8, "amo', "heartbeat", None]
    messages = spark.createDataFrame([(v.encode() if v else None,) for v in values], "value binary")
    rows = parse_transactions(messages, corrupt_column="_corrupt_record").collect()
    assert [(r.trans_id, r.account_id, r.date, r._corrupt_record) for r in rows] == [
        (7, "968", None, None), (None, None, None, '{"trans_id": 8, "amo'), (None, None, None, "heartbeat"),
        (None, None, None, None),
    ]
