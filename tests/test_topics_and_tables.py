"""Topics in any layout, streams that resume, and tables that keep their rows and partitions."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
import pytest

from layerline.functions.json_codec import TRANSACTION_FIELDS, decode_json, is_json_object
from layerline.plans import marts, silver
from layerline.plans.silver import SilverLoader
from layerline.sources.catalog import Lakehouse
from layerline.sources.landing import landing_scan, read_table
from layerline.sources.messages import Topic
from layerline.streaming import jobs
from layerline.streaming.ingest import ingest_transactions
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder_topic(spark, sf001, tmp_path_factory):
    """The landing tables with the topic as a folder of one part file for each topic partition."""
    folder = str(tmp_path_factory.mktemp("source"))
    for name in ("accounts", "districts"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    messages = read_table(spark, sf001, "trans_messages")
    for number in sorted(r[0] for r in messages.select("partition").distinct().collect()):
        messages.where(F.col("partition") == number).coalesce(1).write.mode("append").parquet(
            f"{folder}/trans_messages.parquet")
    return folder


def test_new_part_files_are_picked_up(spark, folder_topic, tmp_path):
    source = str(tmp_path / "source")
    shutil.copytree(folder_topic, source)
    before = jobs.stream_ingest_transactions(spark, source).count()
    read_table(spark, source, "trans_messages").limit(10).write.mode("append").parquet(f"{source}/trans_messages.parquet")
    assert jobs.stream_ingest_transactions(spark, source).count() == before + 10


def test_a_missing_topic_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Topic.files(str(tmp_path / "nothing")).read_stream(spark)


def test_hourly_volume_counts_partitions_that_lag_behind(spark, sf001, folder_topic, tmp_path):
    """One partition after the other, as a stream reads them that takes one file at a time."""
    topic = Topic.files(f"{folder_topic}/trans_messages.parquet", maxFilesPerTrigger="1")
    hourly = jobs.hourly_volume(spark, topic, "sink_tests", "hourly_lagging", str(tmp_path / "checkpoint"))
    messages = read_table(spark, sf001, "trans_messages")
    expected = messages.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).count()
    assert_same_rows(hourly.select("window_start", "messages"), [tuple(r) for r in expected.collect()])


def test_stream_tables_stay_and_resume(spark, folder_topic, tmp_path):
    source = str(tmp_path / "source")
    shutil.copytree(folder_topic, source)
    first = [tuple(r) for r in jobs.stream_upsert_silver_transactions(spark, source).collect()]
    again = jobs.stream_upsert_silver_transactions(spark, source)
    assert again.columns == TRANSACTION_FIELDS
    assert_same_rows(again, first)
    # A refresh of the same table and another merge can follow each other.
    silver.silver_transactions(spark, source)
    assert SilverLoader(spark).table("transactions").columns == TRANSACTION_FIELDS
    assert_same_rows(jobs.stream_upsert_silver_transactions(spark, source), first)


@pytest.mark.parametrize("job", [jobs.stream_hourly_volume, jobs.stream_account_latest_balance])
def test_a_resumed_stream_adds_new_messages_only(spark, folder_topic, tmp_path, job):
    source = str(tmp_path / "source")
    shutil.copytree(folder_topic, source)
    first = [tuple(r) for r in job(spark, source).collect()]
    assert_same_rows(job(spark, source), first)
    runs = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "metadata").load(f"{Lakehouse(spark).root}/checkpoints")
    before = runs.count()
    read_table(spark, source, "trans_messages").limit(10).write.mode("append").parquet(f"{source}/trans_messages.parquet")
    job(spark, source)
    assert runs.count() == before


def test_a_changed_file_is_published_and_landed(spark, sf001, tmp_path):
    source, records = str(tmp_path / "source"), read_table(spark, sf001, "trans_records")
    for rows in (10, 30):
        records.orderBy("trans_id").limit(rows).write.mode("overwrite").parquet(f"{source}/trans_records.parquet")
        spark.catalog.refreshByPath(source)
        assert jobs.transactions_file_to_landing(spark, source).count() == rows
        assert jobs.transactions_file_to_landing(spark, source).count() == rows


@pytest.mark.parametrize(("text", "whole"), [
    # Texts made up for the test; several are broken on purpose.
    ('{"trans_id": 1}', True), ('{"trans_id": 1}\n', True), ('\t{"trans_id": 1} ', True),
    ('{"trans_id": 1, "trans_id": 1}', True), ('{"trans_id": 1}{"trans_id": 2}', False), ('{"trans_id": 1}}', False),
    ('{"trans_id": 1} x', False), ('{"trans_id": 1} x}', False), ('{"trans_id": 1, "a": {"b": 2}', False),
    ('{"trans_id": 1, "a": "}', False), ('[{"trans_id": 1}]', False), ("1", False), ("", False), (None, False),
    ('{"trans_id": 1}] x', False), ('{"trans_id": 1}],[{"trans_id": 2}', False), ('{"trans_id": 1}]', False),
    ('{"trans_id": 1},', False), ('{"trans_id": 1, "a": "] x"}', True),
])
def test_one_json_object_or_nothing(spark, text, whole):
    row = spark.createDataFrame([(text,)], "text string").select(
        is_json_object(F.col("text")), decode_json(F.col("text"))["trans_id"]).first()
    assert tuple(row) == (whole, 1 if whole else None)


def test_scan_of_a_folder_whose_name_repeats_in_its_path(spark, tmp_path):
    folder = tmp_path / "data" / "x" / "data"
    for name in ("accounts.parquet", "loans"):
        spark.range(1).write.parquet(str(folder / name))
    assert sorted(r["name"] for r in landing_scan(spark, str(folder)).collect()) == ["accounts", "loans"]


def test_append_and_upsert_keep_partitions_and_rows(spark, sf001):
    lake = Lakehouse(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    lake.publish(rows, "table_tests", "parted", partition_by=["part"])
    lake.append(rows, "table_tests", "parted")
    assert lake.read("table_tests", "parted").count() == 4

    loader = SilverLoader(spark, database="table_tests", partition_by={"accounts": ["frequency"]})
    accounts = read_table(spark, sf001, "accounts")
    loader.refresh_or_raise("accounts", accounts)
    assert loader.upsert("accounts", accounts.limit(5)).status == "loaded"
    assert lake.partition_columns("table_tests", "accounts") == ["frequency"]
    assert loader.table("accounts").count() == accounts.count()


def test_owner_of_an_account_that_only_dispositions_name(spark):
    accounts = spark.createDataFrame([(1, 7)], "account_id int, district_id int")
    disps = spark.createDataFrame([(1, 2, "owner"), (9, 4, "owner")], "account_id int, client_id int, type string")
    assert_same_rows(marts.account_profile(accounts, disps), [(1, 7, 2), (9, None, 4)])


def test_a_hot_account_is_split_in_fact_joins(spark):
    """With small thresholds and no broadcast, Spark splits the partition that most rows fall into."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        orders = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("order_id"), F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 500).alias("account_id"))
        accounts = spark.range(500).select(F.col("id").alias("account_id"), F.lit(1).alias("district_id"))
        disps = accounts.select("account_id", F.col("account_id").alias("client_id"), F.lit("owner").alias("type"))
        facts = marts.fact_payment_orders(orders, accounts, disps)
        facts.collect()
        assert "skew=true" in facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_any_glob_names_a_topic(spark, sf001, folder_topic):
    rows = read_table(spark, sf001, "trans_messages").count()
    for path in ("trans_messages.parquet/*", "trans_*", "trans_messages.parque[t]", "{trans_messages,other}.parquet", "trans_messages.parquet/"):
        assert Topic.files(f"{folder_topic}/{path}").read_batch(spark).count() == rows, path


def test_files_that_changed_after_they_were_read_are_reported(spark, folder_topic, tmp_path, caplog):
    source = str(tmp_path / "some topic+more")
    shutil.copytree(f"{folder_topic}/trans_messages.parquet", source)
    topic, sink = Topic.files(f"{source}/*"), str(tmp_path / "landing" / "transactions")
    assert [ingest_transactions(spark, topic, sink).rewritten for _ in range(2)] == [[], []]
    changed = sorted(path for path in os.listdir(source) if path.endswith(".parquet"))[0]
    later = time.time() + 60
    os.utime(f"{source}/{changed}", (later, later))
    assert [path.rsplit("/", 1)[1] for path in ingest_transactions(spark, topic, sink).rewritten] == [changed]
    assert changed in caplog.text
