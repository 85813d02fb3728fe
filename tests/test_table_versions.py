"""What a merge, an append or a refresh writes, and what it leaves alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from layerline.plans.silver import SilverLoader
from layerline.sources.catalog import Lakehouse
from layerline.sources.landing import read_table
from tests.support import assert_same_rows


def _files(df):
    """Data files by partition folder."""
    found = {}
    for path in df.inputFiles():
        found.setdefault(path.rsplit("/", 2)[-2], set()).add(path)
    return found


def test_a_merge_rewrites_only_the_partitions_it_changes(spark):
    """Accounts made up for the test: one moves, one changes in place, one is new, one has no key."""
    loader = SilverLoader(spark, database="merge_tests", partition_by={"accounts": ["frequency"]})
    kinds = ["monthly", "weekly", "it's 50%/day", None, "daily", "alone"]
    schema = "account_id long, district_id long, frequency string, date long"
    old = [(n, 1, kinds[n % 5], 930101) for n in range(50)] + [(99, 1, "alone", 930101)]
    loader.refresh_or_raise("accounts", spark.createDataFrame(old, schema))
    table = Lakehouse(spark).qualified("merge_tests", "accounts")
    before = _files(spark.table(table))
    batch = [(99, 2, "monthly", 940101), (2, 2, "it's 50%/day", 940101), (100, 2, None, 940101), (None, 2, "new", 940101)]
    result = loader.upsert("accounts", spark.createDataFrame(batch, schema))
    assert (result.status, result.updated, result.inserted, result.retained, result.rows_after) == ("loaded", 2, 2, 49, 53)
    assert_same_rows(loader.table("accounts"), [r for r in old if r[0] not in (99, 2)] + batch)
    after = _files(spark.table(table))
    assert {folder for folder in before if before[folder] == after.get(folder)} == {"frequency=weekly", "frequency=daily"}
    assert "frequency=alone" not in after


def test_a_merge_into_partitions_of_two_columns(spark):
    loader = SilverLoader(spark, database="merge_tests", partition_by={"loans": ["status", "duration"]})
    schema = "loan_id long, account_id long, date long, amount long, duration long, payments double, status string"
    old = [(n, n, 930101, 100, 12 * (n % 3), 1.0, "ABC"[n % 2]) for n in range(30)]
    loader.refresh_or_raise("loans", spark.createDataFrame(old, schema))
    table = Lakehouse(spark).qualified("merge_tests", "loans")
    before = set(spark.table(table).inputFiles())
    batch = [(0, 0, 930101, 100, 12, 1.0, "B"), (77, 0, 930101, 100, 60, 1.0, "C")]
    assert loader.upsert("loans", spark.createDataFrame(batch, schema)).status == "loaded"
    assert_same_rows(loader.table("loans"), old[1:] + batch)
    gone = {path.split("/loans/")[1].split("/", 1)[1].rsplit("/", 1)[0] for path in before - set(spark.table(table).inputFiles())}
    assert gone == {"status=A/duration=0", "status=B/duration=12"}


def test_a_failed_merge_changes_nothing(spark, sf001):
    loader = SilverLoader(spark, database="merge_tests", partition_by={"orders": ["bank_to"]})
    orders = read_table(spark, sf001, "payment_orders")
    before = [tuple(r) for r in loader.refresh_or_raise("payment_orders", orders).collect()]
    too_long = orders.limit(3).withColumn("k_symbol", F.repeat(F.lit("x"), 1024))
    assert loader.upsert("payment_orders", too_long).status == "failed"
    assert_same_rows(loader.table("orders"), before)


def test_a_refreshed_table_keeps_a_stated_number_of_versions(spark, tmp_path):
    rows = spark.range(5)
    every, two = Lakehouse(spark, str(tmp_path / "every")), Lakehouse(spark, str(tmp_path / "two"), keep_versions=2)
    for lake, kept in ((every, 4), (two, 2)):
        lake.drop("version_tests", "numbers")
        for _ in range(4):
            lake.publish(rows, "version_tests", "numbers")
        assert len(os.listdir(f"{lake.root}/version_tests.db/numbers")) == kept
        assert lake.read("version_tests", "numbers").count() == 5
    # What another run has written stays.
    Lakehouse(spark, two.root, keep_versions=1).publish(rows, "version_tests", "numbers")
    assert len(os.listdir(f"{two.root}/version_tests.db/numbers")) == 3
