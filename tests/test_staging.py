"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from layerline.sources.staging import SHUFFLE_CLEANUP, Scratch


def test_a_staged_table_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffle_files():
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}

    earlier, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = Scratch(spark).stage(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    end = time.monotonic() + 20
    while (left := shuffle_files() - earlier) and time.monotonic() < end:  # executors delete them in the background
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert sorted(table.collect()) == [(n, 143 if n < 6 else 142) for n in range(7)]
