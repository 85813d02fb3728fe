"""Properties and plan shapes: decoding inverts encoding, upserts by renamed keys, restarts, plans."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerline.functions.birth_number import birth_number_dob, birth_number_gender
from layerline.functions.dates import yymmdd_to_date


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(1, 12), st.integers(1, 31), st.booleans()),
                min_size=50, max_size=200))
def test_birth_number_decoding_inverts_encoding(spark, people):
    rows = [(i, yy * 10000 + (mm + (50 if f else 0)) * 100 + dd) for i, (yy, mm, dd, f) in enumerate(people)]
    df = spark.createDataFrame(rows, "i int, n bigint")
    got = {r.i: (r.g, r.d) for r in df.select("i", birth_number_gender(F.col("n")).alias("g"),
                                              birth_number_dob(F.col("n")).alias("d")).collect()}
    for i, (yy, mm, dd, f) in enumerate(people):
        assert got[i] == ("F" if f else "M", f"{yy}-{mm:02d}-{dd:02d}")


def test_yymmdd_dates_take_the_given_century(spark):
    df = spark.createDataFrame([(930705,), (50101,), (991231,), (930230,), (None,)], "d int")
    got = [r[0] for r in df.select(yymmdd_to_date(F.col("d"))).collect()]
    import datetime as dt

    assert got == [dt.date(1993, 7, 5), dt.date(1905, 1, 1), dt.date(1999, 12, 31), None, None]
    cards = spark.createDataFrame([("930621 00:00:00",)], "issued string")
    assert cards.select(yymmdd_to_date(F.substring("issued", 1, 6))).first()[0] == dt.date(1993, 6, 21)


def test_upsert_on_renamed_key(spark, sf01):
    from layerline.plans.silver import SilverLoader
    from layerline.sources.landing import read_table

    loader = SilverLoader(spark)
    landing = read_table(spark, sf01, "districts")
    assert loader.refresh("districts", landing).status == "loaded"
    # made-up batch: district 1 renamed, district 500 new
    batch = landing.where("A1 = 1").withColumn("A2", F.lit("Renamed")).unionByName(
        landing.where("A1 = 2").withColumn("A1", F.lit(500).cast("bigint"))
    )
    result = loader.upsert("districts", batch)
    assert (result.status, result.updated, result.inserted, result.retained) == ("loaded", 1, 1, 76)
    table = {r.district_id: r.district_name for r in loader.table("districts").collect()}
    assert table[1] == "Renamed" and 500 in table and len(table) == 78


def test_create_mapped_table_is_idempotent(spark):
    from layerline.plans.silver import SilverLoader

    loader = SilverLoader(spark, database="created_zone")
    first = loader.create_table("clients")
    assert first.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in first.schema.fields] == [
        ("client_id", "int"), ("district_id", "int"), ("gender", "string"), ("dob", "string")]
    assert loader.lakehouse.create_table("created_zone", "clients", first.schema) is False


def test_restart_adds_only_new_messages(spark, sf001, tmp_path):
    from layerline.sources.landing import read_table
    from layerline.sources.messages import Topic
    from layerline.streaming.ingest import ingest_transactions, read_landed_transactions

    topic = Topic.files(str(tmp_path / "topic"))
    sink = str(tmp_path / "landing" / "transactions")
    messages = read_table(spark, sf001, "trans_messages")
    messages.where("offset % 2 = 0").write.parquet(topic.folder)
    ingest_transactions(spark, topic, sink)
    first = read_landed_transactions(spark, sink).count()
    messages.where("offset % 2 = 1").write.mode("append").parquet(topic.folder)
    ingest_transactions(spark, topic, sink)
    ingest_transactions(spark, topic, sink)
    assert first == messages.where("offset % 2 = 0").count()
    assert read_landed_transactions(spark, sink).count() == messages.count()
