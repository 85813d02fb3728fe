"""Landing folder scan and readers over a folder the test builds."""

from __future__ import annotations

from layerline.sources.landing import landing_scan, read_landing


def test_scan_names_and_formats(spark, tmp_path):
    folder = tmp_path / "landing"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    df.write.parquet(str(folder / "accounts.parquet"))
    df.write.parquet(str(folder / "disps"))
    df.write.option("header", "true").csv(str(folder / "loans.csv"))
    df.write.json(str(folder / "notes.json"))
    df.write.parquet(str(folder / "Cards.v2.parquet"))
    df.write.parquet(str(folder / "_staging"))
    (folder / ".hidden").mkdir()
    # made-up bytes for the test: a hidden entry that is not valid Parquet
    (folder / ".hidden" / "x.parquet").write_bytes(b"made-up bytes for the test")
    (folder / "readme.CSV").write_text("id\n1\n")
    rows = {r.name: (r.format, r.path) for r in landing_scan(spark, str(folder)).collect()}
    assert {k: v[0] for k, v in rows.items()} == {
        "accounts": "parquet", "disps": "parquet", "loans": "csv", "notes": None, "Cards": "parquet", "readme": None,
    }
    assert rows["accounts"][1].endswith("/landing/accounts.parquet")
    assert rows["readme"][1].endswith("/landing/readme.CSV")


def test_csv_read_infers_types(spark, tmp_path):
    path = str(tmp_path / "loans.csv")
    rows = [(1, 930705, 96396, 24, 4016.5, "B"), (2, 931220, 165960, 36, 4610.0, "A")]
    spark.createDataFrame(rows, "loan_id long, date int, amount long, duration int, payments double, status string") \
        .write.option("header", "true").csv(path)
    df = read_landing(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("loan_id", "int"), ("date", "int"), ("amount", "int"), ("duration", "int"), ("payments", "double"),
        ("status", "string"),
    ]
    assert sorted(tuple(r) for r in df.collect()) == rows


def test_load_folder_loads_mapped_entries_and_reports_others(spark, sf001, tmp_path):
    from layerline.plans.silver import SilverLoader
    from layerline.sources.landing import read_table

    folder = tmp_path / "landing"
    read_table(spark, sf001, "accounts").write.parquet(str(folder / "accounts.parquet"))
    read_table(spark, sf001, "bank_clients").write.parquet(str(folder / "bank_clients"))
    read_table(spark, sf001, "loans").write.option("header", "true").csv(str(folder / "loans.csv"))
    read_table(spark, sf001, "cards").write.json(str(folder / "cards.json"))
    read_table(spark, sf001, "events").write.parquet(str(folder / "events.parquet"))
    loader = SilverLoader(spark, database="folder_zone")
    got = {r.table: (r.status, r.rows) for r in loader.load_folder(str(folder))}
    n = {t: read_table(spark, sf001, t).count() for t in ("accounts", "bank_clients", "loans")}
    assert got["accounts"] == ("loaded", n["accounts"])
    assert got["clients"] == ("loaded", n["bank_clients"])
    assert got["loans"] == ("loaded", n["loans"])
    assert got["cards"][0] == "failed" and got["events"][0] == "failed"
    assert loader.table("clients").columns == ["client_id", "district_id", "gender", "dob"]
