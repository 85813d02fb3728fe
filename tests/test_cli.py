"""The command line lists every job with a description and runs one."""

from __future__ import annotations

import shutil

import pytest

from layerline import cli
from layerline.plans.silver import BANKING_LANDING, SilverLoader


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.JOBS)
    assert all(line.split("\t", 1)[1] for line in lines)


def test_run_writes_output(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["run", "dim_cards", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/cards.parquet").count()


def test_topics_over_one_folder_keep_their_own_progress(spark, sf001, tmp_path):
    """The daily job drains the named topic, whatever another one has landed from the same folder."""
    landing, topics = tmp_path / "landing", tmp_path / "topics"
    landing.mkdir()
    for name in BANKING_LANDING:
        shutil.copy(f"{sf001}/{name}.parquet", landing)
    messages = spark.read.parquet(f"{sf001}/trans_messages.parquet")
    for name, rows in (("one", messages.limit(20)), ("two", messages.limit(7)), ("one", messages.limit(5))):
        rows.coalesce(1).write.mode("append").parquet(str(topics / name))
        assert cli.main(["run", "daily_end_to_end", str(landing), "--topic", name, "--topic-files", str(topics / name)]) == 0
        assert SilverLoader(spark).table("transactions").count() == spark.read.parquet(str(topics / name)).count()


@pytest.mark.parametrize("options", [["--broker", "b:1"], ["--topic", "t"], ["--topic", "t", "--broker", "b:1", "--topic-files", "f"]])
def test_incomplete_topics_are_refused(options):
    with pytest.raises(SystemExit):
        cli.main(["run", "daily_end_to_end", "folder", *options])
