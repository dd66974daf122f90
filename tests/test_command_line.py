"""The command line runs jobs with the options given."""

from __future__ import annotations

from datetime import date

import pytest

from doorcount.__main__ import main


def test_daily_fetch_takes_its_date(spark, small, tmp_path):
    target = str(tmp_path / "envelopes")
    assert main(["run", "daily_fetch_all_doors", "--date", "2026-03-02", "--input", small, "--output", target]) == 0
    fetched = spark.read.parquet(target)
    assert [r.open_date for r in fetched.select("open_date").distinct().collect()] == [date(2026, 3, 2)]


def test_other_jobs_refuse_a_date(small):
    with pytest.raises(SystemExit):
        main(["run", "round_counts", "--date", "2026-03-02", "--input", small])


def test_a_chosen_door_is_fetched_into_a_store(spark, small, tmp_path):
    door = spark.read.parquet(f"{small}/readings.parquet").where("open_date = date'2026-03-02'").join(
        spark.read.parquet(f"{small}/sensors.parquet"), "door_name", "left_semi").first().door_name
    assert main(["write", "ingest_daily_fetches", "--date", "2026-03-02", "--door", door, "--input", small, "--output", str(tmp_path)]) == 0
    store = spark.read.parquet(str(tmp_path / "readings"))
    assert {(r.door_name, str(r.open_date)) for r in store.collect()} == {(door, "2026-03-02")}


def test_options_are_refused_where_they_have_no_meaning(small):
    for option in (["--door", "x"], ["--date", "2026-03-02"]):
        with pytest.raises(SystemExit):
            main(["run", "round_counts", "--input", small, *option])
