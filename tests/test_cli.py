"""The command line lists, runs and explains jobs."""

from __future__ import annotations

import tempfile

from doorcount.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    assert "build_hourly_footfall" in capsys.readouterr().out.split()


def test_run_writes_the_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["run", "weekday_hour_profile", "--input", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/sensors.parquet").count() * 72


def test_explain_prints_the_plan(capsys, small):
    assert main(["explain", "count_hourly_visits", "--input", small]) == 0
    assert "Physical Plan" in capsys.readouterr().out
