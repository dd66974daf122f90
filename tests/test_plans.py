"""Physical plans: no Python in the hot path, filters reach the scan, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from doorcount.operators import passages
from doorcount.plans.jobs import JOBS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_footfall_scan_prunes_and_pushes_filters(spark, small):
    text = plan_text(JOBS["build_hourly_footfall"](spark, small))
    scan = [line for line in text.splitlines() if "passages.parquet" in line][0]
    assert "GreaterThanOrEqual(ts" in scan and "LessThan(ts" in scan
    assert "received_at" not in scan.split("ReadSchema")[1]


def test_hour_weights_are_broadcast(spark, small):
    text = plan_text(JOBS["flag_sensor_faults"](spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_distinct_count_pre_aggregates_before_shuffle(spark, small):
    text = plan_text(JOBS["count_hourly_visits"](spark, small))
    # Repeats are removed and counts taken before the exchange by slot.
    assert text.count("HashAggregate") >= 4


@pytest.mark.parametrize("name", ["count_hourly_visits", "build_hourly_footfall",
                                  "publish_day_envelopes", "top_doors_per_store"])
def test_passages_are_dealt_before_repeats_are_removed(spark, small, name):
    lines = plan_text(JOBS[name](spark, small)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "passages.parquet" in line)
    dealt = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert "hashpartitioning(passage_id" in lines[dealt] and "REPARTITION_BY_NUM" in lines[dealt]
    assert not any("Aggregate" in line for line in lines[dealt:scan])


def shares_dealt(df) -> int:
    """Number of shares into which the plan of ``df`` deals the passages."""
    return int(re.search(r"hashpartitioning\(passage_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan_text(df))[1])


def test_shares_of_passages_stay_small(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARE_ROWS", 50)
    # Every passage comes twice.
    crossings = spark.range(1000).selectExpr("id div 2 AS passage_id", "'a' AS door_name",
                                             "DATE'2026-01-05' AS open_date", "int(id div 2 % 4) AS hour")
    counts = passages.visits_per_slot(crossings)
    assert shares_dealt(counts) == 20
    assert sorted((r.hour, r.visits_nb) for r in counts.collect()) == [(0, 125), (1, 125), (2, 125), (3, 125)]


@pytest.mark.parametrize("name", ["count_hourly_visits", "publish_day_envelopes",
                                  "top_doors_per_store"])
def test_more_passages_give_more_shares(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(passages, "SHARE_ROWS", 50)
    ts = "TIMESTAMP_NTZ'2026-01-05 09:00:00'"
    spark.range(1000).selectExpr("id AS passage_id", "'a' AS door_name", f"{ts} AS ts", f"{ts} AS received_at").write.parquet(
        str(tmp_path / "passages.parquet"))
    spark.sql("SELECT 'a' AS door_name, 1L AS store_id").write.parquet(str(tmp_path / "sensors.parquet"))
    assert shares_dealt(JOBS[name](spark, str(tmp_path))) == 20
