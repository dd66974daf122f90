"""Fetches into a readings store, and stores that survive a stop at any point; all rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from doorcount import schemas
from doorcount.operators.readings import SLOT
from doorcount.plans import fetches, service
from doorcount.plans.provider import curated_readings, run_load_provider_readings
from doorcount.sources import sinks
from doorcount.sources.tables import read_table
from doorcount.streaming import service as streams
from doorcount.streaming.common import drain

START, END = date(2026, 3, 12), date(2026, 3, 16)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def wanted(spark, folder, doors=None):
    known = read_table(spark, folder, "sensors").select("door_name")
    readings = curated_readings(spark, folder).join(known, "door_name", "left_semi").where(F.col("open_date").between(START, END))
    return rows((readings if doors is None else readings.where(F.col("door_name").isin(doors))).select(*SLOT, "visits_nb"))


def test_fetching_gives_the_curated_readings(spark, odd):
    assert rows(fetches.ingest_daily_fetches(spark, odd, START, END)) == wanted(spark, odd)


def test_fetching_date_by_date_in_any_order(spark, small):
    target = tempfile.mkdtemp(prefix="fetches-")
    # The 15th is a Sunday: it lands error envelopes only.
    for day in (15, 14, 12, 16, 13, 14):
        store = fetches.run_ingest_daily_fetches(spark, small, target, date(2026, 3, day), date(2026, 3, day))
        assert day != 15 or store.count() == 0
    assert rows(store.select(*SLOT, "visits_nb")) == wanted(spark, small)
    n_doors = read_table(spark, small, "sensors").count()
    assert spark.read.text(f"{target}/landing").count() == 5 * n_doors


def test_chosen_and_unknown_doors(spark, small):
    door = wanted(spark, small)[0][0]
    target = tempfile.mkdtemp(prefix="fetches-")
    store = fetches.run_ingest_daily_fetches(spark, small, target, START, START, [door, "no such door"])
    assert rows(store.select(*SLOT, "visits_nb")) == [r for r in wanted(spark, small, [door]) if r[1] == START]
    errors = spark.read.parquet(f"{target}/quarantine")
    assert [r.error_message for r in errors.collect()] == ["The door no such door does not exist in the database"]


def test_odd_names_come_back_unchanged(spark):
    names = [' a "quoted"\nname ', "tür \\", "-"]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(n, i, None, None, None, None) for i, n in enumerate(names)], schemas.SENSORS).write.parquet(f"{folder}/sensors.parquet")
    spark.createDataFrame([(n, START, 8, None, datetime(2026, 3, 13)) for n in names], schemas.READINGS).write.parquet(f"{folder}/readings.parquet")
    assert rows(fetches.ingest_daily_fetches(spark, folder, START, START)) == sorted([(n, START, 8, None) for n in names], key=str)


@pytest.fixture()
def store(spark):
    """A store of two dates with two keys each."""
    path = tempfile.mkdtemp(prefix="store-")
    upsert(spark, path, [("a", 1, 1, 10), ("b", 1, 1, 20), ("a", 2, 1, 30), ("b", 2, 1, 40)])
    return path


def upsert(spark, path, updates):
    df = spark.createDataFrame(updates, "key string, day int, version int, value int")
    return sinks.upsert_latest(spark, df, path, key=["key", "day"], order_by=["version"], partition_by="day")


OLD = [("a", 1, 1, 10), ("a", 2, 1, 30), ("b", 1, 1, 20), ("b", 2, 1, 40)]
NEW = [("a", 1, 2, 11), ("a", 2, 1, 30), ("b", 1, 1, 20), ("b", 2, 1, 40)]


def stored(spark, path):
    return rows(spark.read.parquet(path).select("key", "day", "version", "value"))


def test_a_stop_before_the_switch_leaves_the_old_table(spark, store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        upsert(spark, store, [("a", 1, 2, 11)])
    assert stored(spark, store) == OLD
    monkeypatch.undo()
    # The new version was complete, so whoever opens the store next finishes the switch, once.
    schema = spark.read.parquet(store).select("key", "day", "version", "value").schema
    assert rows(sinks.read_store(spark, store, schema)) == NEW
    assert rows(upsert(spark, store, [("a", 1, 3, 12)]))[0] == ("a", 1, 3, 12)
    assert rows(sinks.read_store(spark, store, schema))[0] == ("a", 1, 3, 12)


def test_a_stop_amid_the_switch_loses_no_row(spark, store, monkeypatch):
    def stop_halfway(df, path, partition_by):
        # The old partition is gone and the new one is not there yet.
        os.rename(f"{path}/day=1", tempfile.mkdtemp(prefix="gone-") + "/day=1")
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", stop_halfway)
    with pytest.raises(RuntimeError):
        upsert(spark, store, [("a", 1, 2, 11)])
    monkeypatch.undo()
    assert rows(upsert(spark, store, [("b", 2, 0, 0)])) == NEW


def test_equal_rejects_are_all_kept_however_often_they_are_fed(spark):
    landed = spark.createDataFrame([(1, datetime(2026, 1, 5), "{oops")] * 2 + [(2, datetime(2026, 1, 5), "{}")], schemas.VISIT_PAYLOADS)
    store, quarantine = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="quarantine-")
    for _ in range(2):
        # Nothing is accepted, so the store stays empty.
        assert service.run_ingest_visit_payloads(spark, landed, store, quarantine).count() == 0
        assert sorted(r.fetch_id for r in spark.read.parquet(quarantine).collect()) == [1, 1, 2]


GOOD = '{"responseCode":200,"sensor_visits":{"door_name":"n","open_date":"2026-01-05","datas":[{"hour":8,"visits_nb":3}]}}'


def test_streams_outlive_a_first_batch_with_nothing_to_store(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    land = lambda data, schema, name: spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")
    at = datetime(2026, 1, 6)
    sunday, monday = date(2026, 1, 4), date(2026, 1, 5)
    land([(1, at, "{oops")], schemas.VISIT_PAYLOADS, "visit_payloads")
    land([("n", sunday, None, -1.0, at)], schemas.READINGS, "readings")
    start = lambda: drain(streams.start_ingest_visit_payloads(spark, landing, f"{out}/payloads"), streams.start_outage_alerts(spark, landing, f"{out}/alerts"))
    start()
    assert streams.read_ingested_readings(spark, f"{out}/payloads").count() == streams.read_outage_alerts(spark, f"{out}/alerts").count() == 0
    land([(2, at, GOOD)], schemas.VISIT_PAYLOADS, "visit_payloads")
    land([("n", monday, hour, None, at) for hour in (8, 9, 10)], schemas.READINGS, "readings")
    start()
    assert [r.visits_nb for r in streams.read_ingested_readings(spark, f"{out}/payloads").collect()] == [3.0]
    assert [tuple(r)[:4] for r in streams.read_outage_alerts(spark, f"{out}/alerts").collect()] == [("n", monday, 8, 10)]


def test_loading_only_closed_days_gives_an_empty_table(spark):
    export = spark.createDataFrame([("n", date(2026, 1, 4), None, -1.0, datetime(2026, 1, 6))], schemas.READINGS)
    assert run_load_provider_readings(spark, export, tempfile.mkdtemp(prefix="curated-"), tempfile.mkdtemp(prefix="aside-")).count() == 0
