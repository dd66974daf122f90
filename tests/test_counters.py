"""Dead and differing counters, receipts and restated answers, worked out by hand from rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from doorcount import schemas
from doorcount.operators import controls
from doorcount.operators import counters as ct
from doorcount.operators import requests as rq
from doorcount.operators import stores as st
from doorcount.plans import footfall as plans
from doorcount.plans import stores

MONDAY = date(2026, 1, 5)
FOOTFALL = "door_name string, store_id long, open_date date, hour int, visits_nb long"


@pytest.mark.parametrize("last, silent", [(8, True), (6, False)])
def test_zeros_are_silent_when_the_door_is_usually_busy(spark, last, silent):
    """The usual visits of hours 12 to 15 are 6, 6, 4 and half of ``last``."""
    busy = {12: 12, 13: 12, 14: 8, 15: last, 16: 5}
    days = [busy, {16: 3}, {}]
    rows = [("a", 1, MONDAY + timedelta(7 * i), hour, day.get(hour, 0)) for i, day in enumerate(days) for hour in range(8, 20)]
    found = {(r.open_date, r.hour): r for r in ct.repair_silent_counters(spark.createDataFrame(rows, FOOTFALL)).collect()}
    assert len(found) == 36 and all(found[day, hour].counted == n for _, _, day, hour, n in rows)
    second = MONDAY + timedelta(7)
    assert [found[second, h].silent for h in range(8, 20)] == [silent] * 8 + [False] * 4
    assert [found[second, h].visits_nb for h in range(12, 17)] == ([6, 6, 4, last / 2, 3] if silent else [0, 0, 0, 0, 3])
    assert all(r.silent and r.visits_nb == (4 if r.hour == 16 else found[second, r.hour].visits_nb)
               for r in found.values() if r.open_date > second and silent)


def test_repaired_footfall_is_written_whole(spark, small, tmp_path):
    written = stores.write_repaired_footfall(spark, small, str(tmp_path / "repaired"))
    assert written.count() == stores.repair_silent_counters(spark, small).count() > 0


def test_factor_brings_figures_to_the_counts(spark):
    counts = [("a", 8, 2), ("a", 9, 6), ("a", 10, 50), ("a", 11, 7), ("b", 8, 3), ("c", 8, 1)]
    figures = [("a", 8, 5.0), ("a", 9, 11.0), ("a", 10, 1.0), ("a", 11, None), ("b", 8, -1.0), ("A", 8, 9.0)]
    footfall = spark.createDataFrame([(d, 1, MONDAY, h, n) for d, h, n in counts], FOOTFALL)
    merged = spark.createDataFrame([(d, MONDAY, h, v) for d, h, v in figures], "door_name string, open_date date, hour int, visits_nb double")
    log = spark.createDataFrame([("a", MONDAY, 10, "breakdown", None)] * 2, schemas.FAULTS)
    found = ct.calibrate_provider_doors(footfall, merged, log).orderBy("door_name").collect()
    assert [tuple(r) for r in found] == [("a", 2, 8, 16.0, 0.5, 4.0, 0.5), ("b", 1, 3, -1.0, None, 4.0, None)]


def test_receipts_change_by_traffic_and_conversion(spark):
    day = lambda i: MONDAY + timedelta(i)
    rows = [(1, day(0), 200, 50), (1, day(7), 220, 66), (1, day(1), 10, None), (1, day(8), 10, 4), (1, day(14), 9, None), (1, day(15), 0, 4)]
    baseline = spark.createDataFrame([(*r, r[3] / r[2] if r[2] and r[3] is not None else None) for r in rows],
                                     "store_id long, open_date date, visits long, n_receipts long, conversion double")
    found = st.receipts_change_drivers(baseline).orderBy("week_start").collect()
    assert [tuple(r) for r in found] == [(1, day(7), 1, 220, 200, 66, 50, 5.0, 11.0), (1, day(14), 0, *[None] * 6)]


def test_answers_that_later_loads_changed(spark):
    at = lambda hour: datetime(2026, 1, 6, hour)
    loads = [(8, 3.0, 1), (8, 3.0, 1), (8, 4.0, 5), (9, None, 1), (9, None, 5), (10, None, 1), (10, 3.0, 5), (11, 2.0, 5), (20, 9.0, 5), (12, 1.0, 1)]
    readings = spark.createDataFrame([("a", MONDAY, hour, v, at(t)) for hour, v, t in loads], schemas.READINGS)
    asked = [(1, "a", "2026-01-05", 0), (2, "a", "20260105", 1), (3, "a", "2026-01-05", 5), (4, "x", "2026-01-05", 1), (5, "a", "2026-01-06", 1),
             (6, None, "2026-01-05", 1)]
    requests = spark.createDataFrame([(i, door, day, at(t)) for i, door, day, t in asked], schemas.REQUESTS)
    sensors = spark.createDataFrame([("a", 1, None, None, None, None)], schemas.SENSORS)
    found = rq.restated_request_answers(requests, sensors, readings).orderBy("request_id").collect()
    assert [tuple(r) for r in found] == [(1, "a", MONDAY, 5, 0, None, 10.0), (2, "a", MONDAY, 1, 2, 4.0, 10.0)]


@pytest.mark.parametrize("block_stores", [2, 100])
def test_controls_move_alike(spark, block_stores):
    """Store 2 is twice store 1, 3 and 7 are equal, 4 moves the other way, and 5 never moves."""
    visits = {1: [1, 2, 3, 5], 2: [2, 4, 6, 10], 3: [1, 2, 3, 4], 7: [1, 2, 3, 4], 4: [5, 3, 2, 1], 5: [4, 4, 4, 4]}
    days = spark.createDataFrame([(s, MONDAY + timedelta(i), n) for s, row in visits.items() for i, n in enumerate(row)],
                                 "store_id long, open_date date, visits long")
    found: dict = {}
    for r in controls.match_control_stores(days, k=3, block_stores=block_stores).orderBy("store_id", "rank").collect():
        found.setdefault(r.store_id, []).append((r.control_store_id, r.correlation, round(r.level_ratio, 6)))
    assert set(found) == {1, 2, 3, 4, 7} and [c for c, _, _ in found[1]] == [2, 3, 7] and [c for c, _, _ in found[3]] == [7, 1, 2]
    assert found[1][0] == (2, 1.0, 0.5) and found[2][0] == (1, 1.0, 2.0)
    assert len(found[4]) == 3 and all(r < 0 for _, r, _ in found[4])


def test_reports_cover_the_asked_dates(spark, small):
    start, end = MONDAY + timedelta(7), MONDAY + timedelta(20)
    assert {r.n_weeks for r in plans.door_visit_trend(spark, small, start, end).collect()} == {2}
    assert {r.n_days for r in plans.store_hour_heatmap(spark, small, start, end).collect()} == {2}
    days = {r.open_date for r in plans.passage_arrival_lag(spark, small, start, end).collect()}
    assert days and start <= min(days) and max(days) <= end
