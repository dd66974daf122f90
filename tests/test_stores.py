"""Jobs on whole stores, with results worked out by hand from rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from doorcount import schemas
from doorcount.operators import envelopes as env
from doorcount.operators import stores as st
from doorcount.plans.jobs import JOBS

MONDAY = date(2026, 1, 5)


def sensors(spark, **stores):
    return spark.createDataFrame([(door, store, None, None, None, None) for door, store in stores.items()], schemas.SENSORS)


def test_incidents_join_across_doors_and_midnight(spark):
    at = lambda text: datetime.fromisoformat(text)
    crossings = [
        (1, "a", "2026-01-05 20:00:00"), (2, "b", "2026-01-05 20:30:00"), (2, "b", "2026-01-05 20:30:00"),
        (3, "a", "2026-01-05 21:00:00.000001"), (4, "a", "2026-01-05 07:59:59"), (5, "a", "2026-01-05 08:00:00"),
        (6, "a", "2026-01-06 23:50:00"), (7, "b", "2026-01-07 00:20:00"), (8, "a", "2026-01-07 00:50:00"),
        (9, "c", "2026-01-07 00:20:00"), (10, "A", "2026-01-07 00:20:00"), (11, "a", "2026-01-11 12:00:00"),
    ]
    passages = spark.createDataFrame([(i, door, at(ts), at(ts)) for i, door, ts in crossings] + [(12, "a", None, at("2026-01-05"))],
                                     schemas.PASSAGES)
    found = st.after_hours_incidents(passages, sensors(spark, a=1, b=1, c=2))
    assert sorted((r.store_id, str(r.first_ts), str(r.last_ts), r.n_passages, r.n_doors) for r in found.collect()) == [
        (1, "2026-01-05 07:59:59", "2026-01-05 07:59:59", 1, 1),
        (1, "2026-01-05 20:00:00", "2026-01-05 20:30:00", 2, 2),
        (1, "2026-01-05 21:00:00.000001", "2026-01-05 21:00:00.000001", 1, 1),
        (1, "2026-01-06 23:50:00", "2026-01-07 00:50:00", 3, 2),
        (1, "2026-01-11 12:00:00", "2026-01-11 12:00:00", 1, 1),
        (2, "2026-01-07 00:20:00", "2026-01-07 00:20:00", 1, 1)]


def footfall(spark, days):
    return spark.createDataFrame([("a", 1, day, 8, n) for day, n in days],
                                 "door_name string, store_id long, open_date date, hour int, visits_nb long")


def test_a_day_far_below_its_weekday_is_an_anomaly(spark):
    mondays = [(MONDAY + timedelta(7 * i), n) for i, n in enumerate([0, 96, 100, 100, 104])]
    tuesdays = [(MONDAY + timedelta(1 + 7 * i), n) for i, n in enumerate([0, 0, 0])]
    found = st.store_visit_anomalies(footfall(spark, mondays + tuesdays)).collect()
    assert [tuple(r) for r in found] == [(1, MONDAY, 0, 90.0, 106.0, "low")]


def test_conversion_keeps_unknown_days_apart(spark):
    day = lambda i: MONDAY + timedelta(i)
    receipts = spark.createDataFrame([(1, day(0), 5), (1, day(0), 5), (1, day(1), None), (1, day(3), 4), (1, day(4), 30), (9, day(0), 1)],
                                     schemas.STORE_RECEIPTS)
    found = st.store_conversion_baseline(footfall(spark, [(day(0), 10), (day(1), 20), (day(2), 30), (day(3), 0), (day(4), 20)]), receipts)
    assert [tuple(r)[1:] for r in found.orderBy("open_date").collect()] == [
        (day(0), 10, 5, 0.5, 35 / 30), (day(1), 20, None, None, 35 / 30), (day(2), 30, None, None, 35 / 30),
        (day(3), 0, 4, None, 35 / 30), (day(4), 20, 30, 1.5, 35 / 30)]


def test_provider_visits_are_corrected_and_filled(spark):
    slot = lambda door, hour, visits: (door, MONDAY, hour, visits)
    merged = spark.createDataFrame([slot("a", 8, 5.0), slot("a", 9, 0.3), slot("a", 10, 7.0), slot("b", 8, 1.0), slot("x", 8, 99.0), slot("a", 20, 50.0)],
                                   "door_name string, open_date date, hour int, visits_nb double")
    expected = spark.createDataFrame([("a", hour, 2) for hour in range(8, 20)], "door_name string, hour int, expected_visits long")
    log = spark.createDataFrame([("a", MONDAY, 9, "dysfunction", None), ("a", MONDAY, 10, "breakdown", None)], schemas.FAULTS)
    found = st.provider_store_visits(merged, expected, sensors(spark, a=1, b=1, c=1), log, MONDAY, MONDAY + timedelta(1)).orderBy("open_date").collect()
    # Door a: 5 + 3 and ten hours filled with 2; door b: 1 and eleven unknown hours.
    assert [tuple(r) for r in found] == [(1, MONDAY, 2, 29.0, 10, 11), (1, MONDAY + timedelta(1), 2, 24.0, 12, 12)]


def test_export_fed_stores_equal_their_adjusted_days(spark, small):
    merged, adjusted = JOBS["merge_provider_feeds"](spark, small), JOBS["adjusted_daily_visits"](spark, small)
    stores = {r.door_name: r.store_id for r in JOBS["attach_sensor_profile"](spark, small).where("store_id IS NOT NULL").collect()}
    api = {stores.get(r.door_name) for r in merged.where("source = 'api'").select("door_name").distinct().collect()}
    days: dict = {}
    for r in adjusted.collect():
        if stores.get(r.door_name) is not None:
            days.setdefault((stores[r.door_name], r.open_date), []).append(r.visits)
    found = {(r.store_id, r.open_date): r.visits for r in JOBS["provider_store_visits"](spark, small).collect()}
    own = [key for key in days if key[0] not in api]
    assert own and all(abs(found[key] - sum(v for v in days[key] if v is not None)) < 1e-6 for key in own)


def test_refetch_plan_lists_days_with_missing_hours(spark):
    def line(door, day, hours):
        datas = ",".join(f'{{"hour":{h},"visits_nb":{v}}}' for h, v in hours.items())
        return f'{{"responseCode":200,"sensor_visits":{{"door_name":"{door}","open_date":"{day}","datas":[{datas}]}}}}'

    full = dict.fromkeys(range(8, 20), 1)
    at = lambda hour: datetime(2026, 1, 7, hour)
    lines = [
        (1, at(1), line("a", MONDAY, full)), (2, at(2), line("a", MONDAY, full | {9: "null", 20: 5})), (3, at(1), line("a", "2026-01-06", full)),
        (4, at(3), line("a", "2026-01-07", {})), (5, at(9), "{oops"), (6, at(4), line("x", MONDAY, {})),
        (7, at(1), line("b", MONDAY, {8: "null"})), (8, at(2), line("b", MONDAY, full)), (8, at(2), line("b", MONDAY, full)),
    ]
    found = env.plan_payload_refetches(spark.createDataFrame(lines, schemas.VISIT_PAYLOADS), sensors(spark, a=1, b=1, c=1), MONDAY, date(2026, 1, 7))
    assert sorted(tuple(r) for r in found.collect() if r.n_fetches) == [
        ("a", MONDAY, 0, 1, 2, at(2)), ("a", date(2026, 1, 7), 12, 0, 1, at(3))]
    assert sorted((r.door_name, r.open_date.day, r.n_absent, r.last_fetched_at) for r in found.collect() if not r.n_fetches) == [
        ("b", 6, 12, None), ("b", 7, 12, None)]
