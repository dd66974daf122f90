"""Hand-worked cases of the counting, calendar and fault rules on tiny tables.

Every door, reading, log row and request below is made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from doorcount import schemas
from doorcount.functions.dates import parse_open_date
from doorcount.operators import faults as fl
from doorcount.operators import profiles as pr
from doorcount.operators import readings as rd
from doorcount.operators import requests as rq

DAYPARTS = [(8, 12, 0.5), (12, 14, 1.5), (14, 18, 0.75), (18, 20, 2.0)]


@pytest.fixture(scope="module")
def dayparts(spark):
    return spark.createDataFrame(DAYPARTS, schemas.DAYPARTS)


DATES = [
    ("2026-07-20", date(2026, 7, 20)), ("20260720", date(2026, 7, 20)),
    ("2026-W30-1", date(2026, 7, 20)), ("2026W301", date(2026, 7, 20)),
    ("2026-W30", date(2026, 7, 20)), ("2026W30", date(2026, 7, 20)),
    ("2026-W53-1", date(2026, 12, 28)), ("2024-02-29", date(2024, 2, 29)),
    ("2026-W02-3", date(2026, 1, 7)), ("2026W023", date(2026, 1, 7)),
    ("2026-7-2", None), ("2026-02-30", None), ("20/07/2026", None),
    ("2026-07-20T08:00", None), ("0000-01-01", None), ("2025-W53-1", None),
    ("2026-W00-1", None), ("2026-W30-8", None), ("2026-W301", None), ("2026-W021", None),
    ("", None), (" 2026-07-20", None), ("2026-07-20\n", None), ("yesterday", None),
    (None, None), ("9999-W52-7", None),
]


def test_parse_open_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = {r.t: r.d for r in df.select("t", parse_open_date("t").alias("d")).collect()}
    for text, want in DATES:
        assert got[text] == want, text


def test_expected_visits_round_then_weight_then_truncate(spark, dayparts):
    sensors = spark.createDataFrame(
        [("a", 1, 101.6, 5.0, None, None), ("b", 1, 101.0, 5.0, 0.1, 0.1),
         ("c", 1, -3.0, 1.0, None, None), ("d", 1, 100.5, 1.0, None, None),
         ("e", 1, 101.5, 1.0, None, None), ("none", 1, None, None, None, None)],
        schemas.SENSORS)
    rows = {(r.door_name, r.hour): r.expected_visits
            for r in pr.expected_hourly_visits(sensors, dayparts).collect()}
    assert rows[("a", 8)] == 51      # 101.6 -> 102 -> 51
    assert rows[("b", 14)] == 75     # 101 * 0.75 = 75.75 -> 75
    assert rows[("c", 8)] == -1      # -3 * 0.5 = -1.5 -> -1, toward zero
    assert rows[("d", 12)] == 150    # 100.5 -> 100 (half to even) * 1.5
    assert rows[("e", 12)] == 153    # 101.5 -> 102 * 1.5
    assert rows[("a", 19)] == 204    # 102 * 2
    assert not any(k[0] == "none" for k in rows)
    assert len(rows) == 5 * 12


def test_hour_outside_every_band_weighs_one(spark):
    bands = spark.createDataFrame([(8, 12, 0.5)], schemas.DAYPARTS)
    readings = spark.createDataFrame([(13,), (9,)], "hour int")
    got = {r.hour: r.weight for r in pr.with_hour_weight(readings, bands).collect()}
    assert got == {13: 1.0, 9: 0.5}


def test_round_counts_half_to_even(spark):
    values = [100.5, 101.5, 101.6, -2.5, 0.30000000000000004, 4.7, None, -1.0]
    df = spark.createDataFrame([("x", date(2026, 1, 5), 8, v, None) for v in values],
                               schemas.READINGS)
    got = [r.visits_nb for r in rd.round_counts(df).collect()]
    assert got == [100.0, 102.0, 102.0, -2.0, 0.0, 5.0, None, -1.0]


def _log(spark, rows):
    return spark.createDataFrame(
        [("north", date(2026, 7, 2), h, f, None) for h, f in rows], schemas.FAULTS)


def test_apply_faults_scales_and_blanks_logged_slots_only(spark):
    # Made-up counts for one door-day, with a fault log for some hours.
    counts = spark.createDataFrame(
        [("north", date(2026, 7, 2), h, v) for h, v in
         [(8, 47), (9, 3), (10, 10), (12, 150), (16, 75), (17, 75)]],
        "door_name string, open_date date, hour int, visits_nb long")
    log = _log(spark, [(8, "dysfunction"), (9, "dysfunction"), (9, "dysfunction"),
                       (16, "breakdown"), (17, "dysfunction"), (17, "breakdown"),
                       (11, "breakdown")])
    got = {r.hour: (r.visits_nb, r.fault) for r in fl.apply_sensor_faults(counts, log).collect()}
    assert got[8] == (4.7, "dysfunction")
    assert got[9] == (0.30000000000000004, "dysfunction")
    assert got[10] == (10.0, None)
    assert got[16] == (None, "breakdown")
    assert got[17] == (None, "breakdown")
    assert 11 not in got and len(got) == 6


def test_flags_threshold_is_strict(spark, dayparts):
    sensors = spark.createDataFrame([("north", 1, 100.0, 25.0, None, None)], schemas.SENSORS)
    curated = spark.createDataFrame(
        [("north", date(2026, 7, 2), h, v, None) for h, v in
         [(8, 4.7), (9, 0.30000000000000004), (10, 10.0), (12, 150.0), (16, None)]]
        + [("ghost", date(2026, 7, 2), 8, 1.0, None), ("ghost", date(2026, 7, 2), 9, None, None)],
        schemas.READINGS)
    got = {(r.door_name, r.hour): r.flag
           for r in pr.flag_sensor_faults(curated, sensors, dayparts).collect()}
    assert got[("north", 8)] == "dysfunction"
    assert got[("north", 9)] == "dysfunction"
    assert got[("north", 10)] is None          # exactly 0.2 * 50
    assert got[("north", 12)] is None
    assert got[("north", 16)] == "breakdown"
    assert got[("ghost", 8)] is None           # no profile: breakdowns only
    assert got[("ghost", 9)] == "breakdown"


def test_fit_profile_skips_nulls(spark, dayparts):
    curated = spark.createDataFrame(
        [("north", date(2026, 7, 2), h, v, None) for h, v in
         [(8, 45.0), (12, 150.0), (14, None), (18, 220.0)]], schemas.READINGS)
    row = pr.fit_sensor_profile(curated, dayparts).collect()[0]
    assert (row.avg_door_passes, row.std_door_passes, row.n_readings) == (100.0, 10.0, 3)


def test_fault_rates_count_days(spark):
    curated = spark.createDataFrame(
        [("n", date(2026, 7, d), 8, 1.0, None) for d in (1, 2, 3, 4)], schemas.READINGS)
    log = spark.createDataFrame(
        [("n", date(2026, 7, 3), 9, "dysfunction", None),
         ("n", date(2026, 7, 4), 10, "breakdown", None),
         ("n", date(2026, 7, 5), 10, "breakdown", None)], schemas.FAULTS)
    row = fl.sensor_fault_rates(curated, log).collect()[0]
    assert (row.open_days, row.pct_dysfunction, row.pct_breakdown) == (4, 0.5, 0.25)


def test_request_outcomes(spark):
    sensors = spark.createDataFrame([("north", 1, 100.0, 25.0, None, None)], schemas.SENSORS)
    readings = spark.createDataFrame(
        [("north", date(2026, 7, 20), 8, 5.0, None), ("north", date(2026, 7, 20), 9, None, None)],
        schemas.READINGS)
    requests = spark.createDataFrame(
        [(1, "north", "2026-07-20"), (2, "north", "20260720"), (3, "North", "2026-07-20"),
         (4, "roof", "20/07/2026"), (5, "roof", "2026-07-26"), (6, "north", "2026-02-30"),
         (7, "north", "2026-07-26"), (8, "north", None), (9, "north", "2026-07-21"),
         (10, None, "2026-07-20"), (11, "", "2026-07-20")],
        "request_id long, door_name string, open_date string")
    served = {r.request_id: r for r in rq.serve_visit_requests(requests, sensors, readings).collect()}
    expect = {1: ("ok", 200), 2: ("ok", 200), 3: ("unknown_door", 400), 4: ("unknown_door", 400),
              5: ("unknown_door", 400), 6: ("bad_date", 400), 7: ("closed_day", 400),
              8: ("missing_parameter", 422), 9: ("no_data", 404), 10: ("missing_parameter", 422),
              11: ("unknown_door", 400)}
    for rid, (status, code) in expect.items():
        assert (served[rid].status, served[rid].response_code) == (status, code), rid
    assert served[2].message == "Successfully fetched visits for the day 20260720 and the north door"
    assert served[1].datas == served[2].datas
    assert [(e.hour, e.visits_nb) for e in served[1].datas] == [(8, 5.0), (9, None)]
    assert served[1].n_readings == 2 and served[9].n_readings is None
    assert served[9].message == "No readings for the day 2026-07-21 and the north door"
    assert served[3].message == "The door North does not exist in the database"


def test_grid_marks_absent_and_keeps_null(spark):
    sensors = spark.createDataFrame([("n", 1, None, None, None, None),
                                     ("idle", 1, None, None, None, None)], schemas.SENSORS)
    curated = spark.createDataFrame(
        [("n", date(2026, 1, 5), 8, None, None), ("n", date(2026, 1, 6), 9, 3.0, None),
         ("n", date(2026, 1, 11), 9, 3.0, None), ("stray", date(2026, 1, 5), 8, 1.0, None)],
        schemas.READINGS)
    grid = rd.complete_hour_grid(curated, sensors, date(2026, 1, 5), date(2026, 1, 11))
    rows = grid.collect()
    assert len(rows) == 6 * 12 and {r.door_name for r in rows} == {"n"}
    by_slot = {(r.open_date, r.hour): r for r in rows}
    assert by_slot[(date(2026, 1, 5), 8)].present and by_slot[(date(2026, 1, 5), 8)].visits_nb is None
    assert not by_slot[(date(2026, 1, 5), 9)].present
    assert by_slot[(date(2026, 1, 6), 9)].visits_nb == 3.0


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from doorcount.plans.jobs import JOBS

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(JOBS["build_hourly_footfall"](spark, small).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = sorted(JOBS["build_hourly_footfall"](spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b
