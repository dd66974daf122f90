"""Envelope parsing and rendering: acceptance rules and exact round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from doorcount.operators import envelopes as env
from doorcount.plans.jobs import JOBS
from doorcount.sources.tables import read_table

# Made-up envelopes in the provider's shape: one good day cut to three
# readings, then rejects of every kind.
LINES = [
    '{"responseCode":200,"responseMessage":"Successfully fetched visits for the day 2026-07-20 '
    'and the north door","sensor_visits":{"door_name":"north","open_date":"2026-07-20",'
    '"datas":[{"hour":8,"visits_nb":50},{"hour":9,"visits_nb":4.7},{"hour":10,"visits_nb":null}]}}',
    '{"responseCode":400,"errorMessage":"The door roof does not exist in the database"}',
    '{"responseCode":200,"sensor_visits":{"door_name":"north","open_date":"2026-02-30","datas":[]}}',
    '{"detail":[]}',
    '{oops',
    '{"responseCode":200,"sensor_visits":{"door_name":"north","open_date":"2026-07-20","datas":[{"hour":8',
    '{"responseCode":"200","sensor_visits":{"door_name":"n","open_date":"2026-07-20","datas":[]}}',
    '{"responseCode":200,"sensor_visits":{"door_name":null,"open_date":"2026-07-20","datas":[]}}',
    '{"responseCode":200,"sensor_visits":{"door_name":"n","open_date":"20260721","datas":'
    '[{"hour":9,"visits_nb":1},{"hour":8,"visits_nb":2},{"hour":8,"visits_nb":3},{"hour":"x"}]}}',
]


def landed(spark):
    rows = [(i, None, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp_ntz, value string")


def test_accept_and_flatten(spark):
    flat = env.read_visit_payloads(landed(spark)).orderBy("fetch_id", "pos").collect()
    got = [(r.fetch_id, r.door_name, str(r.open_date), r.hour, r.visits_nb) for r in flat]
    assert got == [
        (0, "north", "2026-07-20", 8, 50.0), (0, "north", "2026-07-20", 9, 4.7),
        (0, "north", "2026-07-20", 10, None),
        (8, "n", "2026-07-21", 9, 1.0), (8, "n", "2026-07-21", 8, 2.0), (8, "n", "2026-07-21", 8, 3.0),
    ]
    assert flat[3].open_date_text == "20260721"


def test_later_element_wins_within_an_envelope(spark):
    latest = env.latest_fetch_per_slot(env.read_visit_payloads(landed(spark)))
    got = {(r.door_name, r.hour): r.visits_nb for r in latest.collect()}
    assert got[("n", 8)] == 3.0


def test_every_row_is_accepted_or_quarantined(spark):
    rejects = env.quarantine_visit_payloads(landed(spark)).collect()
    assert sorted(r.fetch_id for r in rejects) == [1, 2, 3, 4, 5, 6, 7]
    by_id = {r.fetch_id: r for r in rejects}
    assert by_id[1].response_code == 400 and by_id[1].error_message.startswith("The door roof")
    assert by_id[4].response_code is None and by_id[5].response_code is None
    assert by_id[6].response_code is None   # a JSON string is not an integer code
    assert by_id[7].response_code == 200


def test_quarantine_and_accepted_partition_the_landed_table(spark, odd):
    raw = read_table(spark, odd, "visit_payloads")
    parsed = env.parse_envelopes(raw)
    accepted = parsed.where("accepted").count()
    rejected = env.quarantine_visit_payloads(raw).count()
    assert accepted + rejected == raw.count()


def test_published_envelopes_read_back_to_the_footfall(spark, small):
    footfall = JOBS["build_hourly_footfall"](spark, small)
    published = JOBS["publish_day_envelopes"](spark, small)
    raw = published.select(F.lit(1).cast("long").alias("fetch_id"),
                           F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                           F.col("payload").alias("value"))
    back = env.read_visit_payloads(raw).select(
        "door_name", "open_date", "hour", F.col("visits_nb").cast("long").alias("visits_nb"))
    want = footfall.select("door_name", "open_date", "hour", "visits_nb")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    sample = json.loads(published.first().payload)
    assert set(sample) == {"responseCode", "responseMessage", "sensor_visits"}
    assert [d["hour"] for d in sample["sensor_visits"]["datas"]] == list(range(8, 20))


def test_ok_payloads_read_back_to_the_served_readings(spark, odd):
    from doorcount.plans.service import served_requests

    served = served_requests(spark, odd).where("status = 'ok'")
    payloads = env.to_visit_payloads(served)
    raw = payloads.select(F.col("request_id").alias("fetch_id"),
                          F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                          F.col("payload").alias("value"))
    back = env.read_visit_payloads(raw).select("fetch_id", "hour", "visits_nb")
    want = served.select(F.col("request_id").alias("fetch_id"), F.inline("datas"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_error_payloads_have_exactly_code_and_message(spark, small):
    rows = JOBS["to_visit_payloads"](spark, small).where("response_code <> 200").collect()
    assert rows
    for r in rows:
        body = json.loads(r.payload)
        assert set(body) == {"responseCode", "errorMessage"} and body["responseCode"] == r.response_code


def test_daily_fetch_reads_back_to_that_days_readings(spark, small):
    from datetime import date

    from doorcount.plans.provider import curated_readings
    from doorcount.plans.service import daily_fetch_all_doors

    day = date(2026, 3, 14)
    fetched = daily_fetch_all_doors(spark, small, day)
    sensors = read_table(spark, small, "sensors")
    assert fetched.count() == sensors.count()
    ok = fetched.where("response_code = 200").select(
        F.lit(1).cast("long").alias("fetch_id"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.col("payload").alias("value"))
    back = env.read_visit_payloads(ok).select("door_name", "open_date", "hour", "visits_nb")
    want = curated_readings(spark, small).where(F.col("open_date") == F.lit(day)).join(
        sensors.select("door_name"), "door_name", "left_semi").select(
        "door_name", "open_date", "hour", "visits_nb")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_sentinel_array_is_accepted_without_readings(spark):
    # Made-up success envelope whose datas holds the closed-day sentinel.
    line = ('{"responseCode":200,"sensor_visits":{"door_name":"north",'
            '"open_date":"2026-07-25","datas":[-1,{"hour":8,"visits_nb":3}]}}')
    raw = spark.createDataFrame([(1, None, line)], "fetch_id long, fetched_at timestamp_ntz, value string")
    assert env.quarantine_visit_payloads(raw).count() == 0
    rows = env.read_visit_payloads(raw).collect()
    assert [(r.hour, r.visits_nb) for r in rows] == [(8, 3.0)]


def test_json_types_are_not_cast(spark):
    # Made-up envelopes whose fields have the right content in the wrong JSON type, or are followed by more text.
    day = '"sensor_visits":{"door_name":"n","open_date":%s,"datas":%s}}'
    good = '{"responseCode":200,' + day % ('"2026-01-05"', '[{"hour":8,"visits_nb":1}]')
    lines = {
        1: (good, None, None),
        2: ('{"responseCode":200,' + day % ("20260105", "[]"), 200, None),
        3: ('{"responseCode":200,' + day % ('"2026-01-05"', '"[]"'), 200, None),
        4: ('{"responseCode":400,"errorMessage":"no"} tail', None, None),
        5: ('{"responseCode":400,"errorMessage":12}', 400, None),
        6: ('{"responseCode":400.5,"errorMessage":"no"}', None, "no"),
        7: (good + "," + good, None, None),
        8: (good + "] " + good, None, None),
        9: ("[" + good + "]", None, None),
        10: (None, None, None),
    }
    raw = spark.createDataFrame([(i, None, v[0]) for i, v in lines.items()], "fetch_id long, fetched_at timestamp_ntz, value string")
    assert [tuple(r)[2:] for r in env.read_visit_payloads(raw).drop("pos", "open_date_text", "open_date").collect()] == [("n", 8, 1.0)]
    assert {r.fetch_id: (r.raw, r.response_code, r.error_message) for r in env.quarantine_visit_payloads(raw).collect()} == {
        i: v for i, v in lines.items() if i > 1}
