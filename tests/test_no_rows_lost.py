"""Writers and streams keep every row across batches, reruns, wrong clocks and late files.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from doorcount.operators import envelopes
from doorcount.plans.provider import run_load_provider_readings
from doorcount.plans.service import run_ingest_visit_payloads
from doorcount.schemas import TABLES
from doorcount.streaming import passages as sp
from doorcount.streaming.common import drain

GOOD = '{"responseCode":200,"responseMessage":"ok","sensor_visits":{"door_name":"d","open_date":"2026-01-05","datas":[{"hour":8,"visits_nb":1}]}}'


def test_only_one_whole_object_is_accepted(spark):
    bad = [GOOD + "}", GOOD + GOOD, GOOD + " xx}", GOOD.replace('[{"hour":8,"visits_nb":1}]', '"[1]"'), GOOD.replace('"d"', "12"), "", "{}"]
    rows = spark.createDataFrame([(i, datetime(2026, 1, 6), v) for i, v in enumerate([GOOD, f" {GOOD}\n", *bad])], TABLES["visit_payloads"])
    assert {r.fetch_id for r in envelopes.read_visit_payloads(rows).collect()} == {0, 1}
    assert {r.fetch_id for r in envelopes.quarantine_visit_payloads(rows).collect()} == set(range(2, 9))


def test_set_aside_rows_of_two_batches_survive_a_rerun(spark):
    out = tempfile.mkdtemp(prefix="batches-")
    landed = [spark.createDataFrame([(i, datetime(2026, 1, 6, i), f"broken {i}"), (9 + i, datetime(2026, 1, 6, i), GOOD)],
                                    TABLES["visit_payloads"]) for i in (1, 2)]
    for batch in (*landed, landed[0]):
        run_ingest_visit_payloads(spark, batch, f"{out}/store", f"{out}/quarantine")
    assert sorted(r.fetch_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [1, 2]
    day = datetime(2026, 1, 6).date()
    exports = [spark.createDataFrame([("d", day, h, 1.0, datetime(2026, 1, 7, h)), ("d", day, 9, 1.0, datetime(2026, 1, 7, h))],
                                     TABLES["readings"]) for h in (6, 7)]
    for batch in (*exports, exports[1]):
        run_load_provider_readings(spark, batch, f"{out}/readings", f"{out}/aside")
    assert sorted(r.hour for r in spark.read.parquet(f"{out}/aside").collect()) == [6, 7]


def test_wrong_clock_and_late_file_lose_nothing(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    at = lambda day, hour, year=2026: datetime(year, 1, day, hour, 10)
    batches = [[(1, "d", at(5, 9), at(5, 9)), (2, "d", at(6, 9, 2027), at(5, 9))], [(3, "d", at(5, 10), at(5, 10)), (1, "d", at(5, 9), at(5, 9))],
               [(4, "d", at(8, 9), at(8, 9))], [(5, "d", at(5, 11), at(5, 11)), (4, "d", at(8, 9), at(8, 9))]]
    sensors = spark.createDataFrame([("d", 1)], "door_name string, store_id long")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TABLES["passages"]).coalesce(1).write.mode("append").parquet(os.path.join(landing, "passages"))
        drain(*sp.start_hourly_footfall(spark, landing, sensors, out), sp.start_dedupe_passages(spark, landing, out))
    found = {(r.open_date.isoformat(), r.hour): r.visits_nb for r in sp.read_hourly_footfall(spark, out).collect()}
    assert found == {("2026-01-05", 9): 1, ("2027-01-06", 9): 1, ("2026-01-05", 10): 1, ("2026-01-08", 9): 1, ("2026-01-05", 11): 1}
    assert sorted(r.passage_id for r in spark.read.parquet(os.path.join(out, "passages")).collect()) == [1, 2, 3, 4, 5]
