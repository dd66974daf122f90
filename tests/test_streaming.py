"""Streams fed file by file, stopped and restarted, end with the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from doorcount.operators.readings import load_provider_readings
from doorcount.plans.oracle import oracle_sql
from doorcount.sources.tables import read_table
from doorcount.streaming import passages as sp
from doorcount.streaming import service as ss
from doorcount.streaming.common import drain

ORDER = {"passages": "received_at", "visit_payloads": "fetched_at", "requests": "requested_at",
         "readings": "loaded_at"}


def split_table(folder: str, name: str, parts: int) -> list:
    """The table's rows in arrival order, cut into ``parts`` Arrow tables."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    table = table.sort_by([(ORDER[name], "ascending")])
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def land(landing: str, name: str, pieces: list, first: int) -> None:
    os.makedirs(os.path.join(landing, name), exist_ok=True)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(landing, name, f"part-{first + i:04d}.parquet"))


def run_in_two_stops(spark, folder, name, start, parts=6):
    """Land half the files, drain, stop; land the rest, restart on the same checkpoints."""
    pieces = split_table(folder, name, parts)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    land(landing, name, pieces[: parts // 2], 0)
    drain(*start(landing, out))
    land(landing, name, pieces[parts // 2:], parts // 2)
    drain(*start(landing, out))
    return out


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_dedupe_passages_across_restart(spark, folder):
    out = run_in_two_stops(spark, folder, "passages", lambda landing, out: (
        sp.start_dedupe_passages(spark, landing, out, max_files_per_trigger=1),))
    got = spark.read.parquet(os.path.join(out, "passages")).select(
        "passage_id", "door_name", "ts", "received_at")
    assert_same_rows(got, oracle_sql("stream_dedupe_passages"), folder)


def test_hourly_footfall_across_restart(spark, folder):
    sensors = read_table(spark, folder, "sensors")
    out = run_in_two_stops(spark, folder, "passages", lambda landing, out: sp.start_hourly_footfall(
        spark, landing, sensors, out, max_files_per_trigger=1))
    assert_same_rows(sp.read_hourly_footfall(spark, out), oracle_sql("stream_hourly_footfall"), folder)
    late = spark.read.parquet(os.path.join(out, "too_late"))
    assert late.where("received_at <= cast(open_date as timestamp_ntz) + make_dt_interval(0, hour + 3)").count() == 0


def test_outage_alerts_across_restart(spark, folder):
    out = run_in_two_stops(spark, folder, "readings", lambda landing, out: (
        ss.start_outage_alerts(spark, landing, out, max_files_per_trigger=1),))
    assert_same_rows(ss.read_outage_alerts(spark, out), oracle_sql("stream_outage_alerts"), folder)


def parted(folder: str, *names: str) -> str:
    """A copy of the tables in which every table is a folder of part files, as Spark writes them."""
    copy = tempfile.mkdtemp(prefix="parted-")
    for name in names:
        os.makedirs(os.path.join(copy, f"{name}.parquet"))
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        half = table.num_rows // 2
        for i, piece in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(piece, os.path.join(copy, f"{name}.parquet", f"part-{i}.parquet"))
    return copy


def test_dedupe_passages_from_part_files(spark, folder):
    got = sp.stream_dedupe_passages(spark, parted(folder, "passages"))
    assert_same_rows(got, oracle_sql("stream_dedupe_passages"), folder)


def test_hourly_footfall_from_part_files(spark, folder):
    got = sp.stream_hourly_footfall(spark, parted(folder, "passages", "sensors"))
    assert_same_rows(got, oracle_sql("stream_hourly_footfall"), folder)
