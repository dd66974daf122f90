"""Fetching the visits service's envelopes for chosen doors and dates into a readings store.

Envelopes land as text, one a line, under their date.  They are read back as
fetches, like the provider's own, and merged into the store by slot.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.operators import envelopes as env
from doorcount.operators import requests as rq
from doorcount.plans.provider import curated_readings
from doorcount.plans.service import run_ingest_visit_payloads
from doorcount.sources.sinks import write_text_lines
from doorcount.sources.tables import read_table
from doorcount.streaming.common import run_folder


def fetch_envelopes(spark: SparkSession, folder: str, start: date, end: date,
                    doors: list[str] | None = None) -> DataFrame:
    """``door_name``, ``run_date`` and the service's ``payload`` for each chosen door and date.

    Every catalog door is asked for unless ``doors`` names some.  A door that
    the catalog lacks gets the service's error envelope, as do Sundays and
    days without readings.
    """
    sensors = read_table(spark, folder, "sensors")
    chosen = (sensors.where(F.col("door_name").isNotNull()).select("door_name") if doors is None
              else spark.createDataFrame([(door,) for door in doors], "door_name string"))
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    requests = chosen.distinct().select("door_name", days.alias("day")).select(
        "door_name", F.date_format("day", "yyyy-MM-dd").alias("open_date"), F.col("day").alias("run_date"))
    served = rq.serve_visit_requests(requests, sensors, curated_readings(spark, folder))
    return served.select("door_name", "run_date", env.payload_column().alias("payload"))


def read_landed_fetches(spark: SparkSession, landing: str, start: date, end: date) -> DataFrame:
    """The lines landed for the dates from ``start`` to ``end`` as ``fetch_id``, ``fetched_at`` and ``value``.

    A fetch's id is a hash of its date and text, so reading again gives the
    same ids.  It was fetched when its file was written, in UTC.
    """
    lines = spark.read.schema("value string, run_date date").text(landing)
    micros = F.unix_micros(F.col("_metadata.file_modification_time"))
    written = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
    return lines.where(F.col("run_date").between(start, end)).select(
        F.xxhash64(F.col("run_date").cast("string"), "value").alias("fetch_id"), written.alias("fetched_at"), "value")


def run_ingest_daily_fetches(spark: SparkSession, folder: str, target: str, start: date = DEFAULT_START,
                             end: date = DEFAULT_END, doors: list[str] | None = None) -> DataFrame:
    """Fetch chosen doors and dates, land the envelopes and merge them into the store under ``target``.

    ``target/landing/run_date=...`` holds the lines of the last fetch for each
    date, ``target/quarantine`` the error envelopes and ``target/readings`` the
    store, which is returned.  Dates can be fetched in any order and again.
    """
    landing = os.path.join(target, "landing")
    write_text_lines(fetch_envelopes(spark, folder, start, end, doors), "payload", landing, partition_by=["run_date"])
    return run_ingest_visit_payloads(spark, read_landed_fetches(spark, landing, start, end),
                                     os.path.join(target, "readings"), os.path.join(target, "quarantine"))


def ingest_daily_fetches(spark: SparkSession, folder: str, start: date = DEFAULT_START, end: date = DEFAULT_END,
                         doors: list[str] | None = None) -> DataFrame:
    """The readings store after fetching all chosen doors and dates into an empty one."""
    store = run_ingest_daily_fetches(spark, folder, run_folder(spark, "daily-fetches"), start, end, doors)
    return store.select("door_name", "open_date", "hour", "visits_nb")
