"""Continuous jobs of the provider feed and the visits service.

All three use ``foreachBatch`` writers that are idempotent per micro-batch:
upserts whose winner does not depend on batch order, or per-batch folders
that a replayed batch simply rewrites.  With the checkpointed offsets this
gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorcount.functions.calendar import is_open_slot
from doorcount.operators import envelopes as env
from doorcount.operators import requests as rq
from doorcount.operators.readings import SLOT, load_provider_readings, nest_day_visits, outage_runs
from doorcount.session import reliable_checkpoint
from doorcount.sources.sinks import batch_folder, overwrite_partitions, read_store, touched_partitions, upsert_latest
from doorcount.sources.tables import read_table
from doorcount.streaming.common import drain, read_stream, run_folder


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "1 minute"}


# ------------------------------------------------------------ provider envelopes

def start_ingest_visit_payloads(spark: SparkSession, folder: str, out: str,
                                available_now: bool = True,
                                max_files_per_trigger: int | None = None):
    """Ingest landed envelopes: quarantine rejects, upsert readings by slot.

    Rejects of batch ``n`` go to ``out/quarantine/batch_id=n`` (rewritten on
    replay).  Accepted elements are reduced to the latest fetch per slot and
    upserted into ``out/readings``; the winner is the greatest
    ``(fetched_at, fetch_id)``, whatever the batch order.
    """
    store = os.path.join(out, "readings")
    quarantine = os.path.join(out, "quarantine")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        env.quarantine_visit_payloads(batch).write.mode("overwrite").parquet(
            batch_folder(quarantine, batch_id))
        latest = env.latest_fetch_per_slot(env.read_visit_payloads(batch))
        upsert_latest(batch.sparkSession, latest, store, key=SLOT,
                      order_by=["fetched_at", "fetch_id"], partition_by="open_date")
        batch.unpersist()

    return (
        read_stream(spark, folder, "visit_payloads", max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "ingest"))
        .trigger(**_trigger(available_now)).start()
    )


def stream_ingest_visit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "ingest-payloads")
    drain(start_ingest_visit_payloads(spark, folder, out))
    return read_ingested_readings(spark, out)


def read_ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings that the ingest stream keeps at ``out``, one row per slot."""
    schema = "door_name string, open_date date, hour int, visits_nb double, fetch_id long, fetched_at timestamp_ntz"
    return read_store(spark, os.path.join(out, "readings"), StructType.fromDDL(schema))


# ------------------------------------------------------------ visits service

SERVED_COLUMNS = ["request_id", "status", "response_code", "message", "datas", "n_readings"]


def start_serve_requests(spark: SparkSession, folder: str, sensors: DataFrame,
                         curated: DataFrame, out: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Answer requests as they arrive against static catalog and curated readings.

    The readings are nested per door and day once, when the query starts, and
    every batch joins that table; restart the query to serve newer readings.  Batch ``n`` writes its answers to
    ``out/served/batch_id=n`` and its envelopes, one per line, to
    ``out/envelopes/batch_id=n``.  A replayed batch rewrites the same two
    folders, so every request is answered exactly once.
    """
    days = reliable_checkpoint(nest_day_visits(curated))
    served = rq.answer_from_days(
        read_stream(spark, folder, "requests", max_files_per_trigger), sensors, days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select(*SERVED_COLUMNS).write.mode("overwrite").parquet(
            batch_folder(os.path.join(out, "served"), batch_id))
        env.to_visit_payloads(batch).select("payload").write.mode("overwrite").text(
            batch_folder(os.path.join(out, "envelopes"), batch_id))
        batch.unpersist()

    return (
        served.writeStream.foreachBatch(publish)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "serve"))
        .trigger(**_trigger(available_now)).start()
    )


def stream_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "serve-requests")
    sensors = read_table(spark, folder, "sensors")
    curated = load_provider_readings(read_table(spark, folder, "readings"))
    drain(start_serve_requests(spark, folder, sensors, curated, out))
    return spark.read.parquet(os.path.join(out, "served")).select(*SERVED_COLUMNS)


def start_request_status_windows(spark: SparkSession, folder: str, sensors: DataFrame,
                                 out: str, window: str = "10 minutes",
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None):
    """Count outcomes per tumbling window of request time, dropping no request.

    Each micro-batch writes its own partial counts to ``out/partials``; the
    monitoring table is their sum (:func:`read_request_status_windows`).
    Nothing waits on a watermark, so a request arriving late still lands in
    its window, and no state grows with the stream.
    """
    statuses = rq.validate_requests(
        read_stream(spark, folder, "requests", max_files_per_trigger), sensors)

    def publish(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.window("requested_at", window).alias("w"), "status").agg(
            F.count("*").alias("n_requests"))
        partial.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "status", "n_requests",
        ).write.mode("overwrite").parquet(batch_folder(os.path.join(out, "partials"), batch_id))

    return (
        statuses.writeStream.foreachBatch(publish)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "status"))
        .trigger(**_trigger(available_now)).start()
    )


def read_request_status_windows(spark: SparkSession, out: str) -> DataFrame:
    partials = spark.read.parquet(os.path.join(out, "partials"))
    return partials.groupBy("window_start", "window_end", "status").agg(
        F.sum("n_requests").alias("n_requests"))


def stream_request_status_windows(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "status-windows")
    drain(start_request_status_windows(spark, folder, read_table(spark, folder, "sensors"), out))
    return read_request_status_windows(spark, out)


# ------------------------------------------------------------ outage alerts

def start_outage_alerts(spark: SparkSession, folder: str, out: str, min_hours: int = 3,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Alert on runs of ``min_hours`` or more blank first-delivered hours.

    Each micro-batch keeps, per open slot, the first-loaded row (an upsert
    where the smallest ``loaded_at`` wins, so later restatements never
    replace it), then recomputes the runs of the dates it touched from that
    store and rewrites those dates of the alert table.  Replays and restarts
    rewrite the same rows, so no alert is repeated.
    """
    first = os.path.join(out, "first_loads")
    alerts = os.path.join(out, "alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        slots = batch.where(F.col("hour").isNotNull() & is_open_slot("open_date", "hour"))
        earliest = slots.groupBy(*SLOT).agg(
            F.min_by("visits_nb", "loaded_at").alias("visits_nb"),
            F.min("loaded_at").alias("loaded_at"),
        ).persist()
        if earliest.isEmpty():
            earliest.unpersist()
            return
        upsert_latest(session, earliest, first, key=SLOT,
                      order_by=["loaded_at"], partition_by="open_date",
                      earliest=True)
        touched = earliest.select("open_date").distinct()
        day_rows = touched_partitions(session, earliest, first, "open_date").withColumn(
            "state", F.when(F.col("visits_nb").isNull(), F.lit("blank")).otherwise(F.lit("ok")))
        runs = outage_runs(day_rows, blank_states=("blank",)).where(
            F.col("n_hours") >= min_hours)
        alert_at = day_rows.where(F.col("state") == "blank").select(
            "door_name", "open_date", "hour", "loaded_at")
        result = runs.join(alert_at, ["door_name", "open_date"]).where(
            F.col("hour").between(F.col("start_hour"), F.col("end_hour"))
        ).groupBy("door_name", "open_date", "start_hour", "end_hour").agg(
            F.max("loaded_at").alias("alert_at"))
        overwrite_partitions(result.unionByName(_empty_alert_days(touched, result)),
                             alerts, ["open_date"])
        earliest.unpersist()

    return (
        read_stream(spark, folder, "readings", max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "alerts"))
        .trigger(**_trigger(available_now)).start()
    )


def _empty_alert_days(touched: DataFrame, result: DataFrame) -> DataFrame:
    """A placeholder row for touched dates left without alerts, so their partition is reset."""
    missing = touched.join(result.select("open_date").distinct(), "open_date", "left_anti")
    return missing.select(
        F.lit(None).cast("string").alias("door_name"), "open_date",
        F.lit(None).cast("int").alias("start_hour"), F.lit(None).cast("int").alias("end_hour"),
        F.lit(None).cast("timestamp_ntz").alias("alert_at"),
    ).select(*result.columns)


def read_outage_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts raised so far at ``out``."""
    schema = "door_name string, open_date date, start_hour int, end_hour int, alert_at timestamp_ntz"
    return read_store(spark, os.path.join(out, "alerts"), StructType.fromDDL(schema)).where(F.col("door_name").isNotNull())


def stream_outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "outage-alerts")
    drain(start_outage_alerts(spark, folder, out))
    return read_outage_alerts(spark, out)
