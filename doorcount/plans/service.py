"""Visits-service jobs: request validation, bulk answers, envelopes and monitoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.operators import catalog as cat
from doorcount.operators import envelopes as env
from doorcount.operators import profiles as pr
from doorcount.operators import readings as rd
from doorcount.operators import requests as rq
from doorcount.plans.footfall import hourly_footfall
from doorcount.plans.provider import curated_readings
from doorcount.sources.sinks import add_rows, upsert_latest, write_text_lines
from doorcount.sources.tables import read_table

SERVED_COLUMNS = ["request_id", "status", "response_code", "message", "datas", "n_readings"]


def parse_open_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Request date texts parsed as the service accepts them."""
    return rq.parse_open_dates(read_table(spark, folder, "requests"))


def attach_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's door parameters, default fault rates filled in."""
    requests = read_table(spark, folder, "requests").select("request_id", "door_name")
    return pr.attach_sensor_profile(requests, read_table(spark, folder, "sensors")).select(
        "request_id", "door_name", "door_known", "store_id", "avg_door_passes",
        "std_door_passes", "pct_dysfunction", "pct_breakdown")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome status, code and message of every request."""
    return rq.validate_requests(
        read_table(spark, folder, "requests"), read_table(spark, folder, "sensors")
    ).select("request_id", "door_name", "open_date", "parsed_date", "status",
             "response_code", "message")


def restated_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose answer has changed since it was given, so that clients can be told."""
    return rq.restated_request_answers(*(read_table(spark, folder, name) for name in ("requests", "sensors", "readings")))


def served_requests(spark: SparkSession, folder: str) -> DataFrame:
    """All request columns plus the bulk service's outcome and readings."""
    return rq.serve_visit_requests(read_table(spark, folder, "requests"),
                                   read_table(spark, folder, "sensors"),
                                   curated_readings(spark, folder))


def serve_visit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk answers: outcome plus the day's hour-ordered readings."""
    return served_requests(spark, folder).select(*SERVED_COLUMNS)


def run_serve_visit_requests(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bulk entry point: answer every request and write one envelope per line.

    Envelopes land under ``target`` partitioned by request day; rerunning
    replaces those days.
    """
    served = served_requests(spark, folder)
    rendered = env.to_visit_payloads(served).join(
        served.select("request_id", F.to_date("requested_at").alias("request_day")),
        "request_id")
    write_text_lines(rendered, "payload", target, partition_by=["request_day"])
    return served.select(*SERVED_COLUMNS)


def to_visit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each served request rendered as the service's JSON envelope."""
    return env.to_visit_payloads(served_requests(spark, folder))


def request_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per received day and outcome status."""
    return rq.request_status_daily(served_requests(spark, folder)).select(
        "request_day", "status", "n_requests", "n_doors", "share")


def door_request_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog doors ranked by how often they are requested."""
    return rq.door_request_demand(served_requests(spark, folder),
                                  read_table(spark, folder, "sensors"))


def payload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted envelope elements with their position inside the envelope."""
    return env.read_visit_payloads(read_table(spark, folder, "visit_payloads"))


def read_visit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hourly element of every accepted provider envelope."""
    return payload_rows(spark, folder).drop("pos")


def quarantine_visit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed provider rows that are not acceptable success envelopes."""
    return env.quarantine_visit_payloads(read_table(spark, folder, "visit_payloads"))


def ingest_visit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Readings store from the envelopes: the latest fetch per slot."""
    return env.latest_fetch_per_slot(payload_rows(spark, folder))


def run_ingest_visit_payloads(spark: SparkSession, landed: DataFrame, store: str,
                              quarantine: str) -> DataFrame:
    """Merge a batch of landed envelope rows into the readings store at ``store``.

    Rejected rows are added to ``quarantine`` (one folder per landing day), each
    once however often it is fed.  Accepted elements are upserted by slot, the latest fetch
    winning, so reruns, restarts and batch splits all converge to the same
    store.
    """
    rejects = env.quarantine_visit_payloads(landed).withColumn(
        "landed_day", F.to_date("fetched_at"))
    add_rows(spark, rejects, quarantine, "landed_day")
    batch = env.latest_fetch_per_slot(env.read_visit_payloads(landed))
    return upsert_latest(spark, batch, store, key=rd.SLOT,
                         order_by=["fetched_at", "fetch_id"],
                         partition_by="open_date")


def payload_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Slots whose value changed between the first and latest fetch."""
    return env.payload_refetch_changes(payload_rows(spark, folder))


def plan_payload_refetches(spark: SparkSession, folder: str) -> DataFrame:
    """Door-days whose landed envelopes leave an opening hour without a value."""
    return env.plan_payload_refetches(read_table(spark, folder, "visit_payloads"), read_table(spark, folder, "sensors"))


def merge_provider_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both provider feeds unified per slot, the later delivery winning."""
    return rd.merge_provider_feeds(curated_readings(spark, folder),
                                   ingest_visit_payloads(spark, folder))


def run_merge_provider_feeds(spark: SparkSession, export: DataFrame, api: DataFrame,
                             target: str) -> DataFrame:
    """Upsert both provider feeds into the unified readings table at ``target`` by slot.

    ``export`` holds raw export rows and ``api`` landed envelope rows; per
    slot the later delivery wins, the export on equal times, so feeding the
    two in any number of batches converges to the same table.
    """
    merged = rd.merge_provider_feeds(
        rd.load_provider_readings(export),
        env.latest_fetch_per_slot(env.read_visit_payloads(api)),
    ).withColumn("prio", F.when(F.col("source") == "export", 1).otherwise(0))
    table = upsert_latest(spark, merged, target, key=rd.SLOT, order_by=["received", "prio"],
                          partition_by="open_date")
    return table.drop("prio")


def publish_day_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One success envelope per door and open day from in-house counts."""
    return env.publish_day_envelopes(hourly_footfall(spark, folder))


def write_day_envelopes(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write one success envelope per door and open day as text lines, by date."""
    published = publish_day_envelopes(spark, folder)
    write_text_lines(published, "payload", target, partition_by=["open_date"])
    return published


def daily_fetch_all_doors(spark: SparkSession, folder: str,
                          run_date: date = date(2026, 3, 14)) -> DataFrame:
    """Ask the service for every catalog door on ``run_date`` and render the envelopes.

    One request per catalog door, dated ``run_date`` as ``yyyy-MM-dd``, is
    answered exactly as the bulk service answers client requests.
    """
    sensors = read_table(spark, folder, "sensors")
    requests = sensors.where(F.col("door_name").isNotNull()).select(
        "door_name",
        F.lit(run_date.isoformat()).alias("open_date"),
        F.lit(None).cast("long").alias("request_id"),
    )
    served = rq.serve_visit_requests(requests, sensors, curated_readings(spark, folder))
    return served.select(
        "door_name",
        F.lit(run_date).alias("open_date"),
        "response_code",
        env.payload_column().alias("payload"),
    )


def run_daily_fetch_all_doors(spark: SparkSession, folder: str, target: str,
                              run_date: date) -> DataFrame:
    """Scheduled daily fetch: write the day's envelopes as text under the run date.

    The output folder is ``target/run_date=YYYY-MM-DD``; a rerun for the same
    date replaces exactly that folder.
    """
    result = daily_fetch_all_doors(spark, folder, run_date)
    write_text_lines(result.withColumn("run_date", F.lit(run_date.isoformat())),
                     "payload", target, partition_by=["run_date"])
    return result


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Door names of the catalog and the feeds with their coverage counts."""
    return cat.catalog_coverage(read_table(spark, folder, "sensors"),
                                read_table(spark, folder, "passages"),
                                read_table(spark, folder, "readings"),
                                env.accepted_days(read_table(spark, folder, "visit_payloads")))
