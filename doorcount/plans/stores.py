"""Jobs on stores and their counters: alerts, conversion, crossings after hours, dead and differing counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorcount.operators import controls
from doorcount.operators import counters as ct
from doorcount.operators import stores as st
from doorcount.plans.footfall import hourly_footfall
from doorcount.plans.provider import expected_hourly_visits
from doorcount.plans.service import merge_provider_feeds
from doorcount.sources.sinks import overwrite_partitions
from doorcount.sources.tables import read_tables


def after_hours_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of crossings while shops were closed, for security and cleaning checks."""
    return st.after_hours_incidents(*read_tables(spark, folder, "passages", "sensors")).select(
        "store_id", "first_ts", "last_ts", "n_passages", "n_doors")


def store_visit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days with unusually few or many visits for their weekday."""
    return st.store_visit_anomalies(hourly_footfall(spark, folder))


def store_conversion_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's daily visits, receipts and share of visits that ended in a sale."""
    return st.store_conversion_baseline(hourly_footfall(spark, folder), *read_tables(spark, folder, "store_receipts"))


def receipts_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each store's weekly change in receipts is due to visits, and how much to conversion."""
    return st.receipts_change_drivers(store_conversion_baseline(spark, folder))


def match_control_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Five controls for each store, for judging a campaign or a refit."""
    return controls.match_control_stores(st.store_day_visits(hourly_footfall(spark, folder)))


def repair_silent_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly footfall with the hours of dead counters filled in."""
    return ct.repair_silent_counters(hourly_footfall(spark, folder))


def write_repaired_footfall(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the repaired hourly footfall to ``target``, one partition per open day."""
    overwrite_partitions(repair_silent_counters(spark, folder), target, ["open_date"])
    return spark.read.parquet(target)


def calibrate_provider_doors(spark: SparkSession, folder: str) -> DataFrame:
    """The factor that brings each door's provider figures to the level of the in-house counts."""
    return ct.calibrate_provider_doors(hourly_footfall(spark, folder), merge_provider_feeds(spark, folder),
                                       *read_tables(spark, folder, "faults"))


def provider_store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's daily visits from both provider feeds, corrected and without gaps."""
    return st.provider_store_visits(merge_provider_feeds(spark, folder), expected_hourly_visits(spark, folder),
                                    *read_tables(spark, folder, "sensors", "faults"))


def write_provider_store_visits(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the provider's daily store visits to ``target``, one partition per open day."""
    overwrite_partitions(provider_store_visits(spark, folder), target, ["open_date"])
    return spark.read.parquet(target)
