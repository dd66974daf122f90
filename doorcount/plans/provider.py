"""Provider jobs: curated readings, grids, fault handling, profiles and health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.operators import faults as fl
from doorcount.operators import profiles as pr
from doorcount.operators import readings as rd
from doorcount.plans.footfall import hourly_footfall
from doorcount.sources.sinks import add_rows, overwrite_partitions, upsert_latest
from doorcount.sources.tables import read_table


def curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's export reduced to one row per open slot, latest load winning."""
    return rd.load_provider_readings(read_table(spark, folder, "readings"))


def load_provider_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's export curated to one row per open slot, latest load winning."""
    return curated_readings(spark, folder)


def run_load_provider_readings(spark: SparkSession, export: DataFrame, target: str,
                               set_aside: str | None = None) -> DataFrame:
    """Upsert an export batch into the curated readings table at ``target``.

    Closed-day markers and rows outside open slots go to ``set_aside`` (one
    partition per load day) instead of the table.  Later loads win per slot;
    reloading the same rows, or loading them in batches in load order,
    leaves the same table.
    """
    if set_aside is not None:
        add_rows(spark, rd.set_aside_readings(export).withColumn("load_day", F.to_date("loaded_at")),
                 set_aside, "load_day")
    batch = rd.load_provider_readings(export)
    return upsert_latest(spark, batch, target, key=rd.SLOT,
                         order_by=["loaded_at"], partition_by="open_date")


def mark_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with ``is_closed`` set on Sundays."""
    return rd.mark_closed_days(read_table(spark, folder, "readings"))


def round_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row with its count rounded half to even."""
    return rd.round_counts(read_table(spark, folder, "readings"))


def complete_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve slots per open day for every provider-fed catalog door."""
    return rd.complete_hour_grid(curated_readings(spark, folder),
                                 read_table(spark, folder, "sensors"))


def correct_undercounts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings with logged undercounts corrected and breakdowns blanked."""
    return rd.correct_undercounts(curated_readings(spark, folder),
                                  read_table(spark, folder, "faults"))


def curate_door_readings(spark: SparkSession, folder: str, start: date = DEFAULT_START,
                         end: date = DEFAULT_END) -> DataFrame:
    """Trusted hourly readings: latest loads on the open-day grid, logged faults applied."""
    return rd.curate_door_readings(curated_readings(spark, folder),
                                   read_table(spark, folder, "sensors"),
                                   read_table(spark, folder, "faults"), start, end)


def write_curated_door_readings(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rebuild the trusted readings table at ``target``, partitioned by date.

    The table is a pure function of the export, the catalog and the log, so
    a rerun after new loads or log rows leaves the same table as a full
    rebuild.
    """
    result = curate_door_readings(spark, folder)
    overwrite_partitions(result, target, ["open_date"])
    return spark.read.parquet(target)


def nest_day_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per door and day with its hour-ordered readings."""
    return rd.nest_day_visits(curated_readings(spark, folder))


def outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive blank hours per door and day in the trusted grid."""
    return rd.outage_runs(curate_door_readings(spark, folder)).select(
        "door_name", "open_date", "start_hour", "end_hour", "n_hours", "n_missing")


def reading_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, null, missing, restated and late slots per door and day."""
    return rd.reading_completeness(read_table(spark, folder, "readings"),
                                   read_table(spark, folder, "sensors"))


def apply_sensor_faults(spark: SparkSession, folder: str) -> DataFrame:
    """In-house counts as a sensor with the logged faults would have reported them."""
    return fl.apply_sensor_faults(hourly_footfall(spark, folder),
                                  read_table(spark, folder, "faults"))


def expected_hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Configured hourly means shaped by the daypart weights."""
    return pr.expected_hourly_visits(read_table(spark, folder, "sensors"),
                                     read_table(spark, folder, "dayparts"))


def flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings labelled breakdown, dysfunction or normal by the fixed ratio rule."""
    return pr.flag_sensor_faults(curated_readings(spark, folder),
                                 read_table(spark, folder, "sensors"),
                                 read_table(spark, folder, "dayparts"))


def flag_sensor_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings labelled breakdown, dysfunction or normal by the fixed ratio rule."""
    return flagged_readings(spark, folder)


def fit_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of each door's unweighted curated readings."""
    return pr.fit_sensor_profile(curated_readings(spark, folder),
                                 read_table(spark, folder, "dayparts"))


def sensor_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Logged fault-day rates per door."""
    return fl.sensor_fault_rates(curated_readings(spark, folder),
                                 read_table(spark, folder, "faults"))


def audit_sensor_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged fault-day rates per door next to the configured probabilities."""
    return fl.audit_sensor_faults(flagged_readings(spark, folder),
                                  read_table(spark, folder, "sensors"))


def write_sensor_fault_audit(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the per-door audit table to ``target`` (replaced as a whole)."""
    audit_sensor_faults(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def unlogged_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Slots where fault flags and the maintenance log disagree."""
    return fl.unlogged_faults(flagged_readings(spark, folder),
                              read_table(spark, folder, "faults"))


def refit_profile_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles refitted on unflagged readings until the flags settle."""
    return fl.refit_profile_until_stable(curated_readings(spark, folder),
                                         read_table(spark, folder, "sensors"),
                                         read_table(spark, folder, "dayparts"))


def refreshed_sensor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with fitted profiles and logged rates where data suffices."""
    return pr.refresh_sensor_profiles(read_table(spark, folder, "sensors"),
                                      fit_sensor_profile(spark, folder),
                                      sensor_fault_rates(spark, folder))


def refresh_sensor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with fitted profiles and logged rates where data suffices."""
    return refreshed_sensor_profiles(spark, folder)


def run_refresh_sensor_profiles(spark: SparkSession, folder: str, catalog: str) -> DataFrame:
    """Upsert the refreshed rows into the sensor catalog table at ``catalog`` by door."""
    refreshed = refreshed_sensor_profiles(spark, folder).withColumn(
        "refreshed_at", F.current_timestamp())
    merged = refreshed.withColumn("catalog_part", F.lit(0))
    result = upsert_latest(spark, merged, catalog, key=["door_name"],
                           order_by=["refreshed_at"], partition_by="catalog_part")
    return result.drop("catalog_part", "refreshed_at")


def stale_sensor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Doors whose configured mean is far from the fitted one."""
    return pr.stale_sensor_profiles(read_table(spark, folder, "sensors"),
                                    fit_sensor_profile(spark, folder))


def score_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """z-score of each curated reading against the configured profile."""
    return pr.score_reading_anomalies(curated_readings(spark, folder),
                                      read_table(spark, folder, "sensors"),
                                      read_table(spark, folder, "dayparts"))


def impute_outage_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The trusted grid with blank hours filled from expected visits."""
    return pr.impute_outage_hours(curate_door_readings(spark, folder),
                                  expected_hourly_visits(spark, folder))


def adjusted_daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visits as reported and after correction and imputation."""
    return pr.adjusted_daily_visits(impute_outage_hours(spark, folder),
                                    curated_readings(spark, folder))


def sensor_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage, blank and faulty shares, flags and silent days per door."""
    return pr.sensor_health_report(curate_door_readings(spark, folder),
                                   flagged_readings(spark, folder))


def sensor_fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive open days with flagged readings per door."""
    return fl.sensor_fault_episodes(flagged_readings(spark, folder))


def reconcile_counter_vs_provider(spark: SparkSession, folder: str) -> DataFrame:
    """In-house counts next to the provider's curated readings per slot."""
    return rd.reconcile_counter_vs_provider(hourly_footfall(spark, folder),
                                            curated_readings(spark, folder))


def provider_delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay of the provider's export after each day's close."""
    return rd.provider_delivery_sla(read_table(spark, folder, "readings"),
                                    read_table(spark, folder, "sensors"))
