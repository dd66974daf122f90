"""Footfall jobs: in-house counts from raw passages and their dashboard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.operators import footfall as ff
from doorcount.operators import passages as ps
from doorcount.sources.sinks import overwrite_partitions
from doorcount.sources.tables import read_table


def hourly_footfall(spark: SparkSession, folder: str, start: date = DEFAULT_START,
                    end: date = DEFAULT_END) -> DataFrame:
    """Complete hourly visit table per catalog door (flagship job)."""
    return ff.build_hourly_footfall(
        read_table(spark, folder, "passages"), read_table(spark, folder, "sensors"), start, end
    )


def write_hourly_footfall(spark: SparkSession, folder: str, target: str,
                          start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Build the hourly footfall for ``start`` .. ``end`` and write it to ``target``.

    The table is partitioned by ``open_date`` and written with dynamic
    partition overwrite, so a rerun for a date range replaces exactly those
    dates and leaves the others alone.
    """
    result = hourly_footfall(spark, folder, start, end)
    overwrite_partitions(result, target, ["open_date"])
    return result


def clean_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated passages with a time and an exact catalog door."""
    return ps.clean_passages(read_table(spark, folder, "passages"),
                             read_table(spark, folder, "sensors"))


def write_clean_passages(spark: SparkSession, folder: str, target: str,
                         set_aside: str) -> DataFrame:
    """Write the deduplicated, routable passages to ``target`` by crossing date.

    Rows with a NULL or unknown door or a NULL time are written, as they
    came, to ``set_aside`` (by arrival date) for the unrouted report.
    """
    passages = read_table(spark, folder, "passages")
    sensors = read_table(spark, folder, "sensors")
    clean = ps.clean_passages(passages, sensors).withColumn("crossing_date", F.to_date("ts"))
    overwrite_partitions(clean, target, ["crossing_date"])
    unknown = passages.where(F.col("door_name").isNotNull()).select("door_name").distinct().join(
        ps.catalog_doors(sensors), "door_name", "left_anti").withColumn("_unknown", F.lit(True))
    rejected = (
        passages.join(unknown, "door_name", "left")
        .where(F.col("door_name").isNull() | F.col("_unknown").isNotNull()
               | F.col("ts").isNull())
        .select(*ps.PASSAGE_COLUMNS)
    )
    overwrite_partitions(rejected.withColumn("arrival_date", F.to_date("received_at")),
                         set_aside, ["arrival_date"])
    return spark.read.parquet(target).select(*ps.PASSAGE_COLUMNS)


def unrouted_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages without a known door or a time, grouped by raw door name."""
    return ps.unrouted_passages(read_table(spark, folder, "passages"),
                                read_table(spark, folder, "sensors"))


def suggest_door_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog door suggested for each unknown door name seen in the passages."""
    return ps.suggest_door_aliases(read_table(spark, folder, "passages"),
                                   read_table(spark, folder, "sensors"))


def filter_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Passages crossing within opening hours 8 to 19, repeats kept."""
    return ps.filter_opening_hours(read_table(spark, folder, "passages"))


def count_hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passages per door name as written, date and hour."""
    return ps.count_hourly_visits(read_table(spark, folder, "passages"))


def daily_store_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per store and open day with the busiest door and hour."""
    return ff.daily_store_footfall(hourly_footfall(spark, folder))


def write_daily_store_footfall(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the daily store footfall table to ``target``, one partition per open day."""
    overwrite_partitions(daily_store_footfall(spark, folder), target, ["open_date"])
    return spark.read.parquet(target)


def door_share_of_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each door's share of its store's weekly visits."""
    return ff.door_share_of_store(hourly_footfall(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum visits per door, weekday and hour."""
    return ff.weekday_hour_profile(hourly_footfall(spark, folder))


def peak_hour_per_door_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each door's busiest hour on each open day."""
    return ff.peak_hour_per_door_day(hourly_footfall(spark, folder))


def top_doors_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's three busiest doors over the span."""
    return ff.top_doors_per_store(hourly_footfall(spark, folder), k=3)


def week_over_week_store_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's weekly visits against the week before."""
    return ff.week_over_week_store_visits(hourly_footfall(spark, folder))


def rolling_7day_door_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each door's visits over the seven days ending on each open day."""
    return ff.rolling_7day_door_visits(hourly_footfall(spark, folder))


def late_passage_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Door-day counts raised by passages that arrived after the daily close."""
    return ff.late_passage_restatement(read_table(spark, folder, "passages"),
                                       read_table(spark, folder, "sensors"))


def store_hour_heatmap(spark: SparkSession, folder: str, start: date = DEFAULT_START,
                       end: date = DEFAULT_END) -> DataFrame:
    """Visits per store, weekday and hour summed over its doors."""
    return ff.store_hour_heatmap(hourly_footfall(spark, folder, start, end))


def passage_arrival_lag(spark: SparkSession, folder: str, start: date = DEFAULT_START,
                        end: date = DEFAULT_END) -> DataFrame:
    """Arrival delay quantiles and late counts per catalog door and open day."""
    return ff.passage_arrival_lag(read_table(spark, folder, "passages"),
                                  read_table(spark, folder, "sensors"), start, end)


def door_visit_trend(spark: SparkSession, folder: str, start: date = DEFAULT_START,
                     end: date = DEFAULT_END) -> DataFrame:
    """Least-squares trend of each door's weekly visits."""
    return ff.door_visit_trend(hourly_footfall(spark, folder, start, end))
