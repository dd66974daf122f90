"""Continuous jobs over the passage stream: deduplication and hourly footfall."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.functions.calendar import hour_of, is_open_slot
from doorcount.sources.sinks import batch_folder, table_exists
from doorcount.sources.tables import read_table
from doorcount.streaming.common import drain, read_stream, run_folder

SLOT = ["door_name", "open_date", "hour"]


def forward_new(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Keep the passages of a micro-batch that no earlier one has forwarded, and remember them at ``path``.

    A repeat is a whole-row copy, so it has the same arrival date: only the
    dates of the batch are read back.  Nothing expires, so a passage is
    forwarded however late its file lands.  Each batch has a folder of its own
    and ignores what is in it, so a replayed batch gives the same rows.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["passage_id"]).withColumn("arrival_date", F.to_date("received_at"))
    if table_exists(spark, path):
        dates = [r[0] for r in rows.select("arrival_date").distinct().collect()]
        known = spark.read.parquet(path).where(F.col("arrival_date").isin(dates) & (F.col("batch_id") != batch_id))
        rows = rows.join(known.select("arrival_date", "passage_id"), ["arrival_date", "passage_id"], "left_anti")
    folder = batch_folder(path, batch_id)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("arrival_date").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def counted_passages(stream: DataFrame, sensors: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Passages of catalog doors in open slots, with their slot and on-time flag.

    A passage of hour ``h`` on date ``d`` is on time when it arrived at or
    before ``d h+1:00`` plus the allowed lateness.  The catalog join is a
    stream-static join on the door name.
    """
    doors = sensors.where(F.col("door_name").isNotNull()).select("door_name").distinct()
    rows = (
        stream.where(F.col("door_name").isNotNull() & F.col("ts").isNotNull())
        .join(doors, "door_name", "left_semi")
        .withColumn("open_date", F.to_date("ts"))
        .withColumn("hour", hour_of("ts"))
        .where(is_open_slot("open_date", "hour"))
    )
    close = F.col("open_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.col("hour") + 1 + lateness_hours)
    return rows.withColumn("slot_close", close).withColumn(
        "on_time", F.col("received_at") <= F.col("slot_close"))


def start_hourly_footfall(spark: SparkSession, folder: str, sensors: DataFrame, out: str,
                          lateness_hours: int = 2, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Start the two queries of the hourly footfall stream; return them.

    * counts: each micro-batch writes the counts of its new passages under
      ``out/hourly``; :func:`read_hourly_footfall` adds them up.  Whether a
      passage counts depends on its own times only, so a door with a wrong
      clock can't close the slots of others;
    * side output: passages that arrived too late, appended to
      ``out/too_late`` by the exactly-once file sink.
    """
    counted = counted_passages(read_stream(spark, folder, "passages", max_files_per_trigger),
                               sensors, lateness_hours)

    def count(batch: DataFrame, batch_id: int) -> None:
        new = forward_new(batch.select("passage_id", "received_at", *SLOT), batch_id, os.path.join(out, "counted"))
        new.groupBy(*SLOT).agg(F.count("*").alias("visits_nb")).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(batch_folder(os.path.join(out, "hourly"), batch_id))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    counts = (
        counted.where("on_time").writeStream.foreachBatch(count)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "hourly"))
        .trigger(**trigger).start()
    )
    late = (
        counted.where(~F.col("on_time")).drop("slot_close", "on_time")
        .writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(out, "too_late"))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "too_late"))
        .trigger(**trigger).start()
    )
    return counts, late


def read_hourly_footfall(spark: SparkSession, out: str) -> DataFrame:
    """The hourly table maintained by the footfall stream at ``out``."""
    return spark.read.parquet(os.path.join(out, "hourly")).groupBy(*SLOT).agg(F.sum("visits_nb").alias("visits_nb"))


def stream_hourly_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Run the footfall stream over the passages landed in ``folder`` and return the table."""
    out = run_folder(spark, "hourly-footfall")
    drain(*start_hourly_footfall(spark, folder, read_table(spark, folder, "sensors"), out))
    return read_hourly_footfall(spark, out)


def start_dedupe_passages(spark: SparkSession, folder: str, out: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Forward each passage once to ``out/passages``, dropping repeated deliveries."""
    def forward(batch: DataFrame, batch_id: int) -> None:
        forward_new(batch, batch_id, os.path.join(out, "passages"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        read_stream(spark, folder, "passages", max_files_per_trigger).writeStream
        .foreachBatch(forward)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "passages"))
        .trigger(**trigger).start()
    )


def stream_dedupe_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dedup stream over the passages landed in ``folder`` and return its output."""
    out = run_folder(spark, "dedupe-passages")
    drain(start_dedupe_passages(spark, folder, out))
    return spark.read.parquet(os.path.join(out, "passages")).select(
        "passage_id", "door_name", "ts", "received_at")
