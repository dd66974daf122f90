"""Raw door crossings: routing, deduplication and hourly counting.

``passages`` is the largest table and is skewed (one mall entrance can hold a
large share of all rows), so every operator here aggregates before it joins:
the catalog lookup runs on per-slot or per-door-day aggregates, never on the
raw crossings, and deduplication shuffles on ``passage_id`` (uniform) rather
than on the door.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorcount.config import CLOSE_HOUR, OPEN_HOUR
from doorcount.functions.calendar import hour_of, is_open_hour

PASSAGE_COLUMNS = ["passage_id", "door_name", "ts", "received_at"]

# Passages whose repeats one task removes: about 150 MB of its memory.
SHARE_ROWS = 500_000


def catalog_doors(sensors: DataFrame) -> DataFrame:
    """Distinct door names of the catalog (byte-for-byte keys)."""
    return sensors.select("door_name").where(F.col("door_name").isNotNull()).distinct()


def clean_passages(passages: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per passage with a time and a catalog door.

    Rows with a NULL door or time, or a door name that is not exactly a
    catalog key (case, blanks and Unicode matter), are set aside; see
    :func:`unrouted_passages`.  Whole-row repeats collapse to one row.  All
    hours, weekdays and arrival delays are kept.

    Repeats go first, in a shuffle on all columns.  The join with the catalog
    comes last, so adaptive execution can split the busiest door's rows when
    the catalog is too large to broadcast.
    """
    usable = passages.where(F.col("ts").isNotNull() & F.col("door_name").isNotNull())
    return usable.select(*PASSAGE_COLUMNS).distinct().join(
        catalog_doors(sensors), "door_name", "left_semi").select(*PASSAGE_COLUMNS)


def passages_per_name(passages: DataFrame) -> DataFrame:
    """Distinct passages, those without a time, and first and last time per raw door name.

    The first aggregate runs on ``(door_name, passage_id)``, which spreads the
    busiest door over all tasks; only counts are shuffled by door name.
    """
    return passages.groupBy("door_name", "passage_id").agg(F.max("ts").alias("ts")).groupBy("door_name").agg(
        F.count("*").alias("n_passages"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def unrouted_passages(passages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Passages that cannot be routed, grouped by the raw door name.

    A row is unrouted when its door name is NULL or not a catalog key, or its
    time is NULL.  NULL names form their own group.  Counts are of distinct
    passages; of a known door only those without a time count.
    """
    known = catalog_doors(sensors).withColumn("_known", F.lit(True))
    counted = passages_per_name(passages).join(known, "door_name", "left").withColumn(
        "known_door", F.col("_known").isNotNull())
    unknown_only = lambda column: F.when(~F.col("known_door"), F.col(column)).alias(column)
    return counted.where(~F.col("known_door") | (F.col("n_null_ts") > 0)).select(
        "door_name", "known_door",
        F.when(F.col("known_door"), F.col("n_null_ts")).otherwise(F.col("n_passages")).alias("n_passages"),
        "n_null_ts", unknown_only("first_ts"), unknown_only("last_ts"))


def filter_opening_hours(passages: DataFrame, open_hour: int = OPEN_HOUR,
                         close_hour: int = CLOSE_HOUR) -> DataFrame:
    """Keep crossings whose wall-clock hour is within ``[open_hour, close_hour)``.

    Narrow transformation: no shuffle, repeats stay, door and weekday are not
    checked.
    """
    return passages.where(
        F.col("ts").isNotNull() & is_open_hour(hour_of("ts"), open_hour, close_hour)
    )


def visits_per_slot(crossings: DataFrame) -> DataFrame:
    """Distinct passages per ``door_name``, ``open_date`` and ``hour``.

    Few passages repeat, so an aggregate in front of the shuffle would hold
    nearly every row of an input file in memory and save nothing.  The
    crossings are dealt by passage first: that spreads the busiest door, and
    each task removes the repeats of its share only.  What is then shuffled by
    slot are counts.  The crossings are counted beforehand, so that there are
    more shares of them, not larger ones, as the history grows.
    """
    shares = max(int(crossings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 math.ceil(crossings.count() / SHARE_ROWS))
    return (
        crossings.select("door_name", "open_date", "hour", "passage_id").repartition(shares, "passage_id")
        .groupBy("door_name", "open_date", "hour")
        .agg(F.count_distinct("passage_id").alias("visits_nb"))
    )


def count_hourly_visits(passages: DataFrame) -> DataFrame:
    """Distinct passages per door name as written, calendar date and hour.

    Every door name seen forms its own group, Sundays and closed hours
    included.
    """
    return visits_per_slot(
        passages.where(F.col("door_name").isNotNull() & F.col("ts").isNotNull())
        .select(
            "door_name",
            F.to_date("ts").alias("open_date"),
            hour_of("ts").alias("hour"),
            "passage_id",
        )
    )


def door_key(col: str = "door_name"):
    """Loose form of a door name: no-break spaces as blanks, trimmed, lower case, ``_`` as ``-``."""
    name = F.regexp_replace(F.col(col), "\u00a0", " ")
    return F.regexp_replace(F.lower(F.trim(name)), "_", "-")


def suggest_door_aliases(passages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Catalog door suggested for each unknown door name seen in the passages.

    Unknown names are aggregated first (distinct passages per raw name), so
    only one row per name meets the catalog.  A name gets a suggestion when
    its loose form (see :func:`door_key`) equals the loose form of exactly
    one catalog door; names matching several doors or none get NULL.
    """
    doors = catalog_doors(sensors)
    unknown = (
        passages_per_name(passages.where(F.col("door_name").isNotNull()))
        .select("door_name", "n_passages").join(doors, "door_name", "left_anti")
    )
    keyed = doors.select(F.col("door_name").alias("catalog_door"), door_key().alias("key"))
    unique = keyed.groupBy("key").agg(
        F.count("*").alias("n_matches"), F.min("catalog_door").alias("catalog_door"))
    return unknown.withColumn("key", door_key()).join(unique, "key", "left").select(
        "door_name",
        F.when(F.col("n_matches") == 1, F.col("catalog_door")).alias("suggested_door"),
        F.coalesce("n_matches", F.lit(0)).cast("int").alias("n_matches"),
        "n_passages",
    )
