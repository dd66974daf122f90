"""Provider readings: curation, the open-day grid, fault logs and outages.

A *slot* is ``(door_name, open_date, hour)``.  The provider's export may
repeat, restate or leave out slots; the curated readings keep one row per
slot (the latest load), and the grid makes absent slots explicit.  NULL,
zero and absent are three different things throughout: an outage is never
turned into an empty shop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.config import (
    CLOSED_WEEKDAYS,
    CORRECTION_FACTOR,
    DEFAULT_END,
    DEFAULT_START,
)
from doorcount.functions.calendar import is_closed_day, is_open_slot, open_day_calendar
from doorcount.functions.numbers import round_half_even
from doorcount.operators.footfall import door_slot_grid

SLOT = ["door_name", "open_date", "hour"]


def open_slot_rows(readings: DataFrame) -> DataFrame:
    """Rows of real open slots: not a closed-day marker, not Sunday, hours 8 to 19."""
    return readings.where(F.col("hour").isNotNull() & is_open_slot("open_date", "hour"))


def set_aside_readings(readings: DataFrame) -> DataFrame:
    """Rows that are not loaded: closed-day markers and rows outside open slots."""
    return readings.where(~(F.col("hour").isNotNull() & is_open_slot("open_date", "hour")))


def load_provider_readings(readings: DataFrame) -> DataFrame:
    """Curated readings: one row per open slot, the latest load winning.

    ``max_by(visits_nb, loaded_at)`` picks the latest version with a
    partial (map-side) hash aggregate; rows equal in slot and load time are
    whole repeats, so the pick is deterministic.  Values are copied as they
    are: NULL stays NULL, fractions and negative values stay.
    """
    return (
        open_slot_rows(readings)
        .groupBy(*SLOT)
        .agg(F.max_by("visits_nb", "loaded_at").alias("visits_nb"),
             F.max("loaded_at").alias("loaded_at"))
    )


def mark_closed_days(readings: DataFrame, closed_weekdays=CLOSED_WEEKDAYS) -> DataFrame:
    """Add ``is_closed``: the reading's date falls on a closing weekday."""
    return readings.withColumn("is_closed", is_closed_day("open_date", closed_weekdays))


def round_counts(readings: DataFrame, col: str = "visits_nb") -> DataFrame:
    """Round fractional counts to whole visits, exact halves to the even neighbour."""
    return readings.withColumn(col, round_half_even(col))


def provider_doors(curated: DataFrame, sensors: DataFrame) -> DataFrame:
    """Catalog doors (with store) that have at least one curated reading."""
    fed = curated.select("door_name").distinct()
    return (
        sensors.where(F.col("door_name").isNotNull())
        .select("door_name", "store_id")
        .join(fed, "door_name", "left_semi")
    )


def complete_hour_grid(curated: DataFrame, sensors: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END, fill: float | None = None,
                       keep_store: bool = False) -> DataFrame:
    """Exactly twelve slots per open day for every provider-fed catalog door.

    ``present`` tells whether the provider delivered the slot; a delivered
    NULL stays NULL, and only absent slots take ``fill``.
    """
    grid = door_slot_grid(provider_doors(curated, sensors), start, end)
    delivered = curated.select(*SLOT, "visits_nb", F.lit(True).alias("present"))
    present = F.coalesce("present", F.lit(False))
    value = F.when(present, F.col("visits_nb")).otherwise(F.lit(fill).cast("double"))
    columns = ["door_name"] + (["store_id"] if keep_store else []) + ["open_date", "hour"]
    # Readings compress so well that Spark takes a large table for one that it can broadcast.
    return grid.join(delivered.hint("merge"), SLOT, "left").select(
        *columns, value.alias("visits_nb"), present.alias("present")
    )


def reduce_fault_log(faults: DataFrame) -> DataFrame:
    """One log entry per slot: ``breakdown`` if any row says so, else ``dysfunction``."""
    return faults.groupBy(*SLOT).agg(
        F.when(F.bool_or(F.col("fault") == "breakdown"), F.lit("breakdown"))
        .otherwise(F.lit("dysfunction"))
        .alias("fault")
    )


def apply_fault_entries(df: DataFrame, log: DataFrame, factor: float,
                        col: str = "visits_nb") -> DataFrame:
    """Join a reduced log onto ``df`` by slot and apply it to ``col``.

    Breakdown slots become NULL (the row stays); dysfunction slots are
    multiplied by ``factor`` as a double with no rounding; other slots are
    unchanged.  Log entries without a matching row are ignored.
    """
    # Like the readings, the log compresses too well for Spark to guess its size.
    joined = df.join(log.hint("merge"), SLOT, "left")
    value = (
        F.when(F.col("fault") == "breakdown", F.lit(None).cast("double"))
        .when(F.col("fault") == "dysfunction", F.col(col).cast("double") * F.lit(float(factor)))
        .otherwise(F.col(col).cast("double"))
    )
    return joined.withColumn(col, value)


def correct_undercounts(curated: DataFrame, faults: DataFrame,
                        factor: float = CORRECTION_FACTOR) -> DataFrame:
    """Undo logged undercounts (times ``factor``) and blank logged breakdowns."""
    return apply_fault_entries(curated, reduce_fault_log(faults), factor).select(
        *SLOT, "visits_nb", "fault"
    )


def curate_door_readings(curated: DataFrame, sensors: DataFrame, faults: DataFrame,
                         start: date = DEFAULT_START, end: date = DEFAULT_END,
                         factor: float = CORRECTION_FACTOR) -> DataFrame:
    """Trusted hourly readings: grid of the latest loads with logged faults applied.

    ``state`` is ``missing`` for an absent slot, else the logged fault, else
    ``null`` for a NULL value, else ``ok``.
    """
    grid = complete_hour_grid(curated, sensors, start, end, keep_store=True)
    fixed = apply_fault_entries(grid, reduce_fault_log(faults), factor)
    state = (
        F.when(~F.col("present"), F.lit("missing"))
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("visits_nb").isNull(), F.lit("null"))
        .otherwise(F.lit("ok"))
    )
    return fixed.select(
        "door_name", "store_id", "open_date", "hour",
        F.when(F.col("present"), F.col("visits_nb")).alias("visits_nb"),
        "present", "fault", state.alias("state"),
    )


def nest_day_visits(curated: DataFrame) -> DataFrame:
    """One row per door and day with its readings as an hour-ordered list.

    Structs are collected whole, so NULL readings stay as elements.  A group
    is one door-day of open slots (at most twelve elements).
    """
    return curated.groupBy("door_name", "open_date").agg(
        F.sort_array(F.collect_list(F.struct("hour", "visits_nb"))).alias("datas"),
        F.count("*").cast("int").alias("n_readings"),
        F.count_if(F.col("visits_nb").isNull()).cast("int").alias("n_null"),
    )


def outage_runs(grid: DataFrame, blank_states=("missing", "breakdown", "null")) -> DataFrame:
    """Maximal runs of consecutive blank hours per door and day.

    Gaps-and-islands: among blank hours ordered by hour, ``hour - row_number``
    is constant within a run.  The window is one door-day (twelve rows).
    """
    blank = grid.where(F.col("state").isin(list(blank_states)))
    order = Window.partitionBy("door_name", "open_date").orderBy("hour")
    runs = blank.withColumn("run", F.col("hour") - F.row_number().over(order))
    return runs.groupBy("door_name", "open_date", "run").agg(
        F.min("hour").alias("start_hour"),
        F.max("hour").alias("end_hour"),
        F.count("*").cast("int").alias("n_hours"),
        F.count_if(F.col("state") == "missing").cast("int").alias("n_missing"),
    ).drop("run")


def reading_completeness(readings: DataFrame, sensors: DataFrame,
                         start: date = DEFAULT_START, end: date = DEFAULT_END,
                         late_after_days: int = 3) -> DataFrame:
    """Per door and open day: delivered, NULL, missing, restated and late slots.

    One aggregate per slot gives both the number of distinct loads and the
    latest load, so the raw export is read and shuffled once.
    """
    per_load = open_slot_rows(readings).groupBy(*SLOT, "loaded_at").agg(
        F.max("visits_nb").alias("visits_nb")
    )
    per_slot = per_load.groupBy(*SLOT).agg(
        F.count("*").alias("n_loads"),
        F.max_by("visits_nb", "loaded_at").alias("latest_value"),
        F.max("loaded_at").alias("latest_load"),
    )
    late_from = F.date_add("open_date", late_after_days).cast("timestamp_ntz")
    per_day = per_slot.groupBy("door_name", "open_date").agg(
        F.count("*").cast("int").alias("n_present"),
        F.count_if(F.col("latest_value").isNull()).cast("int").alias("n_null"),
        F.count_if(F.col("n_loads") > 1).cast("int").alias("n_restated"),
        F.count_if(F.col("latest_load") > late_from).cast("int").alias("n_late"),
    )
    curated_doors = per_slot.select("door_name")
    days = (
        sensors.where(F.col("door_name").isNotNull()).select("door_name")
        .join(curated_doors.distinct(), "door_name", "left_semi")
        .withColumn("open_date", F.explode(open_day_calendar(start, end)))
    )
    zero = F.lit(0).cast("int")
    return days.join(per_day, ["door_name", "open_date"], "left").select(
        "door_name",
        "open_date",
        F.coalesce("n_present", zero).alias("n_present"),
        F.coalesce("n_null", zero).alias("n_null"),
        (F.lit(12) - F.coalesce("n_present", zero)).cast("int").alias("n_missing"),
        F.coalesce("n_restated", zero).alias("n_restated"),
        F.coalesce("n_late", zero).alias("n_late"),
    )


def merge_provider_feeds(export: DataFrame, api: DataFrame) -> DataFrame:
    """One row per slot from the export and the API feed, the later delivery winning.

    ``export`` has the curated columns (``loaded_at``), ``api`` the ingested
    ones (``fetched_at``).  API rows outside open slots are dropped.  On equal
    times the export wins.
    """
    export_rows = export.select(
        *SLOT, "visits_nb", F.col("loaded_at").alias("received"),
        F.lit(1).alias("rank"), F.lit("export").alias("source"),
    )
    api_rows = open_slot_rows(api).select(
        *SLOT, "visits_nb", F.col("fetched_at").alias("received"),
        F.lit(0).alias("rank"), F.lit("api").alias("source"),
    )
    best = export_rows.unionByName(api_rows).groupBy(*SLOT).agg(
        F.max(F.struct("received", "rank", "source", "visits_nb")).alias("w")
    )
    return best.select(*SLOT, "w.visits_nb", "w.source", "w.received")


def reconcile_counter_vs_provider(footfall: DataFrame, curated: DataFrame) -> DataFrame:
    """Per slot held by both, the in-house count next to the provider's curated reading.

    ``diff`` is reported minus counted and ``ratio`` reported over counted;
    both are NULL when the provider reported NULL, the ratio also when
    nobody was counted.
    """
    counted = footfall.select(*SLOT, F.col("visits_nb").alias("counted"))
    reported = curated.select(*SLOT, F.col("visits_nb").alias("reported"))
    return counted.join(reported, SLOT).select(
        *SLOT, "counted", "reported",
        (F.col("reported") - F.col("counted")).alias("diff"),
        F.when(F.col("counted") != 0, F.col("reported") / F.col("counted")).alias("ratio"),
    )


def provider_delivery_sla(readings: DataFrame, sensors: DataFrame,
                          close_hour: int = 20) -> DataFrame:
    """How long after each day's close the provider delivered its readings.

    Per catalog door and open day with open-slot rows in the export: hours
    from the close (``close_hour`` on the day) to the first and to the last
    load, the number of distinct loads and the slots delivered.
    """
    doors = sensors.where(F.col("door_name").isNotNull()).select("door_name").distinct()
    close = F.col("open_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(close_hour))
    per_day = open_slot_rows(readings).groupBy("door_name", "open_date").agg(
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
        # Both sets are small per door-day (a few loads, at most 12 hours).
        F.size(F.collect_set("loaded_at")).cast("long").alias("n_loads"),
        F.size(F.collect_set("hour")).cast("int").alias("n_slots"),
    )

    def hours(ts: str):
        return F.timestamp_diff("SECOND", close, F.col(ts)) / 3600.0

    return per_day.join(doors, "door_name", "left_semi").select(
        "door_name", "open_date",
        hours("first_load").alias("first_delay_h"),
        hours("last_load").alias("last_delay_h"),
        "n_loads", "n_slots",
    )
