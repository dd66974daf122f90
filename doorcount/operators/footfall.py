"""In-house footfall: the complete hourly visit table and its reports.

``build_hourly_footfall`` is the core table of the footfall dashboard: twelve
opening hours for every open day of every catalog door, zero where nobody
passed.  The reports below all start from its rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.functions.calendar import (
    hour_of,
    is_open_slot,
    open_day_calendar,
    open_hours,
    week_start,
)
from doorcount.operators.passages import visits_per_slot

SLOT = ["door_name", "open_date", "hour"]


def _peak_key(visits: str, hour: str):
    """One long ordering hours by visits, then earliest hour: ``max`` of it
    is the peak, and a long keeps the aggregate hash-based (a struct would
    force a sort-based one)."""
    return F.col(visits).cast("long") * 100 + (99 - F.col(hour))


def _peak_hour(key: str):
    return (99 - F.pmod(F.col(key), 100)).cast("int")


def _peak_visits(key: str):
    return F.floor(F.col(key) / 100).cast("long")


def door_slot_grid(doors: DataFrame, start: date, end: date) -> DataFrame:
    """Every open slot of every row of ``doors`` from ``start`` to ``end``.

    Each door row is expanded in place by generators (open dates, then
    hours), so the grid needs no join and no shuffle.
    """
    return (
        doors.withColumn("open_date", F.explode(open_day_calendar(start, end)))
        .withColumn("hour", F.explode(open_hours()))
    )


def open_slot_passages(passages: DataFrame, start: date, end: date) -> DataFrame:
    """Crossings that fall in an open slot of the span, keyed by slot.

    The bound on ``ts`` is stated on the raw column so that the Parquet scan
    can skip row groups; the weekday and hour tests run after it.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end), 1).cast("timestamp_ntz")
    return (
        passages.where(
            F.col("door_name").isNotNull() & (F.col("ts") >= lo) & (F.col("ts") < hi)
        )
        .select(
            "passage_id",
            "door_name",
            F.to_date("ts").alias("open_date"),
            hour_of("ts").alias("hour"),
            "ts",
            "received_at",
        )
        .where(is_open_slot("open_date", "hour"))
    )


def hourly_open_counts(passages: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct passages per slot for open slots of the span (any door name)."""
    return visits_per_slot(open_slot_passages(passages, start, end))


def build_hourly_footfall(passages: DataFrame, sensors: DataFrame,
                          start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Complete hourly visits per catalog door: 12 rows per door and open day.

    Counts are distinct passages whose door name equals the catalog key byte
    for byte and whose wall-clock time falls in the slot, however late they
    arrived.  Slots without passages get 0.  The counting aggregates the raw
    crossings first; only the per-slot counts meet the catalog grid.
    """
    grid = door_slot_grid(
        sensors.where(F.col("door_name").isNotNull()).select("door_name", "store_id"),
        start,
        end,
    )
    counts = hourly_open_counts(passages, start, end)
    return grid.join(counts, SLOT, "left").select(
        "door_name",
        "store_id",
        "open_date",
        "hour",
        F.coalesce("visits_nb", F.lit(0)).cast("long").alias("visits_nb"),
    )


def door_day_totals(footfall: DataFrame) -> DataFrame:
    """Visits per door and open day (sum of its 12 hours)."""
    return footfall.groupBy("door_name", "store_id", "open_date").agg(
        F.sum("visits_nb").alias("day_visits")
    )


def daily_store_footfall(footfall: DataFrame) -> DataFrame:
    """Visits per store and open day, with the busiest door and the peak hour.

    Ties for the busiest door go to the smallest door name (byte order),
    taken with ``min`` over a struct whose first field is the negated visits;
    ties for the peak hour go to the earliest hour.
    """
    by_door = door_day_totals(footfall).groupBy("store_id", "open_date").agg(
        F.sum("day_visits").alias("visits"),
        F.count("*").cast("int").alias("n_doors"),
        F.min(F.struct((-F.col("day_visits")).alias("neg"), F.col("door_name"))).alias("best_door"),
    )
    by_hour = (
        footfall.groupBy("store_id", "open_date", "hour")
        .agg(F.sum("visits_nb").alias("hour_visits"))
        .groupBy("store_id", "open_date")
        .agg(F.max(_peak_key("hour_visits", "hour")).alias("best_hour"))
    )
    return by_door.join(by_hour, ["store_id", "open_date"]).select(
        "store_id",
        "open_date",
        "visits",
        "n_doors",
        F.col("best_door.door_name").alias("busiest_door"),
        _peak_hour("best_hour").alias("peak_hour"),
    )


def door_share_of_store(footfall: DataFrame) -> DataFrame:
    """Each door's share of its store's visits per ISO week (named by Monday)."""
    weekly = footfall.groupBy(
        "door_name", "store_id", week_start("open_date").alias("week_start")
    ).agg(F.sum("visits_nb").alias("door_visits"))
    store_week = Window.partitionBy("store_id", "week_start")
    return weekly.withColumn(
        "store_visits", F.sum("door_visits").over(store_week)
    ).select(
        "door_name",
        "store_id",
        "week_start",
        "door_visits",
        "store_visits",
        F.when(F.col("store_visits") != 0, F.col("door_visits") / F.col("store_visits"))
        .alias("share"),
    )


def weekday_hour_profile(footfall: DataFrame) -> DataFrame:
    """Average and maximum visits per door, weekday (1 Monday .. 6 Saturday) and hour."""
    return footfall.groupBy(
        "door_name", (F.weekday("open_date") + 1).alias("weekday"), "hour"
    ).agg(
        F.count("*").cast("int").alias("n_days"),
        F.avg("visits_nb").alias("avg_visits"),
        F.max("visits_nb").alias("max_visits"),
    )


def peak_hour_per_door_day(footfall: DataFrame) -> DataFrame:
    """Each door's busiest hour per open day (earliest on ties, NULL on empty days)."""
    per_day = footfall.groupBy("door_name", "open_date").agg(
        F.sum("visits_nb").alias("day_visits"),
        F.max(_peak_key("visits_nb", "hour")).alias("best"),
    )
    empty = F.col("day_visits") == 0
    return per_day.select(
        "door_name",
        "open_date",
        "day_visits",
        F.when(~empty, _peak_hour("best")).alias("peak_hour"),
        F.when(empty, F.lit(0).cast("long")).otherwise(_peak_visits("best")).alias("peak_visits"),
        F.when(~empty, _peak_visits("best") / F.col("day_visits")).alias("peak_share"),
    )


def top_doors_per_store(footfall: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` busiest doors over the span, numbered without shared ranks.

    The ranking window is per store, and a store holds a handful of doors,
    so no window partition grows with the data.
    """
    totals = footfall.groupBy("store_id", "door_name").agg(F.sum("visits_nb").alias("visits"))
    order = Window.partitionBy("store_id").orderBy(F.desc("visits"), F.asc("door_name"))
    return (
        totals.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("store_id", "rank", "door_name", "visits")
    )


def week_over_week_store_visits(footfall: DataFrame) -> DataFrame:
    """Each store's weekly visits against the week before."""
    weekly = footfall.groupBy("store_id", week_start("open_date").alias("week_start")).agg(
        F.sum("visits_nb").alias("visits")
    )
    order = Window.partitionBy("store_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(order)
    prev = F.when(F.date_add(prev_week, 7) == F.col("week_start"), F.lag("visits").over(order))
    return weekly.withColumn("prev_visits", prev).select(
        "store_id",
        "week_start",
        "visits",
        "prev_visits",
        F.when(F.col("prev_visits") != 0,
               (F.col("visits") - F.col("prev_visits")) / F.col("prev_visits")).alias("change"),
    )


def rolling_7day_door_visits(footfall: DataFrame) -> DataFrame:
    """Each door's visits over the seven calendar days ending on each open day.

    A range window over the day number covers d-6 .. d, so closed days and
    days before the span simply contribute nothing.
    """
    days = door_day_totals(footfall).withColumn(
        "day_no", F.datediff("open_date", F.lit(date(1970, 1, 1)))
    )
    window = Window.partitionBy("door_name").orderBy("day_no").rangeBetween(-6, 0)
    return days.select(
        "door_name",
        "open_date",
        "day_visits",
        F.sum("day_visits").over(window).alias("visits_7d"),
        F.count("*").over(window).cast("int").alias("n_open_days"),
    )


def late_passage_restatement(passages: DataFrame, sensors: DataFrame,
                             start: date = DEFAULT_START, end: date = DEFAULT_END,
                             cutoff_hour: int = 6) -> DataFrame:
    """Door-day counts that changed because passages arrived after the daily close.

    A passage is on time when it was received at or before ``cutoff_hour`` on
    the day after its crossing date.  Passages are deduplicated per door-day,
    counted, and only then matched to the catalog.
    """
    cutoff = (
        F.date_add("open_date", 1).cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), F.lit(cutoff_hour))
    )
    per_passage = (
        open_slot_passages(passages, start, end)
        .groupBy("door_name", "open_date", "passage_id")
        .agg(F.max("received_at").alias("received_at"), F.max("ts").alias("ts"))
        .withColumn("late", F.col("received_at") > cutoff)
    )
    per_day = per_passage.groupBy("door_name", "open_date").agg(
        F.count("*").alias("final_visits"),
        F.count_if(~F.col("late")).alias("on_time_visits"),
        F.max(F.when(F.col("late"), F.timestamp_diff("SECOND", "ts", "received_at")))
        .alias("max_delay_seconds"),
    )
    known = sensors.select("door_name").where(F.col("door_name").isNotNull()).distinct()
    return (
        per_day.where(F.col("final_visits") > F.col("on_time_visits"))
        .join(known, "door_name", "left_semi")
        .select(
            "door_name",
            "open_date",
            "on_time_visits",
            "final_visits",
            (F.col("final_visits") - F.col("on_time_visits")).alias("late_visits"),
            F.col("max_delay_seconds").cast("long"),
        )
    )


def store_hour_heatmap(footfall: DataFrame) -> DataFrame:
    """Visits per store, weekday (1 Monday .. 6 Saturday) and hour, summed over its doors.

    ``avg_visits`` is the mean over the store's open days with that weekday,
    so stores can be ranked by their busiest hours whatever their door count.
    """
    per_day = footfall.groupBy(
        "store_id", "open_date", (F.weekday("open_date") + 1).alias("weekday"), "hour"
    ).agg(F.sum("visits_nb").alias("v"))
    return per_day.groupBy("store_id", "weekday", "hour").agg(
        F.count("*").cast("int").alias("n_days"),
        F.sum("v").alias("visits"),
        F.avg("v").alias("avg_visits"),
    )


def passage_arrival_lag(passages: DataFrame, sensors: DataFrame,
                        start: date = DEFAULT_START, end: date = DEFAULT_END,
                        accuracy: int = 10_000) -> DataFrame:
    """Arrival delay (``received_at - ts`` in whole seconds) per catalog door and open day.

    Counted passages are those of the hourly footfall (distinct, catalog
    doors, open slots of the span).  Gives the median, 90th and 99th
    percentile (quantile summaries merged after the shuffle), the maximum,
    and how many arrived more than one and more than 24 hours after the
    crossing, to size the lateness a continuous count must accept.
    """
    per_passage = (
        open_slot_passages(passages, start, end)
        .groupBy("door_name", "open_date", "passage_id")
        .agg(F.max(F.timestamp_diff("SECOND", "ts", "received_at")).alias("delay"))
    )
    known = sensors.select("door_name").where(F.col("door_name").isNotNull()).distinct()
    per_day = per_passage.groupBy("door_name", "open_date").agg(
        F.count("*").alias("n_passages"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > 3600).alias("n_over_1h"),
        F.count_if(F.col("delay") > 86400).alias("n_over_24h"),
    )
    return per_day.join(known, "door_name", "left_semi").select(
        "door_name", "open_date", "n_passages",
        F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p90_delay_s"),
        F.col("q")[2].alias("p99_delay_s"), "max_delay_s", "n_over_1h", "n_over_24h",
    )


def door_visit_trend(footfall: DataFrame) -> DataFrame:
    """Linear trend of each door's weekly visits over the span.

    ``slope`` is the least-squares change in weekly visits per week
    (``regr_slope`` over the weeks, an ordinary aggregate), and
    ``rel_slope`` the same as a share of the door's mean weekly visits, so
    doors losing traffic stand out whatever their size.
    """
    weekly = footfall.groupBy("door_name", "store_id", week_start("open_date").alias("week")).agg(
        F.sum("visits_nb").cast("double").alias("visits"))
    week_no = (F.datediff("week", F.lit(date(1970, 1, 5))) / 7).cast("double")
    per_door = weekly.groupBy("door_name", "store_id").agg(
        F.count("*").cast("int").alias("n_weeks"),
        F.avg("visits").alias("mean_weekly_visits"),
        F.regr_slope("visits", week_no).alias("slope"),
    )
    return per_door.withColumn(
        "rel_slope",
        F.when(F.col("mean_weekly_visits") != 0, F.col("slope") / F.col("mean_weekly_visits")))
