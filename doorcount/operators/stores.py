"""Whole stores: visits against their usual range and receipts, and crossings while they are closed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.functions.calendar import hour_of, is_open_slot
from doorcount.operators.readings import apply_fault_entries, complete_hour_grid, reduce_fault_log


def after_hours_incidents(passages: DataFrame, sensors: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Crossings made while shops are closed, as one row per incident of a store.

    A crossing that follows another of its store by at most ``gap_minutes``
    belongs to the same incident, whatever the door, also past midnight.
    Repeats of a passage count once.

    Incidents are first built within each day, so that a busy store is spread
    over many tasks; only these meet per store, to be joined at midnight.
    """
    doors = sensors.where(F.col("door_name").isNotNull()).select("door_name", "store_id").distinct()
    closed = passages.where(F.col("ts").isNotNull() & ~is_open_slot(F.to_date("ts"), hour_of("ts"))).select(
        "passage_id", "door_name", "ts").distinct().join(doors, "door_name")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def numbered(rows: DataFrame, begin: str, end: str, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(begin, end)
        new = F.when(F.col(begin) > F.lag(end).over(order) + gap, 1).otherwise(0)
        return rows.withColumn("new", new).withColumn("incident", F.sum("new").over(order))

    within_days = numbered(closed.withColumn("day", F.to_date("ts")), "ts", "ts", ["store_id", "day"]).groupBy(
        "store_id", "day", "incident").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                           F.count("*").alias("n"), F.collect_set("door_name").alias("doors"))
    return numbered(within_days.drop("incident"), "first_ts", "last_ts", ["store_id"]).groupBy("store_id", "incident").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n_passages"),
        # A store has a handful of doors.
        F.size(F.array_distinct(F.flatten(F.collect_list("doors")))).alias("n_doors")).drop("incident")


def store_day_visits(footfall: DataFrame) -> DataFrame:
    """Visits per store and open day, over all doors and hours."""
    return footfall.groupBy("store_id", "open_date").agg(F.sum("visits_nb").alias("visits"))


def store_visit_anomalies(footfall: DataFrame, reach: float = 1.5) -> DataFrame:
    """Store-days whose visits lie outside the store's usual range for that weekday.

    The range reaches ``reach`` times the distance between the quartiles
    beyond them.  Quartiles are exact, interpolated between neighbouring days,
    and include the judged day and days without visits.
    """
    weekdays = store_day_visits(footfall).groupBy("store_id", F.weekday("open_date").alias("weekday")).agg(
        F.percentile("visits", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.collect_list(F.struct("open_date", "visits")).alias("days"))
    low, high = F.col("q")[0], F.col("q")[1]
    days = weekdays.select("store_id", (low - reach * (high - low)).alias("usual_low"),
                           (high + reach * (high - low)).alias("usual_high"), F.inline("days"))
    kind = F.when(F.col("visits") < F.col("usual_low"), "low").when(F.col("visits") > F.col("usual_high"), "high")
    return days.select("store_id", "open_date", "visits", "usual_low", "usual_high", kind.alias("kind")).where("kind IS NOT NULL")


def store_conversion_baseline(footfall: DataFrame, receipts: DataFrame) -> DataFrame:
    """Daily visits of each store beside its receipts, and its daily and usual share of visits with a sale.

    The usual share (``baseline``) is the sum of receipts over the sum of
    visits, both over the days that have a share of their own.  Days without
    receipts data keep NULL, never 0; days on which nobody was counted have no
    share.  Repeated receipt rows count once.
    """
    sales = receipts.groupBy("store_id", F.col("sale_date").alias("open_date")).agg(F.max("n_receipts").alias("n_receipts"))
    share = F.when(F.col("visits") != 0, F.try_divide("n_receipts", "visits"))
    days = store_day_visits(footfall).join(sales, ["store_id", "open_date"], "left").withColumn("conversion", share)
    counted = lambda column: F.sum(F.when(F.col("conversion").isNotNull(), F.col(column))).over(Window.partitionBy("store_id"))
    return days.select("store_id", "open_date", "visits", "n_receipts", "conversion",
                       F.try_divide(counted("n_receipts"), counted("visits")).alias("baseline"))


def provider_store_visits(merged: DataFrame, expected: DataFrame, sensors: DataFrame, faults: DataFrame,
                          start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Daily visits of each store from the provider's merged feeds, undercounts corrected and blanks filled.

    Every catalog door with a merged reading has all hours of all open days.
    Hours without a value, or with a logged breakdown, take the door's expected
    visits; where there is no expectation they stay unknown and add nothing.
    """
    grid = complete_hour_grid(merged, sensors, start, end, keep_store=True)
    hours = apply_fault_entries(grid, reduce_fault_log(faults), factor=10.0).join(
        expected.select("door_name", "hour", "expected_visits"), ["door_name", "hour"], "left")
    blank, known = F.col("visits_nb").isNull(), F.col("expected_visits").isNotNull()
    # Doors are added up first, so that a large store's hours are not shuffled by store.
    doors = hours.groupBy("door_name", "store_id", "open_date").agg(
        F.sum(F.coalesce("visits_nb", F.col("expected_visits").cast("double"))).alias("visits"),
        F.count_if(blank & known).alias("n_imputed"), F.count_if(blank & ~known).alias("n_unknown"))
    return doors.groupBy("store_id", "open_date").agg(
        F.count("*").cast("int").alias("n_doors"), F.sum("visits").alias("visits"),
        F.sum("n_imputed").cast("int").alias("n_imputed"), F.sum("n_unknown").cast("int").alias("n_unknown"))


def receipts_change_drivers(baseline: DataFrame) -> DataFrame:
    """Each store's weekly change in receipts, split into the part of its visits and the part of its conversion.

    ``baseline`` is the result of :func:`store_conversion_baseline`.  A week is
    compared with the one before over the weekdays that have a conversion in
    both; without any, only ``n_days`` is known.
    """
    before = Window.partitionBy("store_id", F.weekday("open_date")).orderBy("open_date")
    days = baseline.select("*", *(F.lag(c).over(before).alias(f"prev_{c}") for c in ("open_date", "visits", "n_receipts", "conversion")))
    both = F.col("conversion").isNotNull() & F.col("prev_conversion").isNotNull()
    total = lambda column, name: F.sum(F.when(both, F.col(column))).alias(name)
    weeks = days.where("prev_open_date IS NOT NULL").groupBy(
        "store_id", F.to_date(F.date_trunc("week", "open_date")).alias("week_start")).agg(
        F.count_if(both).cast("int").alias("n_days"), total("visits", "visits"), total("prev_visits", "prev_visits"),
        total("n_receipts", "n_receipts"), total("prev_n_receipts", "prev_receipts"))
    traffic = (F.col("visits") - F.col("prev_visits")) * F.col("prev_receipts") / F.col("prev_visits")
    return weeks.select("*", F.round(traffic, 9).alias("traffic_effect"),
                        F.round(F.col("n_receipts") - F.col("prev_receipts") - traffic, 9).alias("conversion_effect"))
