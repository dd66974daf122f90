"""In-house counters: dead hours filled in, and the provider's figures brought to their level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = ["door_name", "open_date", "hour"]


def repair_silent_counters(footfall: DataFrame, min_usual: float = 20) -> DataFrame:
    """Fill hours in which a counter was dead with the door's usual visits.

    A run of hours without a visit is taken for a dead counter when the door
    usually has at least ``min_usual`` visits in these hours of that weekday.
    Days on which a door counted nobody at all don't lower what is usual.
    ``counted`` keeps the original count; hours with a count never change.
    """
    # A door has twelve rows a day; with all of them in one task, every window below needs no further shuffle.
    rows = footfall.repartition("door_name")
    day = Window.partitionBy("door_name", "open_date")
    weekday_hour = Window.partitionBy("door_name", F.weekday("open_date"), "hour")
    zero = F.col("visits_nb") == 0
    usual = F.avg(F.when(F.col("day_visits") > 0, F.col("visits_nb"))).over(weekday_hour)
    runs = (rows.withColumn("day_visits", F.sum("visits_nb").over(day))
            .withColumn("usual", F.coalesce(usual, F.lit(0.0)))
            # Zeros between the same two counts share the number of counts before them.
            .withColumn("run", F.count_if(~zero).over(day.orderBy("hour"))))
    of_run = F.sum(F.when(zero, F.col("usual"))).over(Window.partitionBy("door_name", "open_date", "run"))
    # Means are fractions, so a sum may miss a whole number by a last digit.
    silent = zero & (F.round(of_run, 9) >= min_usual)
    return runs.withColumn("silent", silent).select(
        "door_name", "store_id", "open_date", "hour", F.col("visits_nb").alias("counted"), "silent",
        F.when(F.col("silent"), F.col("usual")).otherwise(F.col("visits_nb").cast("double")).alias("visits_nb"))


def calibrate_provider_doors(footfall: DataFrame, merged: DataFrame, faults: DataFrame) -> DataFrame:
    """Each door's factor from the provider's figures to the in-house counts, and the mean error before and after.

    Only hours that both feeds hold, with a provider's figure and without a
    logged fault, are compared.  A door whose figures sum to nothing or less
    has no factor.
    """
    slots = (footfall.select(*SLOT, F.col("visits_nb").alias("count"))
             .join(merged.where("visits_nb IS NOT NULL").select(*SLOT, F.col("visits_nb").alias("figure")), SLOT)
             .join(faults.select(*SLOT), SLOT, "left_anti"))
    door = Window.partitionBy("door_name")
    reported = F.sum("figure").over(door)
    rows = slots.withColumn("factor", F.when(reported > 0, F.sum("count").over(door) / reported))
    error = lambda figure: F.round(F.avg(F.abs(figure - F.col("count"))), 9)
    return rows.groupBy("door_name").agg(
        F.count("*").alias("n_hours"), F.sum("count").alias("counted"), F.sum("figure").alias("reported"),
        F.max("factor").alias("factor"), error(F.col("figure")).alias("error_before"),
        error(F.col("figure") * F.col("factor")).alias("error_after"))
