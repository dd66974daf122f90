"""Sensor faults: applying the maintenance log, fault rates, audits and refits.

The provider's sensors fail in two ways: an undercount (a tenth of the true
count) and a breakdown (no value).  The maintenance log labels some of these
faults; detection from the values labels others.  These operators apply,
measure and reconcile both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.config import (
    DEFAULT_PCT_BREAKDOWN,
    DEFAULT_PCT_DYSFUNCTION,
    DYSFUNCTION_RATIO,
    UNDERCOUNT_FACTOR,
)
from doorcount.operators.profiles import fault_flag, with_hour_weight
from doorcount.operators.readings import apply_fault_entries, reduce_fault_log
from doorcount.session import reliable_checkpoint

SLOT = ["door_name", "open_date", "hour"]


def apply_sensor_faults(footfall: DataFrame, faults: DataFrame,
                        factor: float = UNDERCOUNT_FACTOR) -> DataFrame:
    """What a faulty provider sensor would have reported for clean counts.

    Logged breakdowns blank the slot (the row stays); logged undercounts
    scale it by ``factor`` with no rounding (47 -> 4.7).  Other hours keep
    their counts.
    """
    return apply_fault_entries(footfall, reduce_fault_log(faults), factor).select(
        *SLOT, "visits_nb", "fault"
    )


def sensor_fault_rates(curated: DataFrame, faults: DataFrame) -> DataFrame:
    """Logged fault rates per door over its door-days with curated readings.

    A door-day is a breakdown day when the log has a breakdown at any hour,
    and a dysfunction day when the log has any row for it.
    """
    door_days = curated.select("door_name", "open_date").distinct()
    logged = faults.groupBy("door_name", "open_date").agg(
        F.bool_or(F.col("fault") == "breakdown").alias("breakdown_day"),
        F.lit(True).alias("fault_day"),
    )
    days = door_days.join(logged, ["door_name", "open_date"], "left")
    return days.groupBy("door_name").agg(
        F.count("*").alias("open_days"),
        F.count_if(F.coalesce("fault_day", F.lit(False))).alias("dysfunction_days"),
        F.count_if(F.coalesce("breakdown_day", F.lit(False))).alias("breakdown_days"),
    ).select(
        "door_name", "open_days", "dysfunction_days", "breakdown_days",
        (F.col("dysfunction_days") / F.col("open_days")).alias("pct_dysfunction"),
        (F.col("breakdown_days") / F.col("open_days")).alias("pct_breakdown"),
    )


def audit_sensor_faults(flagged: DataFrame, sensors: DataFrame) -> DataFrame:
    """Detected fault-day rates per door next to the catalog's configured probabilities.

    A door-day counts as a breakdown day if any reading is flagged
    breakdown, and as a dysfunction day if any reading is flagged at all.
    These are flagged-day rates, not true fault rates.
    """
    per_day = flagged.groupBy("door_name", "open_date").agg(
        F.bool_or(F.col("flag") == "breakdown").alias("breakdown_day"),
        F.bool_or(F.col("flag").isNotNull()).alias("fault_day"),
    )
    per_door = per_day.groupBy("door_name").agg(
        F.count("*").alias("open_days"),
        F.count_if(F.coalesce("fault_day", F.lit(False))).alias("n_dys"),
        F.count_if(F.coalesce("breakdown_day", F.lit(False))).alias("n_brk"),
    )
    configured = sensors.where(F.col("door_name").isNotNull()).select(
        "door_name",
        F.coalesce("pct_dysfunction", F.lit(DEFAULT_PCT_DYSFUNCTION)).alias("configured_dysfunction"),
        F.coalesce("pct_breakdown", F.lit(DEFAULT_PCT_BREAKDOWN)).alias("configured_breakdown"),
    )
    return per_door.join(configured, "door_name", "left").select(
        "door_name",
        "open_days",
        (F.col("n_dys") / F.col("open_days")).alias("pct_dysfunction"),
        (F.col("n_brk") / F.col("open_days")).alias("pct_breakdown"),
        "configured_dysfunction",
        "configured_breakdown",
    )


def unlogged_faults(flagged: DataFrame, faults: DataFrame) -> DataFrame:
    """Slots where detection and the maintenance log disagree.

    ``unlogged``: flagged but not logged; ``unseen``: logged but not flagged;
    ``mismatch``: both, with different kinds.
    """
    log = reduce_fault_log(faults).withColumnRenamed("fault", "logged_fault")
    rows = flagged.join(log, SLOT, "left")
    kind = (
        F.when(F.col("flag").isNotNull() & F.col("logged_fault").isNull(), F.lit("unlogged"))
        .when(F.col("flag").isNull() & F.col("logged_fault").isNotNull(), F.lit("unseen"))
        .when(F.col("flag") != F.col("logged_fault"), F.lit("mismatch"))
    )
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        *SLOT, "visits_nb", "expected_visits", "flag", "logged_fault", "kind")


def open_day_number(open_date):
    """Consecutive number of open days: Monday 2026-01-05 and Saturday 2026-01-10 are
    5 apart, Saturday and the next Monday 1 apart (Sundays are skipped)."""
    day = F.datediff(open_date, F.lit("1970-01-05").cast("date"))
    return F.floor(day / 7) * 6 + F.pmod(day, 7)


def sensor_fault_episodes(flagged: DataFrame) -> DataFrame:
    """Runs of consecutive open days on which a door has at least one flagged reading.

    Sundays never break a run, a day without a flagged reading does.  Each
    run gives its first and last day, its length in open days and its
    flagged readings by kind: when a sensor went wrong and when it was fixed.
    """
    days = flagged.where(F.col("flag").isNotNull()).groupBy("door_name", "open_date").agg(
        F.count_if(F.col("flag") == "breakdown").alias("n_breakdown"),
        F.count_if(F.col("flag") == "dysfunction").alias("n_dysfunction"),
    ).withColumn("day_no", open_day_number(F.col("open_date")))
    order = Window.partitionBy("door_name").orderBy("day_no")
    runs = days.withColumn("run", F.col("day_no") - F.row_number().over(order))
    return runs.groupBy("door_name", "run").agg(
        F.min("open_date").alias("first_day"),
        F.max("open_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("n_breakdown").alias("n_breakdown"),
        F.sum("n_dysfunction").alias("n_dysfunction"),
    ).drop("run")


def refit_profile_until_stable(curated: DataFrame, sensors: DataFrame, dayparts: DataFrame,
                               ratio: float = DYSFUNCTION_RATIO,
                               max_rounds: int = 20) -> DataFrame:
    """Alternate fitting and flagging per door until the flags stop changing.

    Round 0 flags every reading with the catalog mean.  Each round fits the
    mean and sample deviation of the unweighted readings whose flag is NULL,
    then re-flags the door's readings against ``fitted mean x weight``.  A
    door stops at the first round that changes none of its flags, or after
    ``max_rounds``; its last fit and flag count are then final, since
    refitting the same flags would give the same fit again.

    Each round works only on the readings of doors still moving: one
    per-door aggregate, one join on the door key and one per-door outcome.
    Settled doors leave the loop with their one-row result, so the work per
    round shrinks as doors converge.  The moving readings and each round's
    outcome are checkpointed to the shared checkpoint folder, keeping the
    lineage one round deep; the driver only asks whether any door still
    moves.
    """
    profile = sensors.where(F.col("door_name").isNotNull()).select("door_name", "avg_door_passes")
    rows = with_hour_weight(curated.select(*SLOT, "visits_nb"), dayparts)
    rows = reliable_checkpoint(rows.join(profile, "door_name", "left").select(
        *SLOT, "visits_nb", "weight",
        F.try_divide("visits_nb", "weight").alias("unweighted"),
        fault_flag("visits_nb", F.col("avg_door_passes") * F.col("weight"), ratio).alias("flag"),
    ))
    settled = []
    for round_no in range(1, max_rounds + 1):
        fit = rows.where(F.col("flag").isNull()).groupBy("door_name").agg(
            F.avg("unweighted").alias("fit_avg"),
            F.stddev_samp("unweighted").alias("fit_std"),
            F.count("unweighted").alias("fit_n"),
        )
        refit = rows.join(fit, "door_name", "left").withColumn(
            "new_flag", fault_flag("visits_nb", F.col("fit_avg") * F.col("weight"), ratio))
        outcome = reliable_checkpoint(refit.groupBy("door_name").agg(
            F.bool_or(~F.col("flag").eqNullSafe(F.col("new_flag"))).alias("changed"),
            F.first("fit_avg").alias("avg_door_passes"),
            F.first("fit_std").alias("std_door_passes"),
            F.coalesce(F.first("fit_n"), F.lit(0)).cast("long").alias("n_readings"),
            F.count_if(F.col("new_flag") == "dysfunction").cast("long").alias("n_flagged"),
        ))
        last = round_no == max_rounds
        done = outcome if last else outcome.where(~F.col("changed"))
        settled.append(done.select(
            "door_name", "avg_door_passes", "std_door_passes", "n_readings", "n_flagged",
            F.lit(round_no).alias("rounds"), (~F.col("changed")).alias("converged"),
        ))
        moving = outcome.where(F.col("changed")).select("door_name")
        if last or moving.isEmpty():
            break
        rows = reliable_checkpoint(
            refit.join(moving, "door_name", "left_semi").select(
                *SLOT, "visits_nb", "weight", "unweighted", F.col("new_flag").alias("flag")))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(
        "door_name", "avg_door_passes", "std_door_passes", "n_readings", "n_flagged",
        F.col("rounds").cast("int").alias("rounds"), "converged",
    )
