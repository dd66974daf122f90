"""Sensor profiles: catalog lookups, daypart weights, fitted means and imputation.

The daypart table maps hour bands to multipliers.  It is turned into an
hour -> weight table restricted to the 24 hours of a day, which gives the
broadcast side a proven bound of 24 rows whatever the configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorcount.config import (
    DEFAULT_PCT_BREAKDOWN,
    DEFAULT_PCT_DYSFUNCTION,
    DYSFUNCTION_RATIO,
)
from doorcount.functions.calendar import open_hours
from doorcount.functions.numbers import round_half_even, truncate_toward_zero

SLOT = ["door_name", "open_date", "hour"]


def hour_weights(dayparts: DataFrame) -> DataFrame:
    """``(hour, weight)`` for the hours 0 to 23 covered by a daypart band.

    Bands are ``[start_hour, end_hour)``.  An hour in several bands takes the
    product of their weights, as the bands' multipliers are applied one after
    the other; an hour in no band has no row and weight 1 by default.
    """
    hours = dayparts.select(
        F.explode(F.sequence(
            F.greatest(F.col("start_hour"), F.lit(0)),
            F.least(F.col("end_hour") - 1, F.lit(23)),
        )).alias("hour"),
        "weight",
    ).where(F.col("hour").between(0, 23))
    return F.broadcast(hours.groupBy("hour").agg(F.product("weight").alias("weight")))


def with_hour_weight(df: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Add ``weight`` for ``df.hour`` (1 for hours in no band)."""
    valid = dayparts.where(F.col("start_hour") < F.col("end_hour"))
    return df.join(hour_weights(valid), "hour", "left").withColumn(
        "weight", F.coalesce("weight", F.lit(1.0))
    )


def catalog_profile(sensors: DataFrame) -> DataFrame:
    """Catalog parameters with the default fault probabilities filled in."""
    return sensors.where(F.col("door_name").isNotNull()).select(
        "door_name",
        "store_id",
        "avg_door_passes",
        "std_door_passes",
        F.coalesce("pct_dysfunction", F.lit(DEFAULT_PCT_DYSFUNCTION)).alias("pct_dysfunction"),
        F.coalesce("pct_breakdown", F.lit(DEFAULT_PCT_BREAKDOWN)).alias("pct_breakdown"),
        F.lit(True).alias("door_known"),
    )


def attach_sensor_profile(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Attach each row's door parameters; ``door_known`` is an exact-key match.

    Defaults are applied to the catalog before the join, so unknown doors get
    NULL parameters rather than defaults.
    """
    return df.join(catalog_profile(sensors), "door_name", "left").withColumn(
        "door_known", F.coalesce("door_known", F.lit(False))
    )


def apply_daypart_weights(df: DataFrame, dayparts: DataFrame, col: str = "visits_nb") -> DataFrame:
    """Shape flat hourly counts with the daypart weights.

    The count is rounded half to even, multiplied by its hour's weight (1
    outside every band) and truncated toward zero, in that order: 101.6 at a
    0.5 weight gives 51, -3 gives -1.  Adds ``weight`` and replaces ``col``
    with the shaped count as a long.
    """
    return with_hour_weight(df, dayparts).withColumn(
        col, truncate_toward_zero(round_half_even(col) * F.col("weight")))


def expected_hourly_visits(sensors: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Expected visits per door and opening hour from the configured mean.

    Each catalog door's hourly mean is spread over the opening hours and
    shaped by :func:`apply_daypart_weights`.
    """
    doors = sensors.where(
        F.col("door_name").isNotNull() & F.col("avg_door_passes").isNotNull()
    ).select("door_name", F.col("avg_door_passes").alias("expected_visits"),
             F.explode(open_hours()).alias("hour"))
    return apply_daypart_weights(doors, dayparts, "expected_visits").select(
        "door_name", "hour", "weight", "expected_visits")


def flag_sensor_faults(curated: DataFrame, sensors: DataFrame, dayparts: DataFrame,
                       ratio: float = DYSFUNCTION_RATIO) -> DataFrame:
    """Label readings ``breakdown`` (NULL value), ``dysfunction`` (below ``ratio`` x expected) or NULL."""
    profile = sensors.where(F.col("door_name").isNotNull()).select("door_name", "avg_door_passes")
    rows = with_hour_weight(curated.join(profile, "door_name", "left"), dayparts)
    rows = rows.withColumn("expected_visits", F.col("avg_door_passes") * F.col("weight"))
    return rows.select(*SLOT, "visits_nb", "expected_visits",
                       fault_flag("visits_nb", "expected_visits", ratio).alias("flag"))


def fault_flag(value: str, expected: str | Column, ratio: float) -> Column:
    """Flag expression shared by the fixed-ratio rule and the refitting loop."""
    expected = F.col(expected) if isinstance(expected, str) else expected
    return (
        F.when(F.col(value).isNull(), F.lit("breakdown"))
        .when(expected.isNotNull() & (F.col(value) < F.lit(float(ratio)) * expected), F.lit("dysfunction"))
    )


def unweighted_readings(curated: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Non-null readings divided by their hour's weight (the pre-weight passes)."""
    rows = with_hour_weight(curated.where(F.col("visits_nb").isNotNull()), dayparts)
    return rows.withColumn("unweighted", F.try_divide("visits_nb", "weight"))


def fit_sensor_profile(curated: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Per door: mean, sample deviation and count of the unweighted readings."""
    return unweighted_readings(curated, dayparts).groupBy("door_name").agg(
        F.avg("unweighted").alias("avg_door_passes"),
        F.stddev_samp("unweighted").alias("std_door_passes"),
        F.count("unweighted").alias("n_readings"),
    )


def score_reading_anomalies(curated: DataFrame, sensors: DataFrame, dayparts: DataFrame,
                            limit: float = 3.0) -> DataFrame:
    """z-score of each reading's unweighted value against the configured profile."""
    profile = sensors.where(F.col("door_name").isNotNull()).select(
        "door_name", "avg_door_passes", "std_door_passes")
    rows = with_hour_weight(curated.join(profile, "door_name", "left"), dayparts)
    unweighted = F.try_divide("visits_nb", "weight")
    z = F.when(
        F.col("std_door_passes") != 0,
        (F.col("unweighted") - F.col("avg_door_passes")) / F.col("std_door_passes"),
    )
    return rows.withColumn("unweighted", unweighted).withColumn("z_score", z).select(
        *SLOT, "unweighted", "z_score",
        (F.abs("z_score") > F.lit(float(limit))).alias("is_outlier"),
    )


def stale_sensor_profiles(sensors: DataFrame, fitted: DataFrame, min_readings: int = 24,
                          threshold: float = 0.5) -> DataFrame:
    """Doors whose configured mean differs from the fitted one by more than ``threshold``."""
    configured = sensors.where(
        F.col("door_name").isNotNull() & F.col("avg_door_passes").isNotNull()
    ).select("door_name", F.col("avg_door_passes").alias("configured_avg"))
    both = configured.join(
        fitted.where(F.col("n_readings") >= min_readings)
        .select("door_name", F.col("avg_door_passes").alias("fitted_avg"), "n_readings"),
        "door_name",
    )
    rel = F.when(F.col("configured_avg") != 0,
                 (F.col("fitted_avg") - F.col("configured_avg")) / F.col("configured_avg"))
    stale = (
        ((F.col("configured_avg") == 0) & (F.col("fitted_avg") != 0))
        | ((F.col("configured_avg") != 0)
           & (F.try_divide(F.abs(F.col("fitted_avg") - F.col("configured_avg")),
                           F.col("configured_avg")) > F.lit(float(threshold))))
    )
    return both.withColumn("rel_change", rel).where(stale).select(
        "door_name", "configured_avg", "fitted_avg", "rel_change", "n_readings")


def refresh_sensor_profiles(sensors: DataFrame, fitted: DataFrame, rates: DataFrame,
                            min_readings: int = 24, min_days: int = 20) -> DataFrame:
    """Catalog rows refreshed with fitted profiles and logged rates where data suffices."""
    fit = fitted.select(
        "door_name",
        F.col("avg_door_passes").alias("fit_avg"),
        F.col("std_door_passes").alias("fit_std"),
        F.col("n_readings").alias("fit_n"),
    )
    rate = rates.select(
        "door_name",
        F.col("pct_dysfunction").alias("log_dys"),
        F.col("pct_breakdown").alias("log_brk"),
        F.col("open_days").alias("log_days"),
    )
    rows = (
        sensors.where(F.col("door_name").isNotNull())
        .join(fit, "door_name", "left")
        .join(rate, "door_name", "left")
    )
    use_fit = (F.coalesce("fit_n", F.lit(0)) >= min_readings) & F.col("fit_std").isNotNull()
    use_log = F.coalesce("log_days", F.lit(0)) >= min_days
    return rows.select(
        "door_name",
        "store_id",
        F.when(use_fit, F.col("fit_avg")).otherwise(F.col("avg_door_passes")).alias("avg_door_passes"),
        F.when(use_fit, F.col("fit_std")).otherwise(F.col("std_door_passes")).alias("std_door_passes"),
        F.when(use_log, F.col("log_dys"))
        .otherwise(F.coalesce("pct_dysfunction", F.lit(DEFAULT_PCT_DYSFUNCTION)))
        .alias("pct_dysfunction"),
        F.when(use_log, F.col("log_brk"))
        .otherwise(F.coalesce("pct_breakdown", F.lit(DEFAULT_PCT_BREAKDOWN)))
        .alias("pct_breakdown"),
        F.when(use_fit, F.lit("fitted")).otherwise(F.lit("configured")).alias("profile_source"),
        F.when(use_log, F.lit("logged")).otherwise(F.lit("configured")).alias("rates_source"),
        F.coalesce("fit_n", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("log_days", F.lit(0)).cast("long").alias("open_days"),
    )


def impute_outage_hours(grid: DataFrame, expected: DataFrame) -> DataFrame:
    """Fill blank grid hours with the door's expected visits for that hour."""
    exp = expected.select("door_name", "hour", "expected_visits")
    rows = grid.join(exp, ["door_name", "hour"], "left")
    fill = F.col("visits_nb").isNull() & F.col("expected_visits").isNotNull()
    return rows.select(
        *SLOT,
        F.coalesce(F.col("visits_nb"), F.col("expected_visits").cast("double")).alias("visits_nb"),
        fill.alias("imputed"),
        "state",
    )


def adjusted_daily_visits(imputed: DataFrame, curated: DataFrame) -> DataFrame:
    """Daily visits per door as reported and after correction and imputation."""
    adjusted = imputed.groupBy("door_name", "open_date").agg(
        F.sum("visits_nb").alias("visits"),
        F.count_if("imputed").cast("int").alias("n_imputed"),
        F.count_if(F.col("visits_nb").isNull()).cast("int").alias("n_unknown"),
    )
    reported = curated.groupBy("door_name", "open_date").agg(
        F.sum("visits_nb").alias("reported_visits")
    )
    return adjusted.join(reported, ["door_name", "open_date"], "left").select(
        "door_name", "open_date", "visits", "reported_visits", "n_imputed", "n_unknown")


def sensor_health_report(grid: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per provider-fed door: coverage, blank and faulty shares, flags and silent days."""
    def share(state: str):
        return F.avg((F.col("state") == state).cast("double"))

    per_door = grid.groupBy("door_name").agg(
        F.count("*").alias("n_slots"),
        share("missing").alias("pct_missing"),
        share("breakdown").alias("pct_breakdown"),
        share("dysfunction").alias("pct_dysfunction"),
        share("null").alias("pct_null"),
        F.max(F.when(F.col("present"), F.col("open_date"))).alias("last_reading_date"),
    )
    zero_days = (
        grid.groupBy("door_name", "open_date")
        .agg(F.bool_and(F.col("present") & F.coalesce(F.col("visits_nb") == 0, F.lit(False))).alias("all_zero"))
        .groupBy("door_name")
        .agg(F.count_if("all_zero").alias("zero_days"))
    )
    flags = flagged.where(F.col("flag").isNotNull()).groupBy("door_name").agg(
        F.count("*").alias("n_flagged"))
    return (
        per_door.join(zero_days, "door_name", "left")
        .join(flags, "door_name", "left")
        .select(
            "door_name", "n_slots", "pct_missing", "pct_breakdown", "pct_dysfunction", "pct_null",
            F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged"),
            "last_reading_date",
            F.coalesce("zero_days", F.lit(0)).cast("long").alias("zero_days"),
        )
    )
