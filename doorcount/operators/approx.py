"""Cheap approximate summaries of the passage history.

These run on sketches that Spark merges map-side (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so no exact distinct set
or sorted list of a door ever has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorcount.operators.passages import count_hourly_visits

# Log2 of the registers of a distinct-count sketch: about 1.6% standard error.
# A sketch of few passages stays as small as their hashes.
SKETCH_SIZE = 12

# Quantile summaries with relative rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_passages(passages: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct passages per door name as written and calendar date.

    Repeated deliveries hash to the same sketch register, so they are not
    counted twice, and the partial sketches are merged after the shuffle:
    no dedup shuffle on ``passage_id`` is needed.
    """
    return (
        passages.where(F.col("door_name").isNotNull() & F.col("ts").isNotNull())
        .groupBy("door_name", F.to_date("ts").alias("open_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("passage_id", size)).alias("distinct_passages"))
    )


def approx_hourly_visit_quantiles(footfall: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each door's hourly visits."""
    return footfall.groupBy("door_name").agg(
        F.count("*").alias("n_slots"),
        F.percentile_approx("visits_nb", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "door_name", "n_slots",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def busiest_slots(passages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest door-hour slots of the whole history, with their counts.

    Counts are exact (distinct passages per slot, pre-aggregated map-side);
    the top-k is a ``TakeOrderedAndProject``: each partition keeps its own
    ``k`` best rows and only those reach the final merge.  Ties at the
    boundary are broken by slot so the answer is stable.
    """
    counts = count_hourly_visits(passages)
    return counts.orderBy(
        F.desc("visits_nb"), "door_name", "open_date", "hour"
    ).limit(k).select("door_name", "open_date", "hour", "visits_nb")
