"""Session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# measured shuffle sizes (small sides become broadcasts at run time, skewed
# partitions are split), and coalesces the many small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Catalog-sized tables (doors, day parts) are broadcast only when their
    # measured size at run time is below this; larger ones stay sort-merge
    # joins with skewed partitions split.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 * 1024 ** 2,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions so that no partition holds much more than
    ``partition_bytes`` of the input; adaptive execution then coalesces the
    ones that come out small.  At 100 TB this gives about 800,000."""
    return max(minimum, -(-int(input_bytes) // partition_bytes))


def build_session(app_name: str = "doorcount", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder named by the session is used as is.  Only when the session
    names none (a test or a laptop run) is ``fallback`` installed, so that
    ``DataFrame.checkpoint`` works; on a cluster the setting must point to
    storage every executor can reach.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that a lost executor never forces the whole
    iteration history to be recomputed.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
