"""Table writers: partition overwrite, keyed upserts and text envelopes.

Tables are plain Parquet folders partitioned by a date column.  Every writer
is idempotent: running it again with the same input leaves the same files,
which is what makes reruns and restarts safe.

Spark replaces a partition by removing the old files before the new ones are
in place.  For a result that is worked out from its inputs a rerun mends what
a crash leaves.  A store that grows by upserts holds rows that exist nowhere
else, so its partitions are replaced in two steps: the new version is written
beside the table, under ``_staged``, which readers skip, and takes effect with
one small marker file.  Whoever opens the store next finishes a replacement
that was cut short after the marker; before it, the old table is whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPLETE, APPLIED = "_complete", "_applied"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed table data.

    Dynamic partition overwrite writes no ``_SUCCESS`` marker, so the test
    asks the Parquet reader itself: a missing folder, or one holding only
    metadata or uncommitted staging entries, has no schema to infer.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path``, replacing only the partitions present in ``df``.

    The ``rebalance`` hint lets adaptive execution cluster rows by partition
    value and cut them into output files of the advisory size: a date is
    not spread as small files over every task, and a large date is still
    split over several tasks.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions of the store at ``path`` that ``rows`` has rows for, losing none in a crash.

    ``rows`` may read the store itself.  One writer at a time is assumed.
    """
    staged = f"{path.rstrip('/')}/_staged/{partition_by}-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    files, place = _located(spark, staged)
    files.create(_located(spark, f"{staged}/{COMPLETE}")[1], False).close()
    overwrite_partitions(spark.read.schema(rows.schema).parquet(staged), path, [partition_by])
    files.delete(place, True)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Carry out a replacement whose writer stopped after the new version was complete."""
    files, place = _located(spark, f"{path.rstrip('/')}/_staged")
    if not files.exists(place):
        return
    for entry in files.listStatus(place):
        staged = entry.getPath().toString()
        done = _located(spark, f"{staged}/{APPLIED}")[1]
        if files.exists(_located(spark, f"{staged}/{COMPLETE}")[1]) and not files.exists(done):
            partition_by = entry.getPath().getName().rpartition("-")[0]
            overwrite_partitions(spark.read.parquet(staged), path, [partition_by])
            files.create(done, False).close()


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the store at ``path``; none if nothing has been stored yet."""
    finish_replacement(spark, path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.names)


def latest_per_key(df: DataFrame, key: list[str], order_by: list[str],
                   earliest: bool = False) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_by`` values (the smallest
    with ``earliest``).

    A hash aggregate of ``max(struct(order_by..., other columns...))``: it
    runs partially before the shuffle and needs no sort.  Rows equal in key
    and order are expected to be copies, so the pick is deterministic.
    """
    others = [c for c in df.columns if c not in key and c not in order_by]
    packed = F.struct(*order_by, *others)
    pick = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*key).agg(pick.alias("_pick")).select(
        *key, *[F.col(f"_pick.{c}").alias(c) for c in order_by + others])


def upsert_latest(spark: SparkSession, updates: DataFrame, path: str, key: list[str],
                  order_by: list[str], partition_by: str, earliest: bool = False) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: per key, the latest version wins.

    The latest version has the greatest ``order_by`` values (the smallest
    with ``earliest``).  Only partitions touched by ``updates`` are read back,
    merged and replaced, so that a crash loses no row.  Because the winner of a
    key depends only on the set of its versions, replaying the same updates, or
    feeding them in batches, yields the same table.  Without updates the table
    stays as it is.
    """
    columns = updates.columns
    finish_replacement(spark, path)
    if table_exists(spark, path):
        current = touched_partitions(spark, updates, path, partition_by).select(*columns)
        merged = latest_per_key(current.unionByName(updates), key, order_by, earliest).select(*columns)
        replace_partitions(spark, merged, path, partition_by)
    else:
        # A new table has no rows to lose.
        overwrite_partitions(latest_per_key(updates, key, order_by, earliest).select(*columns), path, [partition_by])
    return read_store(spark, path, updates.schema)


def touched_partitions(spark: SparkSession, updates: DataFrame, path: str, partition_by: str) -> DataFrame:
    """The rows at ``path`` in partitions that ``updates`` has rows for.

    The partition values (dates, so a short list) are collected, so that the
    scan skips all other partitions.
    """
    values = [r[0] for r in updates.select(partition_by).distinct().collect()]
    wanted = F.col(partition_by).isin([v for v in values if v is not None])
    return spark.read.parquet(path).where(wanted | F.col(partition_by).isNull() if None in values else wanted)


def add_rows(spark: SparkSession, rows: DataFrame, path: str, partition_by: str) -> None:
    """Add ``rows`` to the table at ``path``, so that feeding the same rows again adds nothing.

    Of equal rows the table keeps as many copies as the fullest feed had.
    """
    columns = rows.columns
    counted = lambda part: part.groupBy(*columns).agg(F.count("*").cast("int").alias("__copies"))
    finish_replacement(spark, path)
    held = table_exists(spark, path)
    total = counted(rows)
    if held:
        before = counted(touched_partitions(spark, rows, path, partition_by).select(*columns))
        total = total.unionByName(before).groupBy(*columns).agg(F.max("__copies").alias("__copies"))
    result = total.withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*columns)
    if held:
        replace_partitions(spark, result, path, partition_by)
    else:
        overwrite_partitions(result, path, [partition_by])


def write_text_lines(df: DataFrame, column: str, path: str,
                     partition_by: list[str] | None = None) -> None:
    """Write one text line per row (e.g. one JSON envelope per line)."""
    columns = [column] + list(partition_by or [])
    rows = df.select(*columns)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.text(path)


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's side output; rewriting it on replay is idempotent."""
    return os.path.join(root, f"batch_id={batch_id}")
