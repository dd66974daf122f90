"""Control stores: for each store, the others whose daily visits move most alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.session import reliable_checkpoint

#: Stores that a task compares with as many others at once.
BLOCK_STORES = 2048


def _closest(k: int):
    """A function that finds, for each store of one block, its ``k`` closest of another."""

    def series(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by("store_id")
        visits = np.array(table.column("visits").to_pylist(), dtype=np.float64)
        total = visits.sum(axis=1)
        return table.column("store_id").to_numpy(), visits, total, visits.shape[1] * (visits ** 2).sum(axis=1) - total ** 2

    def match(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows or not others.num_rows:
            return _MATCHES.empty_table()
        (ids, x, total, spread), (other_ids, y, other_total, other_spread) = series(own), series(others)
        # Sums of whole visits are exact, so equal correlations come out equal.
        alike = x.shape[1] * (x @ y.T) - np.outer(total, other_total)
        alike = np.round(alike / np.sqrt(np.outer(spread, other_spread)), 9)
        alike[ids[:, None] == other_ids] = -np.inf
        # Others are in the order of their numbers, which a stable sort keeps among ties.
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        row, column = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
        real = np.isfinite(alike[row, column])
        row, column = row[real], column[real]
        return pa.table([ids[row], other_ids[column], alike[row, column], total[row] / other_total[column]], schema=_MATCHES)

    return match


_MATCHES = pa.schema([("store_id", pa.int64()), ("control_store_id", pa.int64()), ("correlation", pa.float64()),
                      ("level_ratio", pa.float64())])


def match_control_stores(days: DataFrame, k: int = 5, block_stores: int = BLOCK_STORES) -> DataFrame:
    """The ``k`` best controls of each store, by the correlation of daily visits.

    ``days`` holds ``store_id, open_date, visits`` with the same days for
    every store.  Ties go to the smaller store number.  A store with equal
    visits on all days has no correlation and takes no part.
    ``level_ratio`` is the store's visits over its control's.

    Stores are dealt to blocks, and each pair of blocks is one small matrix
    product, which returns ``k`` rows per store.
    """
    ordered = F.array_sort(F.collect_list(F.struct("open_date", "visits")))["visits"]
    # One row per store, used for both sides of the comparison.
    stores = reliable_checkpoint(days.where("store_id IS NOT NULL").groupBy("store_id").agg(ordered.alias("visits")).where(
        "array_min(visits) < array_max(visits)"))
    blocks = max(1, -(-stores.count() // block_stores))
    own = F.pmod(F.xxhash64("store_id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = stores.select("store_id", "visits", own.cast("int").alias("block"), every.alias("other"))
    right = stores.select(F.col("store_id").alias("store_id"), F.col("visits").alias("visits"), every.alias("block"), own.cast("int").alias("other"))
    found = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInArrow(
        _closest(k), "store_id long, control_store_id long, correlation double, level_ratio double")
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.desc("correlation"), "control_store_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "store_id", "rank", "control_store_id", "correlation", "level_ratio")
