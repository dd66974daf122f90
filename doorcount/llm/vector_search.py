"""Exact top-k inner products through a vector-approximation file.

Vectors are kept twice: exactly, and as small cells of a grid.  A scan of the
cells bounds every score from both sides.  Exact vectors are then read in the
order of their upper bounds, first a few for each query, then only those
whose bound still reaches the k-th exact score found.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorcount.llm.shared import read
from doorcount.session import reliable_checkpoint

#: Values of a whole number per component; vectors are scaled by it and rounded down.
SCALE = 256
#: Grid cells per component, so that a cell number fits a byte.
CELLS = 256
#: Vectors whose cells are scanned together, and queries answered together.
BLOCK, QUERY_BLOCK = 8192, 512
#: Vectors for which a share of the file is worth its copy of all queries.
SHARE = 4096
#: Scaled components must lie between minus and plus this, so that scores fit 38 digits.
LARGEST = 1 << 57


def whole_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v``, the components as whole numbers; vectors with null, non-finite or too large ones are left out."""
    value = F.col(vector).cast("array<double>")
    fine = F.col(vector).isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < float(LARGEST)))
    return rows.filter(fine & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.transform(value, lambda x: F.floor(x * SCALE)).alias("v"))


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of equal length, ``rows`` at most at a time."""
    for batch in batches:
        lists, ids = batch.column("v"), batch.column("id").to_numpy(zero_copy_only=False)
        sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        begins = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i in range(0, len(at), rows):
                part = at[i:i + rows]
                yield ids[part], values[begins[part][:, None] + np.arange(size)]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer matrix product, in floating point where that is exact."""
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 52:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    # Doubled scores and their bounds must fit as well.
    return a @ b if largest[0] * largest[1] * a.shape[1] < 1 << 60 else a.astype(object) @ b.astype(object)


def approximation_file(vectors: DataFrame, k: int, slots: int) -> DataFrame:
    """Blocks of cells: ``slot``, ``size``, ``ids``, ``cells`` and the grid (``low`` and ``width`` per component).

    Of equal vectors in a block only the ``k + 1`` smallest ids are kept: ties
    go to smaller ids, so the others can be in no result.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _matrices(batches, BLOCK):
            order = np.lexsort((ids, *values.T[::-1]))
            ids, values = ids[order], values[order]
            new = np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)])
            place = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            ids, values = ids[place <= k], values[place <= k]
            low, high = values.min(axis=0), values.max(axis=0)
            width = (high - low) // CELLS + 1
            cells = ((values - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array([crc32(ids[:1].tobytes()) % slots], pa.int32()), "size": pa.array([values.shape[1]], pa.int32()),
                "ids": [ids.astype("<i8").tobytes()], "cells": [cells.tobytes()],
                "low": [low.astype("<i8").tobytes()], "width": [width.astype("<i8").tobytes()]})

    return vectors.mapInArrow(build, "slot int, size int, ids binary, cells binary, low binary, width binary")


def _bounds(queries: DataFrame, blocks: DataFrame, k: int, slots: int, number: str) -> DataFrame:
    """Candidates ``(query_id, vec_id, lower, upper)`` that can be among a block's best ``k``.

    ``number`` is the type that holds doubled scores: ``long``, or ``decimal(38,0)`` for very large ones.
    """
    as_number = pa.array if number == "long" else lambda x: pa.array([Decimal(int(v)) for v in x], pa.decimal128(38))
    worst = np.iinfo(np.int64).min if number == "long" else -10 ** 37

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _matrices(batches, QUERY_BLOCK):
            kind = next(x for x in ("<i2", "<i4", "<i8") if np.abs(values).max() <= np.iinfo(x).max)
            yield pa.RecordBatch.from_pydict({"size": pa.array([values.shape[1]], pa.int32()),
                                              "query_ids": [ids.astype("<i8").tobytes()], "queries": [values.astype(kind).tobytes()]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            n = row["size"]
            if place != (row["slot"], n):
                place, held = (row["slot"], n), []
            if row["cells"] is not None:
                held.append([np.frombuffer(row[x], dtype="<i8") for x in ("ids", "low", "width")]
                            + [np.frombuffer(row["cells"], dtype=np.uint8).reshape(-1, n)])
                continue
            query_ids = np.frombuffer(row["query_ids"], dtype="<i8")
            queries = np.frombuffer(row["queries"], dtype=f"<i{len(row['queries']) // (n * len(query_ids))}")
            queries = queries.reshape(-1, n).astype(np.int64)
            least = None
            for ids, low, width, cells in held:
                # Twice the middle of each cell is whole; half its width, weighted, is the possible error.
                middle = _product(queries, (2 * (low + cells * width) + width - 1).T)
                error = _product(np.abs(queries), (width - 1)[:, None])
                own = query_ids[:, None] == ids[None, :]
                lower = np.where(own, worst, middle - error)
                upper = middle + error
                if len(ids) > k:
                    # What k vectors of an earlier block surely reach holds for the later ones too.
                    kth = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
                    least = kth if least is None else np.maximum(least, kth)
                q, v = np.nonzero(~own if least is None else (upper >= least[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[v]), as_number(lower[q, v]), as_number(upper[q, v])],
                    ["query_id", "vec_id", "lower", "upper"])

    spread = queries.mapInArrow(gather, "size int, query_ids binary, queries binary").withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    # A task first takes in the blocks of a slot and then lets the queries pass, so that no row holds both.
    return (blocks.unionByName(spread, allowMissingColumns=True).repartition(slots, "slot")
            .sortWithinPartitions("slot", "size", F.col("cells").isNull())
            .mapInArrow(scan, f"query_id long, vec_id long, lower {number}, upper {number}"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for each row that ``is_query`` selects.

    Scores are exact products of components scaled by 256 and rounded down.
    Ties go to smaller keys, and a query never finds its own key.  Only
    vectors of equal length are compared.  Vectors that are null or empty or hold
    null, non-finite or astronomic components (2^49 or more), and rows without a
    key, take no part; repeated rows count once.  A score of more than 64 bits is
    ranked like any other, but returned as null.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    whole = reliable_checkpoint(whole_vectors(vectors, key, vector).distinct())
    queries = whole_vectors(vectors.filter(is_query), key, vector).distinct()
    best = lambda column, *ties: F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(column), *ties))
    most = whole.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v"))), F.max(F.size("v")), F.count("*")).first()
    slots = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + most[2] // SHARE)
    number = "long" if 4 * (most[0] or 0) ** 2 * (most[1] or 0) < 1 << 62 else "decimal(38,0)"
    bounds = reliable_checkpoint(_bounds(queries, approximation_file(whole, k, slots), k, slots, number).distinct())
    sure = (bounds.withColumn("place", best("lower", "vec_id")).filter(F.col("place") == k)
            .select("query_id", F.col("lower").alias("least")))
    ordered = reliable_checkpoint(bounds.join(sure, "query_id", "left").filter("least IS NULL OR upper >= least")
                                  .withColumn("place", best("upper", "vec_id")).select("query_id", "vec_id", "upper", "place"))

    def exact(pairs: DataFrame) -> DataFrame:
        part = "long" if number == "long" else "decimal(19,0)"
        score = F.aggregate(F.zip_with("q", "v", lambda a, b: (a.cast(part) * b.cast(part)).cast(number)), F.lit(0).cast(number),
                            lambda a, b: (a + b).cast(number))
        return (pairs.join(whole.withColumnRenamed("id", "vec_id"), "vec_id")
                .join(queries.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
                .select("query_id", "vec_id", score.alias("score")))

    first = reliable_checkpoint(exact(ordered.filter(F.col("place") <= 2 * k)))
    reached = (first.withColumn("place", best("score", "vec_id")).filter(F.col("place") == k)
               .select("query_id", F.col("score").alias("least")))
    # Bounds are of doubled scores.
    rest = exact(ordered.filter(F.col("place") > 2 * k).join(reached, "query_id").filter("upper >= 2 * least"))
    return (first.unionByName(rest).withColumn("rank", best("score", "vec_id")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
