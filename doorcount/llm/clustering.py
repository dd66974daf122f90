"""Exact k-means over whole-number vectors, skipping distances that old centroids rule out.

Every vector keeps its distance to each centroid and the round in which that
distance was measured.  All earlier centroids are kept too, so a stored
distance is loosened by how far the centroid has moved since then in a
straight line; that is never more, and mostly much less, than the sum of its
moves.  Only where the loosened bounds leave the nearest centroid open are
distances measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.shared import read
from doorcount.session import reliable_checkpoint

#: Vectors are multiplied by this and rounded down to whole numbers.
SCALE = 1024
#: Scaled components must lie between minus and plus this, so that they fit 64 bits.
LARGEST = 1 << 62
#: Bounds are widened by this share, far more than rounding can be off.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, key: str, vector: str, dims: int) -> DataFrame:
    """``id`` and ``v``, the components as whole numbers, of all vectors that can be clustered."""
    value = F.col(vector).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < float(LARGEST)))
    return rows.filter(F.col(vector).isNotNull() & (F.size(value) == dims) & fine).select(
        F.col(key).alias("id"), F.transform(value, lambda x: F.floor(x * SCALE)).alias("v"))


def chosen_vectors(whole: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors (all, if fewer) picked by a hash of their ids: the centroids to start from."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r["v"] for r in whole.orderBy(order, "v").limit(k).select("v").collect()]


def _rows_as_binary(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    values = np.ascontiguousarray(values)
    width = values.shape[1] * values.itemsize
    offsets = (np.arange(len(values) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """The inverse of ``_rows_as_binary``."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.view(dtype).reshape(len(column), -1)


class Ruler:
    """Exact squared distances: in floating point where that is exact, else in Python's whole numbers."""

    def __init__(self, largest: int, dims: int):
        # Centroids are rounded down, so they reach one further than vectors.
        self.kind = np.float64 if (2 * largest + 2) ** 2 * dims < 1 << 53 else object
        self.store = next(d for d in ("<i2", "<i4", "<i8") if largest <= np.iinfo(d).max)

    def squares(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        apart = vectors.astype(self.kind) - centroid.astype(self.kind)
        return (apart * apart).sum(axis=1)


class Bounds:
    """The nearest centroid of each vector of a batch, from stored distances and the centroids' history."""

    def __init__(self, ruler: Ruler, history: np.ndarray):
        self.ruler, self.centroids, self.now = ruler, history[-1], len(history) - 1
        apart = (history - self.centroids).astype(np.float64)
        #: How far each centroid lies from where it was in each round.
        self.moved = np.sqrt((apart * apart).sum(axis=2)) * (1 + SLACK)

    def nearest(self, vectors: np.ndarray, own: np.ndarray, far: np.ndarray, seen: np.ndarray,
                measure_all: bool) -> np.ndarray:
        """Update ``own``, ``far`` and ``seen`` in place; return squared distances where measured (else -1).

        ``own`` is -1 for vectors without a centroid.  ``measure_all`` measures
        the distance to the nearest centroid of every vector.
        """
        every, k = np.arange(len(vectors)), len(self.centroids)
        best = np.full(len(vectors), -1, dtype=self.ruler.kind)
        new = own < 0
        own[new] = 0
        far[new] = 0
        loose = self.moved[seen, np.arange(k)]
        lower = far * (1 - SLACK) - loose
        lower[new] = -1
        upper = far[every, own] * (1 + SLACK) + loose[every, own]
        upper[new] = np.inf
        lower[every, own] = np.inf
        open_ = np.flatnonzero(new | measure_all | (upper >= lower.min(axis=1)))
        before = own.copy()
        self._measure(vectors, open_, before[open_], far, seen, best)
        # A measured distance is the tightest upper bound; only centroids below it are tried.
        reach = far[every, before] * (1 + SLACK)
        for j in range(k):
            rows = open_[(lower[open_, j] <= reach[open_]) & (before[open_] != j)]
            if len(rows):
                found = self.ruler.squares(vectors[rows], self.centroids[j])
                far[rows, j], seen[rows, j] = np.sqrt(found.astype(np.float64)), self.now
                better = (found < best[rows]) | ((found == best[rows]) & (j < own[rows]))
                own[rows[better]], best[rows[better]] = j, found[better]
        return best

    def _measure(self, vectors, rows, clusters, far, seen, best) -> None:
        for j in np.unique(clusters):
            mine = rows[clusters == j]
            best[mine] = self.ruler.squares(vectors[mine], self.centroids[j])
            far[mine, j], seen[mine, j] = np.sqrt(best[mine].astype(np.float64)), self.now


def _packed(whole: DataFrame, ruler: Ruler, k: int) -> DataFrame:
    """Vectors and their bounds, nothing measured yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                values = batch.column("v").flatten().to_numpy().reshape(n, -1).astype(ruler.store)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), _rows_as_binary(values), pa.array(np.full(n, -1, dtype=np.int32)),
                     _rows_as_binary(np.zeros((n, k))), _rows_as_binary(np.zeros((n, k), dtype=np.int16))],
                    ["id", "v", "cluster", "far", "seen"])

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(pack, f"id {kind}, v binary, cluster int, far binary, seen binary")


def _assigned(state: DataFrame, ruler: Ruler, history: list[np.ndarray]) -> DataFrame:
    """The state with every vector at its nearest centroid."""
    shared = state.sparkSession.sparkContext.broadcast(np.stack(history))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(ruler, shared.value)
        for batch in batches:
            if batch.num_rows:
                own, far, seen = (batch.column("cluster").to_numpy().copy(), _matrix(batch.column("far"), "<f8").copy(),
                                  _matrix(batch.column("seen"), "<i2").copy())
                bounds.nearest(_matrix(batch.column("v"), ruler.store), own, far, seen, measure_all=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array(own), _rows_as_binary(far), _rows_as_binary(seen)],
                    batch.schema.names)

    return state.mapInArrow(assign, state.schema)


def _measured(state: DataFrame, ruler: Ruler, history: list[np.ndarray]) -> DataFrame:
    """``id``, ``cluster`` and the exact squared ``distance``, null where it leaves 64 bits."""
    shared = state.sparkSession.sparkContext.broadcast(np.stack(history))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(ruler, shared.value)
        for batch in batches:
            if batch.num_rows:
                own, far, seen = (batch.column("cluster").to_numpy().copy(), _matrix(batch.column("far"), "<f8").copy(),
                                  _matrix(batch.column("seen"), "<i2").copy())
                found = bounds.nearest(_matrix(batch.column("v"), ruler.store), own, far, seen, measure_all=True)
                whole = [int(x) if x < 1 << 63 else None for x in found.tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own), pa.array(whole, pa.int64())],
                                                 ["id", "cluster", "distance"])

    kind = state.schema["id"].dataType.simpleString()
    return state.mapInArrow(measure, f"id {kind}, cluster int, distance long")


def _means(state: DataFrame, ruler: Ruler, old: np.ndarray) -> np.ndarray:
    """Means of all clusters, rounded down; a cluster without vectors keeps its centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(old), dtype=np.int64), np.zeros(old.shape, dtype=object)
        for batch in batches:
            if batch.num_rows:
                own, vectors = batch.column("cluster").to_numpy(), _matrix(batch.column("v"), ruler.store)
                for j in np.unique(own):
                    mine = vectors[own == j]
                    counts[j] += len(mine)
                    sums[j] += mine.astype(np.int64 if ruler.kind is np.float64 else object).sum(axis=0)
        cluster, place = np.nonzero(np.broadcast_to(counts[:, None] > 0, sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(counts[cluster]),
             pa.array([Decimal(int(x)) for x in sums[cluster, place]], pa.decimal128(38))], ["cluster", "place", "n", "total"])

    new = old.copy()
    parts = state.select("cluster", "v").mapInArrow(add, "cluster int, place int, n long, total decimal(38,0)")
    for r in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        new[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return new


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64,
                    key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Cluster whole-number vectors around ``k`` centroids in ``rounds`` rounds of k-means.

    Components are multiplied by 1024 and rounded down.  The centroids start
    as ``k`` vectors picked by a hash of ``seed`` and their keys.  Each round
    puts every vector to the nearest centroid (ties: the smaller number) and
    moves each centroid to the mean of its vectors, rounded down.  Distances
    and means are exact.

    Returns ``key``, ``cluster`` and the squared ``distance`` for each vector,
    and the final centroids.  Vectors that are null, of another length than
    ``dims``, or hold null, non-finite or larger components than 64 bits can
    take, are left out; repeated rows and rows without a key count like any
    other.  With fewer than ``k`` vectors each of them starts a cluster.  A
    distance of more than 64 bits is null.

    The vectors and their bounds are cached from one round to the next; a lost
    part is worked out again from the input.  The driver only sees centroids.
    """
    whole = whole_vectors(vectors, key, vector, dims)
    centroids = chosen_vectors(whole, k, seed)
    if not centroids:
        return whole.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    largest = whole.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0]
    ruler, history = Ruler(largest, dims), [np.array(centroids, dtype=np.int64)]
    state = _packed(whole, ruler, len(centroids))
    cached: list[DataFrame] = []
    for _ in range(rounds):
        state = _assigned(state, ruler, history).persist()
        cached.append(state)
        history.append(_means(state, ruler, history[-1]))
        # This round's state is complete, so the one before is no longer read.
        for old in cached[:-1]:
            old.unpersist()
        del cached[:-1]
    result = reliable_checkpoint(_measured(state, ruler, history))
    for old in cached:
        old.unpersist()
    return result.withColumnRenamed("id", key), history[-1].tolist()


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with the spread of each and of all together."""
    found, centroids = cluster_vectors(read(spark, folder, "embeddings"))
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, centroid string")
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread"))
    total = spread.agg(F.sum("spread")).first()[0]
    fits = lambda x: x.try_cast("long")
    clusters = spread.join(digests, "cluster").select(
        "cluster", fits(F.col("spread")).alias("cluster_inertia"), fits(F.lit(total).cast("decimal(38,0)")).alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"))
    # One row for each centroid.
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
