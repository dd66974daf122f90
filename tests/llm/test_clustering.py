"""Exact k-means against a plain computation, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from doorcount.llm.clustering import Bounds, Ruler, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, cluster int"


def plain_clusters(rows, k, rounds, seed, dims):
    """Assignment, squared distances and centroids with Python's whole numbers."""
    kept = {i: [math.floor(x * 1024) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}
        if turn < rounds:
            for j in range(len(centroids)):
                own = [kept[i] for i in kept if found[i][1] == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (j, d) for i, (d, j) in found.items()}, centroids


def vectors(dims: int, n: int, size: float) -> list[tuple]:
    draw = random.Random(n)
    rows = [(i, [draw.gauss(i % 5, 1) * size for _ in range(dims)]) for i in range(n)]
    rows += [(n + i, list(rows[3][1])) for i in range(50)]
    odd = [None, [], [1.0], [None] * dims, [math.nan] * dims, [math.inf] * dims]
    return rows + [(2 * n + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("size", [0.1, 3e6])
def test_clusters_are_exact(spark, size):
    rows = vectors(6, 300, size)
    df = spark.createDataFrame([(i, v, "clash", 9) for i, v in rows], SCHEMA).repartition(3)
    found, centroids = cluster_vectors(df, k=7, rounds=6, dims=6)
    expected, expected_centroids = plain_clusters(rows, 7, 6, 3, 6)
    assert centroids == expected_centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {
        i: (j, d if d < 1 << 63 else None) for i, (j, d) in expected.items()}


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0), (2, None, "", 0)], SCHEMA)
    found, centroids = cluster_vectors(df, dims=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] * 2 and len(centroids) == 2
    found, centroids = cluster_vectors(df.where("false"), dims=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and (found.count(), centroids) == (0, [])


def test_bounds_spare_most_distances():
    """Vectors far from every border are not measured again once the centroids settle."""
    draw = np.random.default_rng(1)
    centroids = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    points = np.repeat(centroids, 100, axis=0) + draw.integers(-500, 500, (300, 2))
    ruler = Ruler(11_000, 2)
    own, far, seen = np.full(300, -1, dtype=np.int32), np.zeros((300, 3)), np.zeros((300, 3), dtype=np.int16)
    history = [centroids]
    assert (Bounds(ruler, np.stack(history)).nearest(points, own, far, seen, False) >= 0).all()
    # A centroid that wanders off and comes back leaves its bounds as tight as before.
    history += [centroids + 4000, centroids + 10]
    assert (Bounds(ruler, np.stack(history)).nearest(points, own, far, seen, False) < 0).all()
    assert own.tolist() == np.repeat([0, 1, 2], 100).tolist()
