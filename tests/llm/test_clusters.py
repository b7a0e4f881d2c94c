"""Clusters of vectors against a plain computation, on made-up numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.clusters import cluster_vectors, nearest


def plain_clusters(rows: list[tuple[int, list[float]]], count: int, rounds: int) -> dict[int, tuple]:
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:count]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}
        if turn < rounds:
            for k in range(len(centroids)):
                if held := [kept[i] for i in kept if near[i][1] == k]:
                    centroids[k] = [sum(x) // len(held) for x in zip(*held)]
    total = sum(d for d, _ in near.values())
    return {i: (k, d, sum(e for e, c in near.values() if c == k), total, centroids[k]) for i, (d, k) in near.items()}


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.standard_normal(8) * rng.choice([0.1, 1, 30])).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)] + [(500, [0.0] * 8), (501, [-1000.5] * 8)]
    odd = [(600, None), (601, []), (602, [1.0] * 7), (603, [1.0, None] * 4), (604, [float("nan")] * 8), (605, [float("inf")] * 8), (606, [1e300] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").withColumn("id", F.lit("own")).withColumn("vector", F.lit("own"))
    got = {x.id: tuple(x)[1:] for x in cluster_vectors(table.repartition(5), size=8).collect()}
    assert got == plain_clusters(rows, 16, 3)
    few = {x.id: tuple(x)[1:] for x in cluster_vectors(table.where("vec_id < 5"), size=8).collect()}
    assert few == plain_clusters(rows[:5], 16, 3)
    assert cluster_vectors(table.where("vec_id >= 600"), size=8).isEmpty()


def test_nearest_centroid_is_exact_for_ties_and_extreme_numbers():
    rng = np.random.default_rng(7)
    for scale in (1, 3, 1000, (1 << 27) - 1):
        centroids = rng.integers(-scale, scale + 1, (40, 5))
        centroids[20:25] = centroids[3]
        rows = np.concatenate((rng.integers(-scale, scale + 1, (500, 5)), centroids))
        distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        label, best = nearest(rows, centroids)
        assert (label == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
