"""Vectors grouped around centroids, in whole numbers, so that every result is exact.

The nearest centroid is searched by equal averages and equal variances: centroids are
sorted by the mean of their components and looked at outward from the vector's own mean.
How far means and deviations differ bounds the distance from below, so most centroids
are rejected without computing it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import keep

#: Components from which a squared distance may not fit 64 bits.
LIMIT = 1 << 27


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every row (the first of equally near ones) and its squared distance.

    Both hold whole numbers below ``LIMIT``.  Bounds are floating-point numbers with some
    slack for rounding; distances are computed in whole numbers.
    """
    def moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = x.mean(axis=1)
        return mean, np.sqrt(((x - mean[:, None]) ** 2).sum(axis=1))

    means, spreads = moments(centroids)
    order = np.argsort(means)
    ordered = np.concatenate(([-np.inf], means[order], [np.inf]))
    mean, spread = moments(rows)
    right = np.searchsorted(means[order], mean) + 1
    left = right - 1
    label = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    at = np.arange(len(rows))
    while len(at):
        below, above = mean[at] - ordered[left[at]], ordered[right[at]] - mean[at]
        down = below <= above
        bound = rows.shape[1] * np.minimum(below, above) ** 2
        going = bound * (1 - 1e-9) - 1 <= best[at]  # all further means differ more
        at, down, bound = at[going & np.isfinite(bound)], down[going & np.isfinite(bound)], bound[going & np.isfinite(bound)]
        tried = order[np.where(down, left[at], right[at]) - 1]
        left[at] -= down
        right[at] += ~down
        close = (bound + (spread[at] - spreads[tried]) ** 2) * (1 - 1e-9) - 1 <= best[at]
        x, c = at[close], tried[close]
        distance = ((rows[x] - centroids[c]) ** 2).sum(axis=1)
        better = (distance < best[x]) | (distance == best[x]) & (c < label[x])
        label[x[better]], best[x[better]] = c[better], distance[better]
    return label, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, centroids: np.ndarray) -> dict[int, tuple[list[int], int]]:
    """Sum and number of each centroid's vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(0))
                label, _ = nearest(vectors, centroids)
                np.add.at(total, label, np.column_stack((vectors, np.ones(len(label), np.int64))))
        held = np.flatnonzero(total[:, -1])
        places = np.tile(np.arange(total.shape[1]), len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(held, total.shape[1])), pa.array(places), pa.array(total[held].ravel())], names=["cluster", "place", "total"])

    sums = rows.select("vector").mapInArrow(add, "cluster bigint, place bigint, total bigint")
    sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found: dict[int, dict[int, int]] = {}
    for x in sums.collect():  # one number for each component of each centroid
        found.setdefault(x.cluster, {})[x.place] = int(x.total)
    return {cluster: ([x[i] for i in range(len(x) - 1)], x[len(x) - 1]) for cluster, x in found.items()}


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, count: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Group vectors of ``size`` components around ``count`` centroids.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    vectors whose ``seed:id`` has the smallest SHA-256.  Each round assigns every vector to
    its nearest centroid and moves each centroid that has vectors to their mean, rounded
    down; a last pass assigns them once more.  Ties go to the smaller number.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its
    sum over the cluster and over all; null beyond 64 bits) and ``centroid``.  Vectors that
    are null, have another size, hold a null or non-finite number or one of 2^27 or more
    when scaled are left out.  Repeated rows each count.  With fewer vectors than
    ``count`` there are as many centroids as vectors; an empty table gives an empty result.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    fine = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / scale))
    scaled = F.when(fine, F.transform(vector, lambda x: F.floor(x * scale)))
    rows = keep(vectors.select(F.col(f"`{id_col}`").alias("id"), scaled.alias("vector")).where("vector is not null"), "vectors")
    first = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256), "vector").limit(count).collect()  # a few centroids
    if not first:
        return rows.selectExpr("id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "vector as centroid")
    centroids = np.array([x.vector for x in first], np.int64)
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (total, held) in _sums(rows, centroids).items():
            moved[cluster] = [x // held for x in total]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                label, distance = nearest(_matrix(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    assigned = keep(rows.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), "assigned")
    sums = {x.cluster: int(x.total) for x in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # one for each centroid
    fits = lambda x: x if x < 1 << 63 else None
    table = [(c, fits(total), fits(sum(sums.values())), centroids[c].tolist()) for c, total in sums.items()]
    found = assigned.sparkSession.createDataFrame(table, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(found), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
