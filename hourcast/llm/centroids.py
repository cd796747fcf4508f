"""Centroid clustering with exact whole-number arithmetic, sped up by Ptolemaic pivots.

Vectors become whole numbers, and each round assigns every vector to its nearest centroid.  For a vector v, a centroid c
and two pivots p and q, Ptolemy's inequality gives

    |v - c| >= | |v - p| * |c - q| - |v - q| * |c - p| |  /  |p - q|

The distances from vectors to pivots are stored once with the vectors, so a bound costs no look at the vector itself.
Bounds are rounded down by more than the arithmetic can err.  A vector is compared exactly with the centroid of the lowest
bound, then only with those whose bound doesn't rule them out.  The pivots are the first of the starting centroids.

Vectors that are null, have another length, hold null or non-finite components, or components too large for exact
distances in 64 bits (2**27 or more after scaling) are left out.  Rows that repeat an id are vectors of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import materialize

LIMIT = 2.0**27
#: More than the relative error of a bound's arithmetic.
MARGIN = 1e-13


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact, row by row."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From each row of ``a`` to each row of ``b``."""
    return np.sqrt(np.stack([squared_distances(a, x[None, :]) for x in b], axis=1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a distance they aren't nearer than."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    between, of_centroids = distances(pivots, pivots), distances(centroids, pivots)
    for p, q in zip(*np.nonzero(np.triu(between))):
        x, y = np.outer(to_pivots[:, p], of_centroids[:, q]), np.outer(to_pivots[:, q], of_centroids[:, p])
        np.maximum(bounds, (np.abs(x - y) - MARGIN * (x + y)) / between[p, q], out=bounds)
    return bounds


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one at equal distance, and the squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    every, first = np.arange(len(points)), bounds.argmin(axis=1)
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    found[every, first] = squared_distances(points, centroids[first])
    open_ones = bounds**2 * (1 - MARGIN) <= found[every, first][:, None]
    open_ones[every, first] = False
    rows, columns = np.nonzero(open_ones)
    for k in range(0, len(rows), at_once):
        i, j = rows[k : k + at_once], columns[k : k + at_once]
        found[i, j] = squared_distances(points[i], centroids[j])
    best = found.argmin(axis=1)
    return best, found[every, best]


def _points(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int32).reshape(len(column), -1).astype(np.int64)


def clustered(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", n_clusters: int = 16, rounds: int = 3, length: int = 64,
              scale: int = 64, seed: str = "1", n_pivots: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Columns ``key``, ``cluster`` and ``distance`` (squared) after ``rounds`` rounds, and the final centroids.

    Each component x counts as floor(``scale`` * x).  The vectors whose key, written after ``seed`` and a colon, has the
    smallest SHA-256 are the first centroids.  A round replaces each centroid that has vectors by their mean, rounded
    down.  The driver holds centroids only.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LIMIT))
    given = (vectors.where((F.size(vector) == length) & F.coalesce(fits, F.lit(False)))
             .select(F.col(key).cast("long").alias("id"), scaled.cast("array<int>").alias("point")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = given.orderBy(drawn, "point").limit(n_clusters).collect()
    centroids = np.array([r.point for r in chosen], np.int64).reshape(-1, length)
    pivots = centroids[:n_pivots]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = np.stack(rows["point"]).astype(np.int64)
            yield pd.DataFrame({"id": rows["id"], "point": [p.tobytes() for p in points.astype(np.int32)],
                                "to_pivots": [d.tobytes() for d in distances(points, pivots)]})

    stored = materialize(given.mapInPandas(measured, "id long, point binary, to_pivots binary"))

    def dealt(rows: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _points(rows["point"])
        to_pivots = np.frombuffer(b"".join(rows["to_pivots"])).reshape(len(rows), -1)
        return points, *nearest(points, to_pivots, centroids, pivots)

    for _ in range(rounds):
        def summed(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(centroids), length + 1), np.int64)  # the last column counts the vectors
            for rows in batches:
                points, cluster, _ = dealt(rows, centroids)
                np.add.at(sums, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
            cluster, place = np.nonzero(sums)
            yield pd.DataFrame({"cluster": cluster, "place": place, "value": sums[cluster, place]})

        parts = stored.select("point", "to_pivots").mapInPandas(summed, "cluster int, place int, value long")
        total = {(r.cluster, r.place): int(r.value) for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}
        centroids = np.array([[total.get((c, k), 0) // total[c, length] for k in range(length)] if (c, length) in total else old
                              for c, old in enumerate(centroids.tolist())], np.int64).reshape(-1, length)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            _, cluster, distance = dealt(rows, centroids)
            yield pd.DataFrame({"id": rows["id"], "cluster": cluster, "distance": distance})

    found = stored.mapInPandas(assigned, "id long, cluster int, distance long")
    return found.withColumnRenamed("id", key), centroids


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``found`` with the distances summed over each cluster and over all, and each centroid's digest."""
    found = materialize(found)
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    numbers = range(len(centroids))
    return found.select("*", of_cluster([sums.get(c, 0) for c in numbers], "long").alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(map(digest, centroids), "string").alias("centroid_sha256"))
