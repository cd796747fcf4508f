"""Near-duplicate vectors: an exact range join in the metric space of unit vectors.

A cosine of at least c is a distance of at most e = sqrt(2 - 2c) between unit vectors.  Pivots cut the space into cells;
each vector's home is the cell of its nearest pivot.  If two vectors with different homes are within e, the triangle
inequality puts both close to the boundary of their cells: writing d for the distances from a vector to the two pivots
and D for that between the pivots, d_other^2 - d_home^2 <= 2 e D.  Vectors that near a boundary also visit the other cell, so each
cell finds its links on its own and no link is missed.  Large cells are cut into blocks that are compared pair by pair,
so that no task holds more than two blocks.

Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do vectors of different
length.  Equal vectors are compared once.  Rows that repeat an id count as different vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import components
from hourcast.session import materialize


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector):
    """Not null or zero, all components finite."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, real) & F.exists(vector, lambda x: x != 0), F.lit(False))


def visited_cells(points: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cells, and a table of the cells to visit.  Only cells before the home: one side's visit is enough."""
    squared = np.maximum(0, 2 - 2 * points @ pivots.T)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    home = squared.argmin(axis=1)
    near = squared - squared.min(axis=1)[:, None] <= 2 * reach * between[home] + 1e-9
    return home, near & (np.arange(len(pivots))[None, :] < home[:, None])


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label per component after adding the links a-b; ``labels`` points to smaller or equal positions."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        new = new[labels]
        if (new == labels).all():
            return labels
        labels = new


def block_links(left: np.ndarray, right: np.ndarray | None, n_left: np.ndarray, n_right: np.ndarray, cosine: float,
                rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Partners of each vector (copies counted) and a label per group linked within the block pair."""
    other = left if right is None else right
    shift = 0 if right is None else len(left)
    links = np.zeros(shift + len(other), np.int64)
    labels = np.arange(len(links))
    for start in range(0, len(left), rows):
        near = left[start : start + rows] @ other.T >= cosine
        if right is None:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        a, b = np.nonzero(near)
        if len(a):
            np.add.at(links, a + start, n_right[b])
            if right is not None:
                np.add.at(links, b + shift, n_left[a + start])
            labels = merge_labels(labels, a + start, b + shift)
    return links, labels


def vector_duplicates(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = 0.9,
                      rows_per_cell: int = 4096, max_pivots: int = 1024, block: int = 8192) -> DataFrame:
    """Columns ``key``, ``n_links``, ``component_id`` (smallest key reachable by links, itself included) and ``kept``.

    The driver holds at most ``max_pivots`` vectors per vector length.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    same = F.when(usable("vector"), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    given = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .withColumn("same", same))
    classes = materialize(given.where("same is not null").groupBy("same")
                          .agg(F.min(F.struct("id", "vector")).alias("one"), F.count("*").alias("n"))
                          .select("same", "one.*", "n", F.size("one.vector").alias("length")))
    n_pivots = min(max_pivots, 1 + classes.count() // rows_per_cell)
    pivots: dict[int, np.ndarray] = {}
    for r in classes.select("length").distinct().collect():
        drawn = classes.where(F.col("length") == r.length).orderBy(F.xxhash64("same"), "id").limit(n_pivots)
        pivots[r.length] = unit(np.array([x.vector for x in drawn.select("vector").collect()]))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, some in rows.groupby("length"):
                points = unit(np.stack(some["vector"]))
                home, visits = visited_cells(points, pivots[length], reach)
                at, cell = np.nonzero(visits)
                at, cell = np.concatenate([np.arange(len(points)), at]), np.concatenate([home, cell])
                yield pd.DataFrame({"length": length, "cell": cell, "visits": np.arange(len(at)) >= len(points),
                                    "id": some["id"].to_numpy()[at], "n": some["n"].to_numpy()[at],
                                    "point": [points[k].tobytes() for k in at]})

    cells = materialize(classes.select("id", "n", "length", "vector")
                        .mapInPandas(dealt, "length int, cell int, visits boolean, id long, n long, point binary"))
    # Blocks 0 to homes - 1 hold a cell's own vectors, the others its visitors.
    blocks_of = lambda own: F.ceil(F.count(F.when(F.col("visits") != own, 1)) / block).cast("int")
    sizes = cells.groupBy("length", "cell").agg(blocks_of(True).alias("homes"), blocks_of(False).alias("guests"))
    drawn_block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    placed = (cells.join(F.broadcast(sizes), ["length", "cell"])
              .withColumn("block", F.when(F.col("visits"), F.col("homes") + drawn_block("guests")).otherwise(drawn_block("homes"))))
    # Visitors of a cell without vectors of its own meet nobody there: a null list has no partners.
    of_visitor = F.when(F.col("homes") > 0, F.sequence(F.lit(0), F.col("homes") - 1))
    partner = F.when(F.col("visits"), of_visitor).otherwise(F.sequence(F.lit(0), F.col("homes") + F.col("guests") - 1))
    paired = (placed.withColumn("with", F.explode(partner))
              .select("length", "cell", F.least("block", "with").alias("p"), F.greatest("block", "with").alias("q"), "block", "id", "n", "point"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        p, q = rows["p"].iat[0], rows["q"].iat[0]
        rows = pd.concat([rows[rows["block"] == p], rows[rows["block"] == q]]) if p != q else rows
        n_first = int((rows["block"] == p).sum())
        points = np.frombuffer(b"".join(rows["point"]), np.float64).reshape(len(rows), -1)
        n, ids = rows["n"].to_numpy(), rows["id"].to_numpy()
        if p == q:
            links, labels = block_links(points, None, n, n, cosine)
        else:
            links, labels = block_links(points[:n_first], points[n_first:], n[:n_first], n[n_first:], cosine)
        linked = links > 0
        return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]], "links": links[linked]})

    found = materialize(paired.groupBy("length", "cell", "p", "q").applyInPandas(compared, "a long, b long, links long"))
    joined = components(found)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    of_class = (classes.join(links, "id", "left").join(joined, "id", "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    out = given.select("id", "same").join(of_class, "same", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
