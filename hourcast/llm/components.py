"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the smallest id reachable; one row per id that has a link.

    ``links`` holds the ids ``a`` and ``b``, in any order, repeats and self-links allowed.  Each round merges every
    node into the neighbour (or itself) whose hash is smallest and keeps the links between different merged nodes, so
    the graph shrinks by a constant factor whatever its shape.  The first round takes the smallest id instead, which
    settles stars around their smallest member at once.  Only mergers of the round are joined, no list of
    neighbours is ever built.
    """
    edges = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merged = None
    rank = lambda c: F.struct((F.xxhash64(c, F.lit(turn)) if turn else F.col(c)).alias("hash"), F.col(c).alias("id"))
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        into = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("first"))
                           .select(F.col("a").alias("id"), F.least("first", rank("a"))["id"].alias("to")))
        merged = into if merged is None else materialize(
            merged.join(into.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to")))
        edges = materialize(edges.join(into.toDF("a", "x"), "a").join(into.toDF("b", "y"), "b").where("x <> y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if merged is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = merged.groupBy("to").agg(F.min("id").alias("component"))
    return merged.join(smallest, "to").select("id", "component")
