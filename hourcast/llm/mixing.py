"""Mix sources to target token amounts by entropy balancing.

Each document gets a rate, how often the mix should take it, between 0 and ``most``.  Among all rates that meet the
sources' targets, entropy balancing picks those closest to taking every document equally often.  The solution of the
convex dual is one multiplier per source that tilts the rates exponentially in the document's size.  Newton steps find
the multipliers; each step is one aggregation over the distinct sizes of all sources.

Rates are then rounded into whole copies.  For each source, sizes go from large to small and each size takes over what
the larger ones missed, so a source misses its target by about half of one small document.  Which documents of a size
get one copy more is decided by their hash.  Reruns on the same rows agree.

Null sources form a source of their own.  Null and empty texts have size 0 and are never taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", *more: Column) -> DataFrame:
    """Columns ``key``, ``source`` and ``size``, the number of words, then ``more``."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(key), F.col(source).cast("string").alias("source"), size.alias("size"), *more)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Columns ``source``, ``place`` (its position), ``source_size`` and ``target``; one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times all words.  No target
    exceeds ``most`` times its source's size; what that leaves over goes to the others by weight.
    """
    everything = Window.partitionBy()
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)))
               .withColumn("cap", most * F.col("source_size")).withColumn("room", F.col("cap") / F.col("weight")))
    # Filling all sources at the same pace, those with the least room for their weight are full first.
    before = everything.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    rest = share * F.sum("source_size").over(everything) - earlier("cap")
    paced = (weighed.withColumn("pace", rest / (F.sum("weight").over(everything) - earlier("weight")))
             .withColumn("full", F.col("pace") >= F.col("room")))
    last_pace = F.min(F.when(~F.col("full"), F.struct("room", "place", "pace"))).over(everything)["pace"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * last_pace)
    return paced.withColumn("target", target).select("source", "place", "source_size", "target")


def solve_multipliers(groups: DataFrame, most: float = 2.0, tolerance: float = 1e-7, steps_at_once: int = 4) -> DataFrame:
    """Columns ``place``, ``unit`` and ``multiplier``: documents of ``size`` words get the rate
    ``most / (1 + exp(-multiplier * size / unit))``.

    ``groups`` holds ``place``, ``source_size``, ``target``, ``size`` and ``n``, the number of documents of that size.
    ``low`` and ``high`` close in on the solution.  A Newton step beyond them is replaced by a bisection, or by a
    doubling while one of them is unknown.
    """
    words = F.col("size") * F.col("n")
    none = float("inf")
    solved = F.abs("multiplier") == none
    state = (groups.groupBy("place").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                         (F.sum(F.col("size") * words) / F.sum(words)).alias("unit"))
             .select("place", "target", "unit", F.when(F.col("target") >= most * F.col("source_size"), none)
                     .when(F.col("target") <= 0, -none).otherwise(0.0).alias("multiplier"),
                     F.lit(-none).alias("low"), F.lit(none).alias("high"), F.lit(1.0).alias("miss")))
    fixed = ["target", "unit", "multiplier", "low", "high"]

    def newton(state: DataFrame) -> DataFrame:
        x = F.col("size") / F.col("unit")
        odds = 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -F.col("multiplier") * x))))
        sums = (groups.select("place", "size", "n").join(state, "place").groupBy("place")
                .agg(*[F.first(c).alias(c) for c in fixed], F.sum(most * words * odds).alias("taken"),
                     F.sum(most * words * x * odds * (1 - odds)).alias("slope")))
        now, over = F.col("multiplier"), F.col("taken") > F.col("target")
        stepped = sums.withColumns({"low": F.when(over, F.col("low")).otherwise(now), "high": F.when(over, now).otherwise(F.col("high")),
                                    "step": now - F.try_divide(F.col("taken") - F.col("target"), F.col("slope"))})
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        other = (F.when(F.col("high") == none, 2 * now + 1).when(F.col("low") == -none, 2 * now - 1)
                 .otherwise((F.col("low") + F.col("high")) / 2))
        miss = F.when(solved, 0.0).otherwise(F.abs(F.col("taken") - F.col("target")) / F.col("target"))
        return stepped.select("place", "target", "unit", F.when(solved | (miss == 0), now).when(inside, F.col("step")).otherwise(other).alias("multiplier"),
                              "low", "high", miss.alias("miss"))

    for _ in range(64 // steps_at_once):
        for _ in range(steps_at_once):
            state = newton(state)
        state = materialize(state)
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("place", "unit", "multiplier")


def round_copies(source: pd.DataFrame, most: float) -> np.ndarray:
    """Copies that each size group of a source takes in all, so that the words taken follow the rates' running sum."""
    size, n = source["size"].to_numpy(float), source["n"].to_numpy(float)
    with np.errstate(over="ignore"):
        rate = most / (1 + np.exp(-(source["multiplier"].to_numpy() * (size / source["unit"].to_numpy()))))
    copies, due = np.zeros(len(size), np.int64), 0.0
    for k in range(len(size)):
        due += rate[k] * n[k] * size[k]
        copies[k] = min(max(round(due / size[k]), 0), int(most * n[k]))
        due -= copies[k] * size[k]
    return copies


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1),
        share: float = 1.5, most: float = 2.0, slice_rows: int = 50_000,
        order: Column | None = None) -> DataFrame:
    """Columns ``key``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).

    Documents of one source and size are dealt into slices of about ``slice_rows``, which are ordered independently
    by ``order``, a whole number; without it by the hash of ``key``.
    """
    sizes = materialize(document_sizes(docs, text, source, key, *([] if order is None else [order.alias("order")])))
    targets = source_targets(sizes, weights, share, most)
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    counts = materialize(counts.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
                         .select("c.source", "place", "source_size", "target", "size", "n"))
    same = F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.size") == F.col("c.size"))
    order = F.xxhash64(F.col("s." + key)) if order is None else F.col("s.order")
    dealt = (sizes.alias("s").join(counts.alias("c"), same)
             .select(F.col("s." + key).alias(key), "place", "source_size", "target", "s.size", order.alias("order"),
                     F.pmod(order, F.ceil(F.col("n") / slice_rows)).alias("slice")))
    slices = dealt.where(F.col("size") > 0).groupBy("place", "size", "slice").agg(F.count("*").alias("n"))
    multipliers = solve_multipliers(counts.where(F.col("size") > 0), most)

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "slice"], ascending=[False, True])
        return rows[["place", "size", "slice", "n"]].assign(copies=round_copies(rows, most))

    whole = (slices.join(multipliers, "place").groupBy("place")
             .applyInPandas(rounded, "place int, size long, slice long, n long, copies long")
             .withColumnRenamed("copies", "all_copies"))
    rank = F.row_number().over(Window.partitionBy("place", "size", "slice").orderBy("order", key))
    each = F.floor(F.col("all_copies") / F.col("n")) + F.when(F.col("rank") <= F.col("all_copies") % F.col("n"), 1).otherwise(0)
    return (dealt.withColumn("rank", rank).join(whole, ["place", "size", "slice"], "left")
            .withColumn("copies", F.coalesce(each, F.lit(0)).cast("long"))
            .select(key, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
