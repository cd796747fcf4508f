"""Near-duplicate documents by MinHash, with every link confirmed on the full sets.

A document's set holds its distinct runs of ``words_each`` lower-case words, or all its words as one run if it has
fewer.  One pass of one-permutation hashing fills the bins of a signature: a shingle's hash picks the bin and competes
for its minimum.  Empty bins borrow from full ones by a fixed random sequence per bin (optimal densification).  Rows of
bins form bands, and documents that agree on a band share a bucket.

Documents with equal sets are one class from the start.  In each bucket the smallest id is linked to all others (a
star), which bounds the pairs by the bucket's size.  Pairs are confirmed on the sets.  Then a second star joins, in large
buckets whose members are still apart, a random member to those of other groups.  Stars join most of a large group cheaply,
but miss documents that are like a few members only.  So all documents of buckets whose members are still apart go through
an exact join between the groups (``candidates``), which misses no link.

With 40 bands of 5 bins, a pair at similarity 0.8 shares no bucket with a chance of about 1 in 10 million.  Null texts
and texts without words have an empty set and are linked with nothing.  Rows that repeat an id are one document if their
texts are equal; otherwise each keeps its own set and they share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.components import components
from hourcast.llm.text import ASCII_LOWER, hash_words, map_texts, scramble, windows, words
from hourcast.session import materialize

BANDS, ROWS = 40, 5
#: Members from which on a bucket gets a second star.
LARGE = 100
#: Shingles are counted by their remainder; the highest of these counts are known to every task.
COUNTERS, KNOWN = 2**20, 2**15
_NONE = np.uint64(2**64 - 1)


def shingles(text: str, words_each: int = 2) -> np.ndarray:
    """Sorted distinct hashes of the runs of words."""
    hashes = hash_words(words(text.encode().translate(ASCII_LOWER)))
    if 0 < len(hashes) < words_each:
        return windows(hashes, len(hashes))
    return np.unique(windows(hashes, words_each))


def borrowing(bins: int, tries: int = 256) -> np.ndarray:
    """For each try, the bin that every bin looks into when it is empty; the last tries walk through all bins."""
    random = np.random.RandomState(20)
    walk = (np.arange(bins)[None, :] + np.arange(1, bins + 1)[:, None]) % bins
    return np.vstack([random.randint(0, bins, (tries, bins)), walk])


def signature(found: np.ndarray, look: np.ndarray) -> np.ndarray:
    """Minimum of each bin over a set that isn't empty."""
    bins = look.shape[1]
    at = (found % np.uint64(bins)).astype(np.int64)
    first = np.full(bins, _NONE)
    first[at[::-1]] = found[::-1]
    full = first != _NONE
    out, empty, turn = first.copy(), np.flatnonzero(~full), 0
    while len(empty):
        lender = look[turn, empty]
        lends = full[lender]
        out[empty[lends]] = first[lender[lends]]
        empty, turn = empty[~lends], turn + 1
    return out


def bands(signed: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash per band, different for equal values in different bands."""
    parts = signed.reshape(-1, rows)
    out = scramble(np.arange(len(parts), dtype=np.uint64))
    for k in range(rows):
        out = scramble(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return out


def _sketcher(words_each: int):
    look = borrowing(BANDS * ROWS)

    def sketch(text: str) -> tuple:
        found = shingles(text, words_each)
        if not len(found):
            return 0, None, None
        buckets = bands(signature(found, look))
        return len(found), xxhash.xxh3_128_digest(found.tobytes()), buckets.view(np.int64)

    return sketch


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have 100 * intersection >= ``percent`` * union."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                if 100 * len(small) < percent * len(large):
                    keep.append(False)
                    continue
                at = np.searchsorted(large, small)
                shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(confirmed, "a long, b long")


def common_counters(sets: DataFrame) -> np.ndarray:
    """Remainders modulo ``COUNTERS`` of the shingles that most sets hold, from rare to common; ``KNOWN`` at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for x in batch.column(0):
                np.add.at(n, (np.frombuffer(x.as_buffer(), np.uint64) % np.uint64(COUNTERS)).astype(np.int64), 1)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["counter", "n"])

    found = sets.select("shingles").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    highest = found.orderBy(F.desc("n"), "counter").limit(KNOWN).select(F.col("counter").cast("int")).toPandas()
    return highest["counter"].to_numpy(np.int32)[::-1].copy()


def rarest(found: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, rare ones before common ones, that a similar set can't miss all."""
    order = np.lexsort((found, places[(found % np.uint64(COUNTERS)).astype(np.int64)]))
    return found[order[: len(found) - (percent * len(found) + 99) // 100 + 1]]


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups, among them all that are similar.

    ``sets`` holds ``id``, ``group`` and ``shingles``.  All sets are read in one order of shingles, rare ones first.  Two
    similar sets share one of their ``rarest`` shingles, and from the first one they share on, both must go on long enough
    to hold all that they need to have in common.  That depends only on the sizes of the sets and on what is left of them
    from the shingle on.  These shapes are few, so they are compared first, and then only members whose shapes fit.
    """
    common = common_counters(sets)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(COUNTERS, np.int32)
        places[common] = np.arange(1, len(common) + 1)
        for batch in batches:
            full = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(2)]
            first = [rarest(x, places, percent) for x in full]
            row = np.repeat(np.arange(len(full)), [len(x) for x in first])
            left = np.concatenate([len(x) - np.arange(len(y)) for x, y in zip(full, first)] or [np.empty(0, np.int64)])
            size = np.array([len(x) for x in full], np.int64)[row]
            shingle = np.concatenate(first or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingle), *[batch.column(k).take(pa.array(row)) for k in (0, 1)], pa.array(size), pa.array(left)],
                                             names=["shingle", "id", "group", "size", "left"])

    lists = sets.select("id", "group", "shingles").mapInArrow(listed, "shingle long, id long, group long, size long, left long")
    mixed = (lists.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.mode("group").alias("main"))
             .where("low < high").select("shingle", "main"))
    lists = materialize(lists.join(mixed, "shingle"))
    # Members of a shingle's largest group are on one side only, so they are never compared with each other.
    others, shape = lists.where(F.col("group") != F.col("main")), ["shingle", "size", "left"]
    shared = F.least("left", "left_y")
    fits = (others.select(*shape).distinct().join(lists.select("shingle", F.col("size").alias("size_y"), F.col("left").alias("left_y")).distinct(), "shingle")
            .where(100 * shared >= percent * (F.col("size") + F.col("size_y") - shared)))
    x = others.join(fits, shape).select("shingle", "size_y", "left_y", F.col("id").alias("x"), F.col("group").alias("of_x"))
    y = lists.select("shingle", F.col("size").alias("size_y"), F.col("left").alias("left_y"), F.col("id").alias("y"), F.col("group").alias("of_y"), "main")
    once = (F.col("of_y") == F.col("main")) | (F.col("x") < F.col("y"))
    return (x.join(y, ["shingle", "size_y", "left_y"]).where((F.col("of_x") != F.col("of_y")) & once)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words_each: int = 2, percent: int = 80) -> DataFrame:
    """Columns ``key``, ``n_shingles``, ``component_id`` (smallest key reachable by links, itself included) and ``kept``.

    ``key`` is an integer column.  Rows with a null key have null in ``component_id`` and are kept.
    """
    fields = [("n_shingles", T.LongType()), ("same_set", T.BinaryType()), ("buckets", T.ArrayType(T.LongType(), False))]
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(map_texts(given, "text", ["id"], fields, lambda: _sketcher(words_each)))
    known = sketches.where(F.col("id").isNotNull() & F.col("same_set").isNotNull())

    # One document stands for all with the same set.
    classes = materialize(known.groupBy("same_set").agg(F.min(F.struct("id", "buckets")).alias("one"))
                          .select(F.col("one.id").alias("id"), "same_set", F.col("one.buckets").alias("buckets")))
    members = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket"))
    stars = materialize(members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())

    wanted = members.select("id").distinct()
    of_wanted = given.join(wanted, "id").select("id", "text")
    sets = materialize(map_texts(of_wanted, "text", ["id"], [("shingles", T.BinaryType())],
                                 lambda: lambda t: (shingles(t, words_each).tobytes(),)))
    links = similar(stars, sets, percent)
    groups = materialize(components(links))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")

    def joined(more: DataFrame) -> DataFrame:
        """The groups after ``more`` links, which join whole groups, so that only links between groups are followed."""
        more = materialize(more)
        if more.isEmpty():
            return groups
        ends = groups.toDF("a", "x"), groups.toDF("b", "y")
        between = (more.join(ends[0], "a", "left").join(ends[1], "b", "left")
                   .select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b")))
        merged = materialize(components(between))
        known = groups.join(merged.toDF("component", "into"), "component", "left").select("id", F.coalesce("into", "component").alias("component"))
        return materialize(known.union(merged.join(groups, "id", "left_anti")))

    # Second star: large buckets whose members are in different groups, each with a centre drawn by hash.
    apart = grouped(members.where(F.col("n") >= LARGE).select("id", "bucket"))
    draw = F.min(F.struct(F.xxhash64("bucket", "id").alias("order"), F.col("id").alias("id"), F.col("group").alias("group")))
    still = apart.groupBy("bucket").agg(draw.alias("centre"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    across = materialize(apart.join(still.select("bucket", "centre"), "bucket").where(F.col("group") != F.col("centre.group"))
                         .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()
                         .join(stars, ["a", "b"], "left_anti"))
    if not across.isEmpty():
        groups = joined(similar(across, sets, percent))

    # The exact join, for all documents of buckets whose members are in different groups even now.
    apart = grouped(members.select("id", "bucket"))
    still = apart.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    unsettled = apart.join(still, "bucket", "left_semi").select("id", "group").distinct()
    groups = joined(similar(candidates(materialize(sets.join(unsettled, "id")), percent), sets, percent))

    # Back to all documents: an id's class, then the class's component.
    of_class = classes.join(groups, "id", "left").select("same_set", F.coalesce("component", "id").alias("component"))
    found = sketches.join(of_class, "same_set", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
