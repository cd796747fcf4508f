"""Audit how far the sources of a language differ in their terms.

A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower case.  A language keeps the terms that enough
of its documents hold.  A group (the documents of one language and source) gives a kept term that occurs c times the share
1 + floor(10**9 * (c + 5) / (N + 5 * V)), where N counts the group's kept terms and V the language's.  Two groups are as
far apart as their shares, added up over all kept terms.

Term ids are dealt into blocks, and in each block every group's counts form a segment tree.  Trees are hash-consed: a node
is a pair of nodes below it, and equal counts over equal ranges are one node, whichever group they come from.  Two trees
are walked together from their roots.  A pair of nodes met before isn't walked again, as its price (the summed difference
of shares, or the largest gain) is already known.  So the many stretches without any count are priced once a pair of
groups.  The terms in which a group exceeds its language are found by going down only where the largest gain is high
enough.

Nulls count as empty strings.  Groups without kept terms are compared like the others; if a language keeps none, all its
groups are at distance 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import materialize

#: For ``bytes.translate``: capitals to small letters, other ASCII characters than letters to spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Counts of a padding leaf: adds nothing to any share.
PADDING = -5


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", at_once: int = 300_000) -> DataFrame:
    """Columns ``lang``, ``source``, ``term``, ``n`` (occurrences) and ``n_docs``.

    Counts are summed up inside each task, which sends them on when it holds ``at_once`` of them.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)])
    names = ["lang", "source", "term", "n", "n_docs"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple[str, str], Counter] = defaultdict(Counter)
        holders: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def sent() -> Iterator[pa.RecordBatch]:
            for group, counts in times.items():
                terms = pa.array(counts, pa.binary()).cast(pa.string())
                columns = [pa.array([x] * len(terms), pa.string()) for x in group]
                n_docs = [holders[group][t] for t in counts]
                yield pa.RecordBatch.from_arrays([*columns, terms, pa.array(counts.values(), pa.int64()), pa.array(n_docs, pa.int64())], names=names)
            times.clear()
            holders.clear()

        for batch in batches:
            for *group, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = text.encode().translate(LETTERS).split()
                times[tuple(group)].update(found)
                holders[tuple(group)].update(set(found))
            if sum(map(len, times.values())) > at_once:
                yield from sent()
        yield from sent()

    parts = given.mapInArrow(counted, "lang string, source string, term string, n long, n_docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 5) / total), exact: a long division in three steps of three digits."""
    rest, quotient = counts + 5, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


class Forest(NamedTuple):
    """Hash-consed trees of equal height.  ``below`` lists, from the leaves up, the two lower nodes of each node."""

    leaves: np.ndarray
    below: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray


def plant(counts: np.ndarray) -> Forest:
    """One tree for each row; the number of columns is a power of two."""
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, n, below = nodes.reshape(counts.shape), len(leaves), []
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, 0::2] * n + nodes[:, 1::2], return_inverse=True)
        below.append((pairs // n, pairs % n))
        nodes, n = above.reshape(len(nodes), -1), len(pairs)
    return Forest(leaves, below, nodes[:, 0])


class Walk(NamedTuple):
    """The distinct node pairs that trees walked together meet, from the roots down to the leaves.

    ``steps`` leads from each pair to the two pairs below it; ``which``, ``a`` and ``b`` describe the pairs of leaves.
    """

    steps: list[tuple[np.ndarray, np.ndarray]]
    which: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def prices(self, of_leaves: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
        """The price of every node pair, from the roots down, each worked out once from the two below."""
        out = [of_leaves]
        for left, right in reversed(self.steps):
            out.append(combine(out[-1][left], out[-1][right]))
        return out[::-1]


def walk(forest: Forest, first: np.ndarray, second: np.ndarray) -> Walk:
    """Walk tree ``first[k]`` together with tree ``second[k]``, for each k."""
    which, a, b = np.arange(len(first)), forest.roots[first], forest.roots[second]
    steps = []
    for left, right in reversed(forest.below):
        n = 1 + max(int(left.max()), int(right.max()))
        lower = np.concatenate([(which * n + side[a]) * n + side[b] for side in (left, right)])
        met, at = np.unique(lower, return_inverse=True)
        steps.append((at[: len(a)], at[len(a) :]))
        which, a, b = met // (n * n), met // n % n, met % n
    return Walk(steps, which, a, b)


def largest_leaves(steps: list[tuple[np.ndarray, np.ndarray]], gains: list[np.ndarray], most: int) -> np.ndarray:
    """For a single pair of trees: places of the leaves with the ``most`` largest gains above 0, and of all that tie with the last of them."""
    nodes, places = np.array([0]), np.array([0])
    for level in range(len(gains)):
        if level:
            left, right = steps[level - 1]
            nodes, places = np.concatenate([left[nodes], right[nodes]]), np.concatenate([2 * places, 2 * places + 1])
        gain = gains[level][nodes]
        least = max(1, np.partition(gain, -most)[-most]) if len(gain) > most else 1
        nodes, places = nodes[gain >= least], places[gain >= least]
    return places


def compare_block(sources: list[str], side: np.ndarray, split: bool, totals: np.ndarray, terms: np.ndarray, counts: np.ndarray, of_lang: np.ndarray,
                  lang_total: int, most: int, at_once: int = 2**21) -> list[tuple[str, str, str, int]]:
    """Distances of one block's terms between sources, and each source's ``most`` terms with the highest gain.

    ``counts`` has a row for each source and a column for each term, ``of_lang`` the counts of the language.  If ``split``,
    only sources of different ``side`` are compared, and terms aren't.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    padded = np.full((len(sources) + 1, width), PADDING, np.int64)
    padded[:-1, : counts.shape[1]], padded[-1, : counts.shape[1]] = counts, of_lang
    forest, out = plant(padded), []
    first, second = np.nonzero(np.triu(side[:, None] != side[None, :] if split else np.ones((len(sources),) * 2, bool), 1))
    totals = np.append(totals, lang_total)
    for k in range(0, len(first), max(1, at_once // width)):
        a, b = first[k : k + max(1, at_once // width)], second[k : k + max(1, at_once // width)]
        met = walk(forest, a, b)
        apart = np.abs(shares(forest.leaves[met.a], totals[a][met.which]) - shares(forest.leaves[met.b], totals[b][met.which]))
        out += [("pair", sources[i], sources[j], int(v)) for i, j, v in zip(a, b, met.prices(apart, np.add)[0])]
    for i in range(0 if split else len(sources)):
        met = walk(forest, np.array([i]), np.array([len(sources)]))
        gain = shares(forest.leaves[met.a], totals[i]) - shares(forest.leaves[met.b], totals[-1])
        gains = met.prices(np.where(forest.leaves[met.a] > 0, np.maximum(gain, 0), 0), np.maximum)
        places = largest_leaves(met.steps, gains, most)
        gain = shares(counts[i, places], totals[i]) - shares(of_lang[places], totals[-1])
        out += [("term", sources[i], terms[k], int(v)) for k, v in zip(places, gain)]
    return out


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 30, most_terms: int = 50,
               block: int = 4096, tile: int = 64) -> DataFrame:
    """Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, the latter within the first three.

    Part ``pair``: the distance to each other source of the language.  Part ``term``: the ``most_terms`` terms whose share
    exceeds that in the whole language by most.  A task compares about ``block`` terms of 2 * ``tile`` sources.
    """
    counts = materialize(term_counts(docs, text, lang, source))
    known = (counts.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("n_docs").alias("n_docs"))
             .where(F.col("n_docs") >= least_docs).drop("n_docs"))
    kept = materialize(counts.join(known, ["lang", "term"]).select("lang", "source", "term", "n", "of_lang"))
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    groups = docs.select(named(lang).alias("lang"), named(source).alias("source")).distinct()
    groups = materialize(groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left"))

    # Every task needs all groups of its language, with or without terms in its block.
    vocabulary = kept.groupBy("lang", "term").agg(F.first("of_lang").alias("of_lang"))
    size = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("of_lang").alias("lang_total"))
    n_blocks = 1 + (size.agg(F.max("n_terms")).first()[0] or 0) // block
    n_tiles = 1 + (groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // tile
    in_block = F.pmod(F.xxhash64("term"), F.lit(n_blocks)).cast("int").alias("block")
    in_tile = F.pmod(F.xxhash64("source"), F.lit(n_tiles)).cast("int").alias("tile")
    per_block = vocabulary.groupBy("lang", in_block).agg(F.count("*").alias("width"))
    heads = (groups.join(size, "lang", "left").select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
             .join(per_block, ["lang", "block"], "left"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    # A row without a term describes a group: n is its total, of_lang the language's, and the others size the block.
    rows = (heads.select("lang", "block", "source", F.lit(None).cast("string").alias("term"), zero("total").alias("n"),
                         zero("lang_total").alias("of_lang"), zero("n_terms"), zero("width"))
            .unionByName(kept.select("lang", in_block, "source", "term", "n", "of_lang", F.lit(0).cast("long").alias("n_terms"), F.lit(0).cast("long").alias("width"))))
    tiled = (rows.select("*", in_tile, F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("with"))
             .withColumn("p", F.least("tile", "with")).withColumn("q", F.greatest("tile", "with")).drop("with"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        split = rows["p"].iat[0] != rows["q"].iat[0]
        heads = rows[rows["term"].isna()].sort_values("source")
        rows = rows[rows["term"].notna()]
        of_source = {s: k for k, s in enumerate(heads["source"])}
        places, terms = pd.factorize(rows["term"])
        n_terms, width, lang_total = (int(heads[c].iat[0]) for c in ("n_terms", "width", "of_lang"))
        table, of_lang = np.zeros((len(heads), width), np.int64), np.zeros(width, np.int64)
        table[rows["source"].map(of_source).to_numpy(np.int64), places] = rows["n"]
        of_lang[places] = rows["of_lang"]
        smoothed = np.maximum(1, heads["n"].to_numpy() + 5 * n_terms)
        found = compare_block(list(heads["source"]), heads["tile"].to_numpy(), split, smoothed, np.asarray(terms, object), table, of_lang,
                              max(1, lang_total + 5 * n_terms), most_terms)
        out = pd.DataFrame(found, columns=["part", "source", "item", "value"])
        return out.assign(lang=heads["lang"].iat[0])

    found = materialize(tiled.groupBy("lang", "block", "p", "q").applyInPandas(compared, "lang string, source string, part string, item string, value long"))
    one_way = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    other_way = one_way.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return one_way.unionByName(other_way).withColumn("rank", F.row_number().over(order)).unionByName(top).select("lang", "source", "part", "item", "value", "rank")
