"""Shards, clusters and source differences against plain versions, on small made-up tables with odd rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourcast.llm import centroids, queries, source_divergence
from hourcast.llm.sharding import interleaved_shards, write_shards

SOURCES = ["big"] * 300 + ["small"] * 40 + [None] * 25 + [""] * 9 + [f"single{k}" for k in range(26)]


def test_shards_share_every_source_evenly(spark):
    rows = [(i, s, "?") for i, s in enumerate(SOURCES)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    found = interleaved_shards(docs, 7, slice_rows=30).collect()
    assert sorted(r.doc_id for r in found) == list(range(400))
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        sources[SOURCES[r.doc_id]][r.shard] += 1
    assert sorted(map(len, slots.values())) == [57] * 6 + [58] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in {"big": 300, "small": 40, None: 25, "": 9}.items():
        # Each source is rounded on its own; the largest makes up for the others.
        assert all(abs(sources[source][k] - n / 7) < (5 if source == "big" else 2) for k in range(7))
    assert max(sum(c[k] for s, c in sources.items() if s and "single" in s) for k in range(7)) < 10  # singles don't gather
    again = interleaved_shards(docs.repartition(5), 7, slice_rows=30).collect()
    assert sorted(again) == sorted(found)


def test_equal_rows_and_null_ids_get_their_own_slots(spark):
    docs = spark.createDataFrame([(None, "a")] * 6 + [(1, "a")] * 3 + [(None, None)], "doc_id long, source string")
    found = interleaved_shards(docs, 4).collect()
    assert Counter(r.shard for r in found) == {0: 3, 1: 2, 2: 3, 3: 2} and len({(r.shard, r.slot) for r in found}) == 10
    assert interleaved_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_whole_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", s, i) for i, s in enumerate(SOURCES)], "doc_id long, text string, source string, slot int")
    write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.columns == ["doc_id", "text", "source", "slot", "shard"]
    assert {(r.doc_id, r.text, r.source) for r in back.collect()} == {(i, f"text {i}", s) for i, s in enumerate(SOURCES)}
    first = [r.slot for r in spark.read.parquet(f"{tmp_path}/shards/shard=0").collect()]
    assert sorted(first) == list(range(134))


def plain_clusters(rows, k, rounds):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        at = [min((apart(v, c), j) for j, c in enumerate(middle)) for _, v in rows]
        if turn < rounds:
            for j in range(len(middle)):
                own = [v for (_, v), (_, a) in zip(rows, at) if a == j]
                middle[j] = [sum(x) // len(own) for x in zip(*own)] if own else middle[j]
    return at, middle


@pytest.mark.parametrize("spread", [0.02, 1.0, 3e5])
def test_clusters_match_a_plain_version(spark, spread):
    rng = np.random.RandomState(4)
    middles = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in (middles[i % 6] + rng.normal(size=5) * 0.2) * spread]) for i in range(200)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (7, rows[3][1])]
    odd = [(300, None), (301, []), (302, [1.0] * 4), (303, [float("nan")] * 5), (304, [float("-inf")] + [0.0] * 4), (305, [None] + [0.0] * 4), (306, [1e300] * 5)]
    table = spark.createDataFrame([(i, v, "?") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found, middle = centroids.clustered(table, n_clusters=9, length=5)
    at, want = plain_clusters([(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows], 9, 3)
    assert middle.tolist() == want
    got = centroids.with_inertia(found, middle).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in got) == sorted((i, d, c) for (i, _), (d, c) in zip(rows, at))
    total = Counter()
    for d, c in at:
        total[c] += d
    for r in got:
        digest = hashlib.sha256(",".join(map(str, want[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (total[r.cluster], sum(total.values()), digest)


def test_bounds_never_exceed_distances_and_rule_most_out():
    rng = np.random.RandomState(5)
    middles = rng.randint(-900, 900, (12, 8))
    points = middles[rng.randint(0, 12, 500)] + rng.randint(-40, 40, (500, 8))
    bounds = centroids.lower_bounds(centroids.distances(points, middles[:6]), middles, middles[:6])
    true = centroids.distances(points, middles)
    assert (bounds <= true).all() and (bounds > true.min(axis=1)[:, None]).mean() > 0.5


def test_no_vectors_no_clusters(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.with_inertia(*centroids.clustered(none)).count() == 0


def plain_divergence(rows, least_docs, most):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        share = lambda c: [1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept]
        whole = share(sum(groups.values(), Counter()))
        shares = {s: share(c) for s, c in groups.items()}
        for s, p in shares.items():
            pairs = sorted((-sum(abs(x - y) for x, y in zip(p, q)), o.encode()) for o, q in shares.items() if o != s)
            terms = sorted((y - x, t.encode()) for x, y, t in zip(p, whole, kept) if groups[s][t] and x > y)[:most]
            out += [(lang, s, part, i.decode(), -v, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (v, i) in enumerate(found)]
    return sorted(out)


def test_divergence_matches_a_plain_version(spark):
    rng = np.random.RandomState(6)
    vocabulary = [f"w{'abcdefghij'[k % 10]}{'xyzéß日'[k // 10]}" for k in range(60)]
    rows = []
    for i in range(400):
        words = rng.choice(vocabulary[: 60 if i % 3 else 20], rng.randint(0, 40))
        rows.append((" ".join(w.upper() if rng.rand() < 0.2 else w for w in words) + " don't 1x2", ["en", "de", None][i % 3], [None, "a", "b", "ç", "𝒳", "z"][i % 7 % 6]))
    rows += [(None, "en", "a"), ("", "en", "only"), ("rare words here", "fr", "a"), (None, "fr", "b"), ("nan null", "it", "nan")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    want = plain_divergence(rows, 12, 5)
    for sizes in ({}, {"block": 7, "tile": 2}):  # small blocks and tiles, so that their borders matter
        found = source_divergence.divergence(docs, least_docs=12, most_terms=5, **sizes).collect()
        assert sorted(map(tuple, found)) == want
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**14, 9 * 10**14]), np.full(4, 9 * 10**14 + 5)
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(counts, total)]


def test_queries_return_the_stated_columns(spark, tmp_path):
    spark.createDataFrame([(1, "é", "en", "a"), (2, None, "en", None), (3, "é", "en", "a")], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    crc = zlib.crc32("é".encode())
    assert [(found[k].size, found[k].text_crc32) for k in (1, 2, 3)] == [(3, crc), (1, 0), (3, crc)]
    assert {(r.law, r.slot, r.grown_shard) for r in found.values()} == {("rows", 0, None)}
    assert {tuple(r) for r in queries.source_differences(spark, str(tmp_path)).collect()} == {("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)}
