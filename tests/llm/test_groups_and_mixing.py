"""Duplicates, components and mixing against brute force on small made-up tables."""

import re
from collections import defaultdict

import numpy as np

from hourcast.llm.components import components
from hourcast.llm.mixing import mix
from hourcast.llm.near_duplicates import candidates, near_duplicates, shingles
from hourcast.llm.vector_duplicates import vector_duplicates


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    want = smallest_reachable({x for p in links for x in p}, links)
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: v for k, v in want.items() if k != 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def word_pairs(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.RandomState(1)
    texts = [None, "", " ", "one", "One", "one two"]
    for _ in range(12):
        base = [f"w{x}" for x in rng.randint(0, 400, rng.randint(5, 120))]
        for _ in range(6):
            copy = list(base)
            for k in rng.randint(0, len(base), rng.randint(0, 1 + len(base) // 12)):
                copy[k] = f"n{rng.randint(10**6)}"
            texts.append(" ".join(copy))
    sets = [word_pairs(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    for r in near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_few_alike_pages_among_many_of_one_template(spark):
    # Any two pages share 211 of 265 word pairs, just too few for a link; pages k and 750 + k, for six k, share one more.
    template = [f"t{k}" for k in range(212)]
    own = [[f"p{page}x{k}" for k in range(27)] for page in range(1500)]
    pairs = {750 + k: k for k in range(100, 700, 100)}
    for b, a in pairs.items():
        own[b] = own[a][:1] + own[b][1:]
    docs = spark.createDataFrame([(i, " ".join(template + x)) for i, x in enumerate(own)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).where("not kept").collect()} == pairs


def test_vector_links_match_all_pairs(spark):
    rng = np.random.RandomState(2)
    centres = rng.normal(size=(15, 8))
    rows = [list(map(float, centres[k % 15] + rng.normal(size=8) * 0.25)) for k in range(300)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [], rows[0][:4]]
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = x @ x.T >= 0.9
    want = smallest_reachable(range(len(rows)), list(zip(*np.nonzero(near))))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    # Small blocks and many pivots, so that boundaries and block pairs matter.
    for r in vector_duplicates(table, rows_per_cell=40, block=16).collect():
        links, component = (near[r.vec_id].sum() - 1, want[r.vec_id]) if r.vec_id < len(rows) else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links, component, component == r.vec_id)


def test_links_of_scaled_copies_with_many_pivots(spark):
    rng = np.random.RandomState(8)
    rows = [list(map(float, rng.normal(size=3))) for _ in range(60)]
    rows += [[k * x for x in rows[i]] for i in range(60) for k in (2.0, 0.5, 3.7)]
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = x @ x.T >= 0.9
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    for r in vector_duplicates(table, rows_per_cell=4, block=16).collect():
        assert r.n_links == near[r.vec_id].sum() - 1


def test_pages_of_one_template_give_no_candidates(spark):
    # Any two pages share 211 of 265 word pairs: too few for a link.
    template = [f"t{k}" for k in range(212)]
    pages = [" ".join(template + [f"p{page}x{k}" for k in range(27)]) for page in range(400)]
    docs = spark.createDataFrame([(i, i, shingles(t).tobytes()) for i, t in enumerate(pages)], "id long, group long, shingles binary")
    assert candidates(docs, 80).count() == 0


def test_mix_meets_capped_targets(spark):
    rng = np.random.RandomState(3)
    sizes = rng.randint(1, 60, 900)
    source = [None if i % 9 == 0 else f"s{i % 9 if i % 5 else 1}" for i in range(900)]
    rows = [(i, "w " * int(n), s) for i, (n, s) in enumerate(zip(sizes, source))] + [(900, None, "s1"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(docs, slice_rows=20).orderBy("doc_id").collect()
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r, (_, text, s) in zip(found, rows):
        assert r.size == len((text or "").split()) and r.taken in (0, r.size, 2 * r.size)
        total[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    left, weights = 1.5 * sum(total.values()), {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s)))}
    want, open_ones = {}, set(total)
    while full := {s for s in open_ones if left * weights[s] / sum(weights[o] for o in open_ones) >= 2 * total[s]}:
        want |= {s: 2 * total[s] for s in full}
        left, open_ones = left - sum(2 * total[s] for s in full), open_ones - full
        if not open_ones:
            break
    want |= {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
    for s in total:
        assert abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 30
    assert [r.taken for r in mix(docs.repartition(7), slice_rows=20).orderBy("doc_id").collect()] == [r.taken for r in found]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicates(docs).count() == 0 and mix(docs).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
