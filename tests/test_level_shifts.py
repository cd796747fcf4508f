"""Level shifts against an exhaustive search, and planted ones."""

import datetime as dt
import math
from itertools import combinations

import numpy as np

from hourcast.operators.shifts import level_shifts, stretches


def cheapest(counts, totals, penalty):
    def cost(starts):
        ends = [*starts[1:], len(counts)]
        parts = [(sum(counts[a:b]), sum(totals[a:b])) for a, b in zip(starts, ends)]
        return sum(-2 * n * math.log(n / t) if n else 0 for n, t in parts) + penalty * (len(starts) - 1)

    every = [(0, *cut) for k in range(len(counts)) for cut in combinations(range(1, len(counts)), k)]
    return list(min(every, key=lambda s: (round(cost(s), 7), len(s), s)))


def test_divisions_equal_an_exhaustive_search():
    rng = np.random.RandomState(1)
    for _ in range(120):
        d = rng.randint(1, 10)
        totals = rng.randint(1, 60, d)
        counts = rng.binomial(totals, rng.choice([0, 0.1, 0.5, 1], d))
        penalty = rng.choice([0.5, 3, 3 * math.log(d + 1)])
        assert stretches(counts, totals, penalty) == cheapest(counts.tolist(), totals.tolist(), penalty)
    assert stretches(np.array([1, 0, 1]), np.array([1, 1, 1]), 0.1) == cheapest([1, 0, 1], [1, 1, 1], 0.1)


def test_planted_shifts_are_found_and_steady_zones_left_whole(spark):
    rng, day = np.random.RandomState(2), lambda k: dt.date(2013, 2, 1) + dt.timedelta(days=k)
    share = {1: [0.1] * 60, 2: [0.05] * 25 + [0.15] * 35, 3: [0.0] * 40 + [0.02] * 20}
    rows = [(zone, day(k), int(rng.poisson(2000 * s[k]))) for zone, s in share.items() for k in range(60) if s[k]]
    rows += [(None, day(k), 2000 - sum(n for _, d, n in rows if d == day(k))) for k in range(60)]
    found = level_shifts(spark.createDataFrame(rows, "zone int, pickup_date date, pickups long"), "zone").orderBy("zone", "stretch").collect()
    assert [(r.zone, r.stretch, r.first_date, r.last_date) for r in found] == [
        (1, 1, day(0), day(59)), (2, 1, day(0), day(24)), (2, 2, day(25), day(59)), (3, 1, day(0), day(39)), (3, 2, day(40), day(59))]
    assert sum(r.pickups for r in found) == sum(n for zone, _, n in rows if zone) and found[3].share == 0
    assert level_shifts(spark.createDataFrame([], "zone int, pickup_date date, pickups long"), "zone").count() == 0
