"""What each series probably lost while the whole feed was down.

A lost hour has no event in any series, but earlier and later hours have.  A series' count in an hour is taken as its usual
count at that hour of the week times a level that drifts from day to day.  A Kalman smoother estimates the level of every
date from the dates before and after it, so dates without any event get one too, with its uncertainty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.series import HOURS, TIME, summed_days

WEEK = 168
#: How much a series' weekly shape is trusted to be that of all series: as much as so many events an hour of the week.
SHARED_SHAPE = 20.0
#: Variances of a day's drift that are tried, relative to the variance of one event.
DRIFTS = (1e-6, 1e-4, 1e-3, 1e-2, 1e-1)


class Stretch(NamedTuple):
    """Hours from ``first`` on (hours since 1970), which of them were lost, and all events of each hour of the week."""

    first: int
    lost: np.ndarray
    weekly: np.ndarray


def feed_stretches(days: DataFrame, longest: int = 72) -> list[Stretch]:
    """The feed's hours, cut where more than ``longest`` hours in a row have no event.  Reads one row a date."""
    table = summed_days(days).orderBy("pickup_date").toPandas()
    if not len(table):
        return []
    midnight = pd.to_datetime(table["pickup_date"]).to_numpy("datetime64[h]").astype(np.int64)
    counts = np.stack(table["hour_counts"]).ravel()
    hours = (midnight[:, None] + np.arange(24)).ravel()[counts > 0]
    counts, out = counts[counts > 0], []
    for part in np.split(np.arange(len(hours)), np.flatnonzero(np.diff(hours) > longest + 1) + 1):
        lost = np.ones(hours[part[-1]] - hours[part[0]] + 1, bool)
        lost[hours[part] - hours[part[0]]] = False
        weekly = np.bincount(hours[part] % WEEK, counts[part], WEEK) / np.maximum(1, np.bincount(hours[part] % WEEK, minlength=WEEK))
        out.append(Stretch(int(hours[part[0]]), lost, weekly))
    return out


def smoothed_levels(held: np.ndarray, usual: np.ndarray, drift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Level of each date and its variance, and how badly the dates were foretold (lower is better).

    ``held`` are the events of each date and ``usual`` those at level 1; dates where it is 0 were not observed.
    """
    n = len(held)
    before, spread, level, variance = (np.empty(n) for _ in range(4))
    x, p, badness = 1.0, 1.0, 0.0
    for d in range(n):
        p += drift
        before[d], spread[d] = x, p
        if usual[d] > 0:
            miss, total = held[d] / usual[d] - x, p + 1 / usual[d]
            badness += np.log(total) + miss**2 / total
            x, p = x + p / total * miss, p / total / usual[d]
        level[d], variance[d] = x, p
    for d in range(n - 2, -1, -1):
        gain = variance[d] / spread[d + 1]
        level[d] += gain * (level[d + 1] - before[d + 1])
        variance[d] += gain**2 * (variance[d + 1] - spread[d + 1])
    return level, variance, badness


def expected_counts(counts: np.ndarray, stretch: Stretch) -> tuple[np.ndarray, np.ndarray]:
    """Expected count of every hour and its variance, from the counts of the hours that weren't lost."""
    seen, hours = ~stretch.lost, stretch.first + np.arange(len(counts))
    week, date = hours % WEEK, hours // 24 - stretch.first // 24
    times, events = np.bincount(week[seen], minlength=WEEK), np.bincount(week[seen], counts[seen], WEEK)
    # An hour of the week that was always lost takes the mean of the others.
    shape = np.where(times > 0, stretch.weekly, stretch.weekly[times > 0].mean())
    shared = shape * counts[seen].sum() / shape[week[seen]].sum()
    usual = (shared * (SHARED_SHAPE + events) / (SHARED_SHAPE + times * shared))[week]
    of_date = lambda x: np.bincount(date[seen], x[seen], date[-1] + 1)
    held, due = of_date(counts), of_date(usual)
    level, variance, _ = min((smoothed_levels(held, due, drift) for drift in DRIFTS), key=lambda found: found[2])
    level = np.maximum(level, 0)
    # How far off each observed date would have been without its own events tells the scale of the variance.
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = 1 / variance - due
        without, spread = (level / variance - held) / rest, 1 / rest
    judged = seen & (rest > 1e-9)[date]
    miss = (counts - usual * without[date])[judged]
    foretold = (usual * np.maximum(without, 0)[date] + usual**2 * spread[date])[judged]
    scale = (miss**2).sum() / foretold.sum() if foretold.sum() > 0 else 1.0
    return usual * level[date], np.maximum(1e-9, scale * (usual * level[date] + usual**2 * variance[date]))


def filled_series(days: DataFrame, key: str) -> DataFrame:
    """``key``, ``pickup_datetime``, ``pickups``, ``lost`` and ``variance`` for every series and hour of the feed.

    ``days`` are day rows per ``key``; those with a NULL key only tell which hours the feed lost.  Observed hours keep
    their count and have no variance.  Every task knows the feed's hours, a bit for each.
    """
    feed = feed_stretches(days)

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        midnight = pd.to_datetime(rows["pickup_date"]).to_numpy("datetime64[h]").astype(np.int64)
        hours, counts = (midnight[:, None] + np.arange(len(HOURS))).ravel(), np.stack(rows["hour_counts"]).ravel()
        parts = []
        for stretch in feed:
            inside = (hours >= stretch.first) & (hours < stretch.first + len(stretch.lost))
            found = np.zeros(len(stretch.lost))
            found[hours[inside] - stretch.first] = counts[inside]
            variance = np.full(len(found), np.nan)
            if stretch.lost.any():
                expected, spread = expected_counts(found, stretch)
                found[stretch.lost], variance[stretch.lost] = expected[stretch.lost], spread[stretch.lost]
            at = (stretch.first + np.arange(len(found))).astype("datetime64[h]").astype("datetime64[us]")
            parts.append(pd.DataFrame({key: rows[key].iat[0], TIME: at, "pickups": found, "lost": stretch.lost, "variance": variance}))
        return pd.concat(parts)

    schema = f"{key} {days.schema[key].dataType.simpleString()}, {TIME} timestamp_ntz, pickups double, lost boolean, variance double"
    out = days.where(F.col(key).isNotNull()).groupBy(key).applyInPandas(filled, schema)
    return out.withColumn("variance", F.when(F.col("lost"), F.col("variance")))
