"""Estimates of what a feed outage lost, against counts that the test hides."""

import datetime as dt

import numpy as np

from hourcast.operators.outages import filled_series
from hourcast.operators.series import day_rows
from hourcast.plans import pickups, store_for
from hourcast.sources.schemas import TRIP_SCHEMA

START = dt.datetime(2013, 2, 4)


def made_up_counts(zones, days, seed):
    """Poisson counts with a daily and weekly cycle and a level that wanders from day to day."""
    rng = np.random.RandomState(seed)
    hour = np.arange(24 * days)
    cycle = (1.6 + np.sin(hour * 2 * np.pi / 24)) * np.where(hour // 24 % 7 > 4, 0.6, 1)
    return {z: rng.poisson(size * cycle * np.repeat(np.exp(np.cumsum(rng.normal(0, 0.05, days))), 24)) for z, size in zones.items()}


def table(spark, counts, hidden):
    rows = []
    for zone, found in counts.items():
        for day in range(len(found) // 24):
            kept = [0 if (day * 24 + h) in hidden else int(found[day * 24 + h]) for h in range(24)]
            if any(kept):
                rows.append((zone, (START + dt.timedelta(days=day)).date(), kept))
    return spark.createDataFrame(rows, "zone int, pickup_date date, hour_counts array<long>")


def test_hidden_hours_beat_their_neighbours_mean(spark):
    counts = made_up_counts({1: 40, 2: 9, 3: 0.4, None: 5}, 56, 1)
    hidden = {*range(24 * 30, 24 * 31), *range(24 * 40 + 5, 24 * 40 + 12), 700}  # a day, seven hours and a single one
    found = filled_series(table(spark, counts, hidden), "zone").collect()
    assert len(found) == 3 * 56 * 24
    ours = naive = variance = 0.0
    for r in found:
        k = int((r.pickup_datetime - START).total_seconds()) // 3600
        assert r.lost == (k in hidden) and (r.variance is not None) == r.lost
        true = counts[r.zone][k]
        if not r.lost:
            assert r.pickups == true
            continue
        low, high = k, k
        while low in hidden:
            low -= 1
        while high in hidden:
            high += 1
        ours += (r.pickups - true) ** 2
        naive += ((counts[r.zone][low] + counts[r.zone][high]) / 2 - true) ** 2
        variance += r.variance
        assert r.pickups >= 0 and r.variance > 0
    assert ours < 0.5 * naive and variance / 2 < ours < 2 * variance


def test_long_silence_is_no_outage(spark, tmp_path):
    # Two hours with trips, one lost between them, then weeks of silence and a single hour.
    hours = [START, START + dt.timedelta(hours=2), START + dt.timedelta(days=40)]
    rows = [(k, "x", t, None, zone, 1, 1, 1.0, 1.0, "CSH", t, None) for k, t in enumerate(hours) for zone in (1, 2, None)][:-2]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    lost = pickups.smoothed_gap_repair(spark, str(tmp_path)).collect()
    assert {(r.pickup_zone_id, r.pickup_datetime) for r in lost} == {(z, START + dt.timedelta(hours=1)) for z in (1, 2)}
    assert all(r.estimate >= 0 and r.variance > 0 for r in lost)
    stored = store_for(spark, str(tmp_path)).read("zone_pickups_gaps_filled")
    assert stored.count() == 8 and stored.where(~stored.lost).agg({"pickups": "sum"}).first()[0] == 5


def test_no_trips_no_hours(spark):
    none = day_rows(spark.createDataFrame([], TRIP_SCHEMA), keys=["pickup_zone_id"])
    assert filled_series(none, "pickup_zone_id").count() == 0
