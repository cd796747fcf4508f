"""Shifts of cabs against a plain loop, and alarms at planted changes of a model's error."""

import datetime as dt
import random

from hourcast.operators.cabs import driver_shifts
from hourcast.operators.drift import drift_alarms
from hourcast.sources.schemas import FORECAST_SCHEMA, TRIP_SCHEMA

START = dt.datetime(2013, 3, 9)  # the night of 10 March skips an hour in New York


def made_up_trips(n=500, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        begun = START + dt.timedelta(seconds=rng.randrange(12 * 86_400))
        ended = begun + dt.timedelta(seconds=rng.choice([-60, 0, 10**6, *[rng.randrange(4000) for _ in range(30)]]))
        rows.append((i, rng.choice(["A", "B", "C", "D", None]), rng.choice([None, *[begun] * 30]), ended, rng.randint(1, 9), rng.choice([None, 2, 3]),
                     1, 1.0, rng.randrange(60) / 2, "CSH", ended, None))
    again = [(*r[:3], r[3] + dt.timedelta(seconds=30), *r[4:10], r[10] + dt.timedelta(days=1), "late") for r in rows[:60]]
    return rows + again + rows[60:90]


def plain_shifts(rows, rest=6 * 3600):
    last = {}
    for r in sorted(rows, key=lambda r: r[10]):
        last[r[1], r[0]] = r
    cabs = {}
    for r in last.values():
        if r[1] and r[2] and 0 <= (r[3] - r[2]).total_seconds() <= 86_400:
            cabs.setdefault(r[1], []).append(r)
    for cab, trips in cabs.items():
        shifts, free = [], None
        for t in sorted(trips, key=lambda t: (t[2], t[3], t[0])):
            gap = None if free is None else max((t[2] - free).total_seconds(), 0)
            if gap is None or gap > rest:
                shifts.append({"trips": [], "idle": 0, "rest": gap})
            else:
                shifts[-1]["idle"] += gap
            shifts[-1]["trips"].append(t)
            free = t[3] if free is None else max(free, t[3])
        for k, s in enumerate(shifts, 1):
            end = max(s["trips"], key=lambda t: (t[3], t[2], t[0]))
            yield (cab, k, s["trips"][0][2], end[3], s["trips"][0][4], end[5], len(s["trips"]), sum(t[8] for t in s["trips"]), s["idle"], s["rest"])


def test_shifts_equal_a_plain_loop_in_any_time_zone(spark):
    rows = made_up_trips()
    want = sorted(plain_shifts(rows), key=lambda r: r[:2])
    assert len(want) > 20
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            found = driver_shifts(spark.createDataFrame(rows, TRIP_SCHEMA)).orderBy("medallion", "shift").collect()
            assert list(map(tuple, found)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert driver_shifts(spark.createDataFrame([], TRIP_SCHEMA)).count() == 0


def forecasts(errors, key="m", zone=None):
    hours = [START + dt.timedelta(hours=k) for k in range(len(errors))]
    return [(1, key, 1, zone, k, h - dt.timedelta(hours=5), h, 500 + e, 500) for k, (h, e) in enumerate(zip(hours, errors))]


def test_an_alarm_at_each_planted_change_and_none_on_steady_errors(spark):
    rng = random.Random(4)
    steady = lambda n, size: [rng.gauss(0, size) for _ in range(n)]
    rows = forecasts(steady(600, 5), "steady") + forecasts(steady(200, 5) + steady(200, 30) + steady(200, 150), "twice", 7)
    rows += forecasts([2.0] * 100, "constant") + forecasts(steady(30, 1) + steady(10, 90), "short")
    rows += [(*r[:7], None, 500) for r in rows[:5]] + rows[100:150]
    found = drift_alarms(spark.createDataFrame(rows, FORECAST_SCHEMA)).orderBy("alarm").collect()
    assert [(r.model_key, r.pickup_zone_id, r.alarm) for r in found] == [("twice", 7, 1), ("twice", 7, 2)]
    for r, change in zip(found, (200, 400)):
        planted = START + dt.timedelta(hours=change)
        assert abs(r.changed_at - planted) <= dt.timedelta(hours=6) and planted <= r.alarm_at <= planted + dt.timedelta(hours=24)
        assert r.new_error > 2 * r.usual_error
    assert drift_alarms(spark.createDataFrame([], FORECAST_SCHEMA)).count() == 0
