"""The training table as known at the time, against a plain rebuild for every hour."""

import datetime as dt
import random

from fixtures import trip_rows
from pyspark.sql import functions as F

from hourcast.operators.known import receipt_days, training_table_as_known
from hourcast.plans import pickups
from hourcast.sources.schemas import TRIP_SCHEMA

HOUR = dt.timedelta(hours=1)


def plain_grid(times):
    """Repaired counts by hour on the grid of the given pickup times."""
    count = {}
    for t in times:
        h = t.replace(minute=0, second=0)
        count[h] = count.get(h, 0) + 1
    hours = sorted(dt.datetime(d.year, d.month, d.day, h) for d in {t.date() for t in times} for h in {t.hour for t in times})
    n = [count.get(h, 0) for h in hours]
    fixed = [(n[k - 1] + n[k + 1]) // 2 if 0 < k < len(n) - 1 and not n[k] and n[k - 1] and n[k + 1] else n[k] for k in range(len(n))]
    return dict(zip(hours, fixed))


def plain_table(trips):
    """(time, 8 hour lags, 7 day lags, label) of each hour, rebuilt from the trips received before its end."""
    final, out = plain_grid([p for p, _ in trips]), []
    for t in sorted(final):
        seen = [p for p, r in trips if r is not None and r < t + HOUR]
        grid = plain_grid(seen) if seen else {}
        hours, dates = sorted(grid), sorted({h.date() for h in grid})
        if t not in grid or dates.index(t.date()) < 7:
            continue
        k, d = hours.index(t), dates.index(t.date())
        totals = [sum(n for h, n in grid.items() if h.date() == dates[d - j]) for j in range(1, 8)]
        out.append((t, *[grid[hours[k - j]] if k >= j else None for j in range(8)], *totals, final.get(t + 5 * HOUR)))
    return out


def made_up_trips(seed):
    """Ten days of a few trips an hour: late ones, a day received late as a whole, an absent day, and meters that run ahead."""
    rng = random.Random(seed)
    start, trips = dt.datetime(2013, 3, 2), []
    for d in range(12):
        if d == 4:
            continue
        for h in range(5, 24):
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                t = start + dt.timedelta(days=d, hours=h, minutes=rng.randint(0, 59))
                wait = dt.timedelta(hours=rng.randint(1, 72)) if rng.random() < 0.2 else dt.timedelta(minutes=rng.randint(1, 50))
                trips.append((t, start + dt.timedelta(days=9, hours=7) if d == 6 else t + wait))
    trips += [(start + dt.timedelta(days=11, hours=5), start + dt.timedelta(days=8, hours=3)), (start + dt.timedelta(days=10, hours=2), start + dt.timedelta(days=9, hours=22)),
              (dt.datetime(2000, 1, 1), start + dt.timedelta(days=3)), (dt.datetime(2030, 1, 1, 5), start + dt.timedelta(days=9)), (start + dt.timedelta(days=8, hours=8), None)]
    return trips


def columns(r, first):
    return tuple(r)[first : first + 1] + tuple(r)[first + 5 :]


def test_every_hour_equals_a_rebuild_from_what_was_known(spark):
    trips = {zone: made_up_trips(zone) for zone in (1, 2)}
    rows = [(zone, *t) for zone, found in trips.items() for t in found]
    table = spark.createDataFrame(rows, "zone int, pickup_datetime timestamp_ntz, received_at timestamp_ntz")
    alone = training_table_as_known(receipt_days(table.where("zone = 1"))).orderBy("id").collect()
    assert [columns(r, 1) for r in alone] == plain_table(trips[1]) and [r.id for r in alone] == list(range(1, len(alone) + 1))
    both = training_table_as_known(receipt_days(table, ["zone"]), ["zone"]).orderBy("zone", "id").collect()
    assert [(r.zone, columns(r, 2)) for r in both] == [(z, x) for z in (1, 2) for x in plain_table(trips[z])]


def test_later_receipts_change_only_labels(spark, tmp_path):
    rows = trip_rows([t for t, _ in made_up_trips(3) if 2001 < t.year < 2020])
    at = dt.datetime(2013, 3, 12, 6)
    for name, some in {"all": rows, "early": [r for r in rows if r[10] < at]}.items():
        spark.createDataFrame(some, TRIP_SCHEMA).write.parquet(f"{tmp_path}/{name}/taxi_trips.parquet")
    whole, early = (pickups.training_table_as_known(spark, f"{tmp_path}/{name}") for name in ("all", "early"))
    ended = F.col("pickup_datetime") < F.lit(at - HOUR).cast("timestamp_ntz")
    kept = lambda t: sorted(map(tuple, t.where(ended).drop("target_pickups").collect()))
    assert kept(whole) == kept(early) and len(kept(early)) > 20
    assert whole.columns == pickups.training(spark, f"{tmp_path}/all").columns


def test_no_trips_no_rows(spark):
    assert training_table_as_known(receipt_days(spark.createDataFrame([], TRIP_SCHEMA))).count() == 0
