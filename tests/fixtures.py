"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TS_SCHEMA = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType())])

NINE_DAY_START = dt.date(2013, 3, 3)  # a Sunday
NINE_DAY_MISSING = {(0, 0), (2, 10), (2, 11), (7, 2)}


def nine_day_times(skip_day: int | None = None, skip_hour: int | None = None) -> list:
    """Nine days from Sunday 2013-03-03: day d, hour h gets 1 + d + h events at minute 30.

    (d, h) in NINE_DAY_MISSING get none and (7, 3) gets one extra.
    """
    rows = []
    for d in range(9):
        if d == skip_day:
            continue
        day = NINE_DAY_START + dt.timedelta(days=d)
        for h in range(24):
            if (d, h) in NINE_DAY_MISSING or h == skip_hour:
                continue
            n = 1 + d + h + (1 if (d, h) == (7, 3) else 0)
            t = dt.datetime(day.year, day.month, day.day, h, 30)
            rows.extend([(t,)] * n)
    return rows


def nine_days(spark, **kw):
    return spark.createDataFrame(nine_day_times(**kw), TS_SCHEMA)


def trip_rows(times, seed: int = 3) -> list:
    """Twelve-column trip records for the given pickup times (made up for the tests).

    received_at is a few minutes after dropoff, and one record in 25 arrives
    one to 72 hours late, so receipt order differs from pickup order.
    """
    import random

    rng = random.Random(seed)
    rows = []
    for i, t in enumerate(times):
        drop = None if t is None else t + dt.timedelta(minutes=rng.randint(3, 40))
        base = drop or dt.datetime(2013, 3, 12)
        late = dt.timedelta(hours=rng.randint(1, 72)) if i % 25 == 0 else dt.timedelta(minutes=5)
        rows.append((
            i, f"{i % 97:032X}", t, drop, rng.choice([1, 2, 132, None]), 5, 1, 1.5, 7.0, "CSH",
            base + late, None,
        ))
    return rows


def write_trip_table(spark, folder: str, times, seed: int = 3) -> str:
    from hourcast.sources.schemas import TRIP_SCHEMA

    df = spark.createDataFrame(trip_rows(times, seed), TRIP_SCHEMA)
    df.orderBy("received_at").coalesce(1).write.parquet(f"{folder}/taxi_trips.parquet")
    return folder
