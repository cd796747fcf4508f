"""Whole jobs over small made-up tables, against rows worked out by hand."""

import datetime as dt
from math import sqrt

import pytest

from compare import same_rows
from fixtures import nine_day_times, trip_rows, write_trip_table
from hourcast.plans import pickups, profiling
from hourcast.sources.schemas import FORECAST_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2013, 3, day, hour, minute)


def check(found, columns: str, rows: list) -> None:
    """Names, types and rows are exactly these."""
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == columns
    ok, message = same_rows([tuple(r) for r in found.collect()], rows)
    assert ok, message


@pytest.fixture(scope="module")
def nine_days(spark, tmp_path_factory):
    """Day d from Sunday 3 March, hour h has 1 + d + h trips; four hours have none, and meters reset to 2000 three times."""
    reset = [dt.datetime(2000, 1, 1, 10, 30)] * 3
    return write_trip_table(spark, str(tmp_path_factory.mktemp("nine")), [t for (t,) in nine_day_times()] + reset)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Trips of a few zones and forecasts of two model versions, one forecast stored twice."""
    folder = str(tmp_path_factory.mktemp("small"))
    trips = [(at(5, 5, 1), 7), (at(5, 5, 59), 7), (at(5, 5, 30), 8), (at(5, 5, 30), None), (None, 7), (at(5, 7), 9), (at(5, 7), 777)]
    rows = [(*r[:4], zone, *r[5:]) for r, (_, zone) in zip(trip_rows([t for t, _ in trips]), trips)]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{folder}/taxi_trips.parquet")
    zones = [(7, "seven", "Queens", "Core"), (8, "eight", "Queens", "Core"), (9, "nine", None, "Core")]
    spark.createDataFrame(zones, ZONE_SCHEMA).write.parquet(f"{folder}/taxi_zones.parquet")
    spark.createDataFrame([*FORECASTS, FORECASTS[0]], FORECAST_SCHEMA).write.parquet(f"{folder}/pickup_forecasts.parquet")
    return folder


FORECASTS = [
    (1, "m", 1, None, 1, at(5, 0), at(5, 5), 10.0, 12),
    (1, "m", 1, 7, 2, at(5, 0), at(5, 5), 3.0, 3),
    (2, "m", 1, 7, 2, at(5, 0), at(5, 5), 6.0, 3),
    (1, "m", 2, 7, 3, at(5, 1), at(5, 6), None, 4),
    (1, "m", 2, 7, 4, at(5, 1), at(5, 6), 5.0, None),
]


def test_borough_counts(spark, small):
    check(pickups.borough_hourly_pickup_counts(spark, small), "borough string, pickup_datetime timestamp_ntz, pickups bigint",
          [("Queens", at(5, 5), 3), (None, at(5, 5), 1), (None, at(5, 7), 2)])


def test_weekly_profile_leaves_the_reset_date_out(spark, nine_days):
    found = pickups.weekly_pickup_profile(spark, nine_days)
    by_hour = {(r.pickup_dw, r.pickup_hour): tuple(r)[2:] for r in found.collect()}
    assert len(by_hour) == 7 * 24
    assert all(by_hour[7, h] == (1, 7.0 + h, 7 + h) for h in range(24))
    assert by_hour[1, 0] == (2, 4.0, 8) and by_hour[1, 2] == (2, 6.5, 10) and by_hour[2, 5] == (2, 10.5, 14)


@pytest.fixture(scope="module")
def nine_march_days(spark, tmp_path_factory):
    return write_trip_table(spark, str(tmp_path_factory.mktemp("march")), [t for (t,) in nine_day_times()])


def test_preview_starts_after_seven_dates(spark, nine_march_days):
    rows = pickups.preview_training_rows(spark, nine_march_days).collect()
    assert [r.id for r in rows] == list(range(1, 49))
    assert tuple(rows[0]) == (1, at(10, 0), dt.date(2013, 3, 10), at(10, 5), 5, 1, 8, 30, 29, 28, 27, 26, 25, 24,
                              444, 420, 396, 372, 321, 324, 299, 13)
    assert rows[2].pickups_hour_lag_0 == 10  # an hour without trips, repaired from 9 and 12
    assert rows[-1].pickups_date_lag_1 == 469 and rows[-1].target_pickups is None


def test_column_ranges(spark, nine_march_days):
    found = {(r.split, r.column_name): tuple(r)[2:] for r in profiling.variable_info(spark, nine_march_days).collect()}
    assert len(found) == 44
    assert found["train", "id"] == (1, "bigint", None, 1.0, 48.0) and found["test", "id"] == (1, "bigint", None, None, None)
    assert found["train", "pickup_datetime"] == (2, "timestamp_ntz", None, None, None)
    assert found["train", "target_pickup_hour"] == (5, "factor", [str(h) for h in range(24)], None, None)
    assert found["test", "target_pickup_dw"][2][0::6] == ["Sunday", "Saturday"]
    assert found["train", "pickups_date_lag_1"] == (15, "bigint", None, 444.0, 469.0)
    assert found["train", "target_pickups"] == (22, "bigint", None, 9.0, 32.0)


def test_label_histogram_by_weekday(spark, nine_march_days):
    """Sunday's labels are 13 to 31 and Monday's 9 to 32, once each, on ten bins from 9 to 32."""
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    counts = {1: [0, 1, 2, 3, 2, 2, 3, 2, 2, 2], 2: [3, 2, 2, 3, 2, 2, 3, 2, 2, 3]}
    check(profiling.label_histogram_by_weekday(spark, nine_march_days),
          "target_pickup_dw int, dw_label string, bin int, lower double, upper double, row_count bigint",
          [(d, days[d - 1], b, 9 + 2.3 * (b - 1), 9 + 2.3 * b, counts.get(d, [0] * 10)[b - 1])
           for d in range(1, 8) for b in range(1, 11)])
