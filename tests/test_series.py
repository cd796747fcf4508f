"""The hourly pipeline on the hand-built nine-day fixture and its variants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import TS_SCHEMA, nine_day_times, nine_days
from hourcast.operators import audits, series
from hourcast.operators.features import (
    TRAINING_COLUMNS,
    daily_totals,
    training_table_from_counts,
    training_table_from_days,
)

GOLDEN = {
    1: (dt.datetime(2013, 3, 10, 0), 5, 1, [8, 30, 29, 28, 27, 26, 25, 24], [444, 420, 396, 372, 321, 324, 299], 13),
    3: (dt.datetime(2013, 3, 10, 2), 7, 1, [10, 9, 8, 30, 29, 28, 27, 26], [444, 420, 396, 372, 321, 324, 299], 15),
    20: (dt.datetime(2013, 3, 10, 19), 0, 2, [27, 26, 25, 24, 23, 22, 21, 20], [444, 420, 396, 372, 321, 324, 299], 9),
    25: (dt.datetime(2013, 3, 11, 0), 5, 2, [9, 31, 30, 29, 28, 27, 26, 25], [469, 444, 420, 396, 372, 321, 324], 14),
    43: (dt.datetime(2013, 3, 11, 18), 23, 2, [27, 26, 25, 24, 23, 22, 21, 20],
         [469, 444, 420, 396, 372, 321, 324], 32),
    44: (dt.datetime(2013, 3, 11, 19), 0, 3, [28, 27, 26, 25, 24, 23, 22, 21],
         [469, 444, 420, 396, 372, 321, 324], None),
    48: (dt.datetime(2013, 3, 11, 23), 4, 3, [32, 31, 30, 29, 28, 27, 26, 25],
         [469, 444, 420, 396, 372, 321, 324], None),
}


def table_of(df, keys=()):
    return training_table_from_days(series.day_rows(df, keys=keys), keys)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_golden_training_rows(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ev = nine_days(spark)
        assert ev.count() == 3527
        rows = {r.id: r for r in table_of(ev).collect()}
        assert len(rows) == 48
        assert sum(r.target_pickups is None for r in rows.values()) == 5
        for i, (ts, th, tdw, hl, dl, label) in GOLDEN.items():
            r = rows[i]
            assert r.pickup_datetime == ts
            assert (r.target_pickup_hour, r.target_pickup_dw) == (th, tdw)
            assert [r[f"pickups_hour_lag_{k}"] for k in range(8)] == hl
            assert [r[f"pickups_date_lag_{k}"] for k in range(1, 8)] == dl
            assert r.target_pickups == label
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_golden_series_counts_and_repairs(spark):
    counts = series.hourly_counts(nine_days(spark))
    assert counts.count() == 212
    days = series.day_rows(nine_days(spark))
    assert series.observed_hour_counts(days).count() == 212
    rep = series.repaired_series_from_days(days)
    assert rep.count() == 216
    daily = [r.pickups for r in daily_totals(rep).orderBy("pickup_date").collect()]
    assert daily == [299, 324, 321, 372, 396, 420, 444, 469, 492]
    vals = {r.pickup_datetime: r.pickups for r in rep.collect()}
    assert vals[dt.datetime(2013, 3, 3, 0)] == 0  # first row: no previous value
    assert vals[dt.datetime(2013, 3, 5, 10)] == 0 and vals[dt.datetime(2013, 3, 5, 11)] == 0  # run of zeros
    assert vals[dt.datetime(2013, 3, 10, 2)] == 10  # (9 + 12) div 2 in the skipped DST hour
    found = audits.lookup_hour(rep, "2013-03-10 02:00:00").collect()
    assert [r.pickups for r in found] == [10]
    imputed = audits.imputed_hours(series.zero_filled(days)).collect()
    assert [(r.pickup_datetime, r.previous_pickups, r.next_pickups, r.pickups) for r in imputed] == [
        (dt.datetime(2013, 3, 10, 2), 9, 12, 10)
    ]


def test_incomplete_days_before_and_after_fill(spark):
    counts = series.hourly_counts(nine_days(spark))
    days = series.day_rows(nine_days(spark))
    before = [(r.pickup_date, r.hour_count) for r in audits.incomplete_days(counts).collect()]
    assert before == [(dt.date(2013, 3, 3), 23), (dt.date(2013, 3, 5), 22), (dt.date(2013, 3, 10), 23)]
    assert [tuple(r) for r in audits.incomplete_observed_days(days).collect()] == before
    assert audits.incomplete_days(series.zero_filled(days)).count() == 0


def test_removing_a_day_skips_it(spark):
    ev = nine_days(spark, skip_day=3)
    days = series.day_rows(ev)
    assert series.repaired_series_from_days(days).count() == 192
    t = table_of(ev)
    assert t.count() == 24
    assert t.agg(F.min("pickup_date")).first()[0] == dt.date(2013, 3, 11)
    from hourcast.operators.features import hour_lags, lag_features

    s = series.repaired_series_from_days(days, internal=True)
    row = lag_features(s).where(F.col("pickup_datetime") == F.lit("2013-03-07 00:00:00").cast("timestamp_ntz"))
    r = row.first()
    assert r.pickups_hour_lag_1 == 26 and r.pickups_date_lag_1 == 321
    assert hour_lags(s).count() == 192


def test_removing_an_hour_everywhere(spark):
    ev = nine_days(spark, skip_hour=4)
    assert series.repaired_series_from_days(series.day_rows(ev)).count() == 207
    t = table_of(ev)
    assert t.count() == 46
    assert t.where(F.col("target_pickups").isNull()).count() == 6


def test_short_or_empty_input_gives_empty_table_with_schema(spark):
    short = [r for r in nine_day_times() if r[0].date() <= dt.date(2013, 3, 9)]
    t = table_of(spark.createDataFrame(short, TS_SCHEMA))
    assert t.count() == 0 and t.columns == TRAINING_COLUMNS
    empty = table_of(spark.createDataFrame([], TS_SCHEMA))
    assert empty.count() == 0 and empty.columns == TRAINING_COLUMNS


def test_counts_path_equals_events_path(spark):
    ev = nine_days(spark, skip_hour=4)
    a = sorted(map(tuple, table_of(ev).collect()))
    b = sorted(map(tuple, training_table_from_counts(series.hourly_counts(ev)).collect()))
    assert a == b


def test_null_times_are_ignored(spark):
    rows = nine_day_times() + [(None,)] * 7
    a = table_of(spark.createDataFrame(rows, TS_SCHEMA)).collect()
    b = table_of(nine_days(spark)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_each_series_equals_its_own_run(spark):
    a = [("a", t) for (t,) in nine_day_times(skip_day=3)]
    b = [("b", t) for (t,) in nine_day_times(skip_hour=4)]
    both = spark.createDataFrame(a + b, "series string, pickup_datetime timestamp_ntz")
    keyed = table_of(both, ["series"])
    for name, kw in (("a", {"skip_day": 3}), ("b", {"skip_hour": 4})):
        alone = sorted(tuple(r) for r in table_of(nine_days(spark, **kw)).collect())
        got = sorted(tuple(r)[1:] for r in keyed.where(F.col("series") == name).collect())
        assert got == alone


def test_hourly_count_scan_reads_only_the_time_column(spark, tmp_path):
    path = str(tmp_path / "feed")
    nine_days(spark).withColumn("other", F.lit("x")).write.parquet(path)
    table = table_of(spark.read.parquet(path))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan
    assert plan.count("FileScan") == 1  # the events are read once
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
