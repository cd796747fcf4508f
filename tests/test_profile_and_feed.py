"""Factors, profiles, histograms and trip-feed audits on small built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import trip_rows
from hourcast.functions.factors import DW_FACTOR, HOUR_FACTOR
from hourcast.operators import feed, profile
from hourcast.sources.schemas import TRIP_SCHEMA, ZONE_SCHEMA
from hourcast.sources.tables import SchemaMismatch, read_trips


def test_factor_indexes_are_declared_not_learned(spark):
    df = spark.createDataFrame([(5, 1), (23, 7), (0, 0), (None, None), (24, 8)],
                               "target_pickup_hour int, target_pickup_dw int")
    got = df.select(HOUR_FACTOR.label(), HOUR_FACTOR.index(), DW_FACTOR.label(), DW_FACTOR.index()).collect()
    assert [tuple(r) for r in got] == [
        ("5", 5, "Sunday", 0), ("23", 23, "Saturday", 6), ("0", 0, None, None),
        (None, None, None, None), (None, None, None, None),
    ]
    counts = {(r.factor, r.level): (r.level_index, r.row_count) for r in profile.factor_level_counts(df).collect()}
    assert len(counts) == 31
    assert counts[("target_pickup_hour", "1")] == (1, 0)  # empty level shows 0
    assert counts[("target_pickup_dw", "Saturday")] == (6, 1)
    assert sum(v[1] for k, v in counts.items() if k[0] == "target_pickup_dw") == 2


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (10,), (None,), (3,)], "target_pickups bigint")
    rows = profile.histogram(df, "target_pickups").orderBy("bin").collect()
    assert len(rows) == 10 and sum(r.row_count for r in rows) == 5
    assert rows[0].row_count == 1 and rows[3].row_count == 1 and rows[5].row_count == 1  # 0, 3, 5
    assert rows[-1].row_count == 2  # the maximum falls in the last bin
    assert (rows[0].lower, rows[-1].upper) == (0.0, 10.0)
    const = spark.createDataFrame([(4,), (4,)], "target_pickups bigint")
    c = profile.histogram(const, "target_pickups").orderBy("bin").collect()
    assert [r.row_count for r in c] == [2] + [0] * 9 and all(r.lower == r.upper == 4.0 for r in c)
    empty = spark.createDataFrame([(None,)], "target_pickups bigint")
    assert profile.histogram(empty, "target_pickups").count() == 0


def test_numeric_summary_with_one_value(spark):
    df = spark.createDataFrame([(7,), (None,)], "target_pickups bigint")
    r = profile.numeric_summary(df, "target_pickups").first()
    assert (r.mean, r.std_dev, r.valid_obs, r.missing_obs) == (7.0, None, 1, 1)


def test_trip_feed_audit_counts_each_kind_once(spark):
    t = dt.datetime(2013, 3, 5, 10, 15)
    base = trip_rows([t, t + dt.timedelta(hours=1), None, dt.datetime(2000, 1, 1)])
    rows = base + [base[0], base[0]]  # two exact copies
    resent = list(base[1])
    resent[10] = resent[10] + dt.timedelta(hours=30)  # sent again later
    rows.append(tuple(resent))
    odd = list(base[1])
    odd[0], odd[3], odd[4] = 999, t - dt.timedelta(hours=1), 777  # dropoff first, unlisted zone
    rows.append(tuple(odd))
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    zones = spark.createDataFrame([(z, f"zone {z}", "B", "Core") for z in (1, 2, 132)], ZONE_SCHEMA)
    r = feed.trip_feed_audit(trips, zones).first().asDict()
    assert r["total_rows"] == len(rows)
    assert r["null_pickup_rows"] == 1 and r["meter_reset_rows"] == 1
    assert r["dropoff_before_pickup_rows"] == 1 and r["unlisted_zone_rows"] == 1
    assert r["null_zone_rows"] == sum(x[4] is None for x in rows)
    assert r["repeated_rows"] == 2 and r["repeated_trip_ids"] == 2
    assert r["late_rows"] == sum(x[3] is not None and x[10] > x[3] + dt.timedelta(hours=1) for x in rows)
    rep = {x.trip_id: (x.n_rows, x.n_distinct_rows) for x in feed.repeated_trip_records(trips).collect()}
    assert rep == {base[0][0]: (3, 1), base[1][0]: (2, 2)}


def test_files_without_the_declared_schema_fail(spark, tmp_path):
    path = str(tmp_path / "taxi_trips.parquet")
    spark.createDataFrame([(1, "x")], "trip_id bigint, medallion string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_trips(spark, path)
    ok = str(tmp_path / "ok.parquet")
    spark.createDataFrame(trip_rows([dt.datetime(2013, 3, 1)]), TRIP_SCHEMA).write.parquet(ok)
    assert read_trips(spark, ok).where(F.col("trip_id") == 0).count() == 1


def test_one_other_file_among_good_ones_fails(spark, tmp_path):
    trips = spark.createDataFrame(trip_rows([dt.datetime(2013, 3, 1)] * 4), TRIP_SCHEMA)
    for name, where in (("first", 0), ("last", 2)):
        path = f"{tmp_path}/{name}/taxi_trips.parquet"
        for k in range(3):
            part = trips.drop("pickup_datetime") if k == where else trips
            part.coalesce(1).write.parquet(f"{path}/day={k}")
        files = f"{path}/day=*"
        with pytest.raises(SchemaMismatch):
            read_trips(spark, files)
    trips.repartition(3).write.parquet(f"{tmp_path}/good.parquet")
    assert read_trips(spark, f"{tmp_path}/good.parquet").count() == 4
