"""Streamed counts survive restarts; the incremental refresh equals a full rebuild."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fixtures import nine_day_times, trip_rows, write_trip_table
from hourcast.operators import series
from hourcast.plans import incremental, pickups
from hourcast.sources.schemas import TRIP_SCHEMA
from hourcast.streaming import hourly


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(f"{folder}/staging-{name}")
    part = [p for p in os.listdir(f"{folder}/staging-{name}") if p.endswith(".parquet")][0]
    os.makedirs(f"{folder}/landing", exist_ok=True)
    os.replace(f"{folder}/staging-{name}/{part}", f"{folder}/landing/{name}.parquet")


def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    rows = sorted(trip_rows([t for (t,) in nine_day_times()] + [None] * 3), key=lambda r: r[10])
    third = len(rows) // 3
    folder = str(tmp_path)
    land(spark, rows[:third], folder, "part-0")
    first = hourly.maintain_hourly_counts(spark, f"{folder}/landing", max_files_per_trigger=1)
    assert first.agg(F.sum("pickups")).first()[0] == sum(r[2] is not None for r in rows[:third])
    land(spark, rows[third:2 * third], folder, "part-1")
    land(spark, rows[2 * third:], folder, "part-2")
    # a new run with the same checkpoint picks up where the last one stopped
    final = hourly.maintain_hourly_counts(spark, f"{folder}/landing", max_files_per_trigger=1)
    batch = series.hourly_counts(spark.createDataFrame(rows, TRIP_SCHEMA)).select("pickup_datetime", "pickups")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    # replaying an already committed batch adds nothing
    store = hourly._store(spark)
    name = f"stream_hourly_counts/all/{hourly.source_id(folder + '/landing', '*.parquet')}"
    before = store.read(name).agg(F.sum("pickups")).first()[0]
    sink = hourly.CountMerge(store, name)
    sink(spark.createDataFrame(rows[:third], TRIP_SCHEMA), 0)
    assert store.read(name).agg(F.sum("pickups")).first()[0] == before


def test_on_time_and_late_split(spark, tmp_path):
    rows = trip_rows([t for (t,) in nine_day_times()])
    folder = str(tmp_path)
    land(spark, rows, folder, "all")
    got = {r.pickup_datetime: (r.on_time_pickups, r.late_pickups)
           for r in hourly.maintain_on_time_counts(spark, f"{folder}/landing").collect()}
    want = {}
    for r in rows:
        hour = r[2].replace(minute=0, second=0)
        late = r[10] >= hour + dt.timedelta(hours=4)
        on, lt = want.get(hour, (0, 0))
        want[hour] = (on + (not late), lt + late)
    assert got == want
    late_rows = hourly.late_records(spark, f"{folder}/landing")
    assert late_rows.count() == sum(v[1] for v in want.values())


def test_refresh_equals_full_rebuild_and_is_rerunnable(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()] + [None])
    received = "2013-03-10 12:00:00"
    full = sorted(map(tuple, pickups.training(spark, tables).collect()))
    once = sorted(map(tuple, incremental.refresh_training_table(spark, tables, received).collect()))
    assert once == full and len(full) == 48
    again = sorted(map(tuple, incremental.refresh_training_table(spark, tables, received).collect()))
    assert again == full
    counts = incremental.upsert_hourly_pickup_counts(spark, tables, received)
    assert counts.agg(F.sum("pickups")).first()[0] == 3527
    batches = [r.batch for r in incremental.applied_batches(spark, tables).collect()]
    assert len(batches) == 2 and batches[0] == f"received<{received}"  # the batch is recorded once
    assert batches[1].startswith("received<=")
    # an older time finds nothing new either
    assert incremental.upsert_hourly_pickup_counts(spark, tables, "2013-03-01 00:00:00").agg(
        F.sum("pickups")).first()[0] == 3527
    # records that arrive later are added once
    late = spark.createDataFrame(trip_rows([dt.datetime(2013, 3, 11, 23, 10)] * 4, seed=9), TRIP_SCHEMA)
    late = late.withColumn("received_at", F.lit("2013-04-01 00:00:00").cast("timestamp_ntz"))
    late.write.mode("append").parquet(f"{tables}/taxi_trips.parquet")
    refreshed = incremental.refresh_training_table(spark, tables, received)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, pickups.training(spark, tables).collect()))
    assert incremental.upsert_hourly_pickup_counts(spark, tables, received).agg(
        F.sum("pickups")).first()[0] == 3531


def test_refresh_includes_gaps_and_ties(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()])
    full = lambda: sorted(map(tuple, pickups.training(spark, tables).collect()))
    refreshed = lambda received: sorted(map(tuple, incremental.refresh_training_table(spark, tables, received).collect()))
    newest = spark.read.parquet(f"{tables}/taxi_trips.parquet").agg(F.max("received_at")).first()[0]
    assert refreshed("2013-03-06 00:00:00") == full()
    # records that land later with the newest receipt time already counted, and a later time that leaves a gap
    late = spark.createDataFrame(trip_rows([dt.datetime(2013, 3, 11, 20, 10)] * 6, seed=3), TRIP_SCHEMA)
    late.withColumn("received_at", F.lit(newest).cast("timestamp_ntz")).write.mode("append").parquet(f"{tables}/taxi_trips.parquet")
    assert refreshed("2013-05-01 00:00:00") == full()
    assert refreshed("2013-03-06 00:00:00") == full()


def test_stream_reads_a_file_and_a_folder_of_parts(spark, tmp_path):
    rows = trip_rows([t for (t,) in nine_day_times()][:40])
    want = sorted(map(tuple, series.hourly_counts(spark.createDataFrame(rows, TRIP_SCHEMA)).select("pickup_datetime", "pickups").collect()))
    spark.createDataFrame(rows, TRIP_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/parts/taxi_trips.parquet")
    land(spark, rows, f"{tmp_path}", "taxi_trips")
    for tables in (f"{tmp_path}/parts", f"{tmp_path}/landing"):
        for _ in range(2):
            found = hourly.stream_hourly_pickups(spark, tables).select("pickup_datetime", "pickups").collect()
            assert sorted(map(tuple, found)) == want


def test_records_without_a_receipt_time_count_once(spark, tmp_path):
    rows = trip_rows([t for (t,) in nine_day_times()])
    rows = [(*r[:10], None, r[11]) if i % 50 == 0 else r for i, r in enumerate(rows)]
    spark.createDataFrame(rows, TRIP_SCHEMA).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    for received in ("2013-03-06 00:00:00", "2013-03-10 00:00:00"):
        counts = incremental.upsert_hourly_pickup_counts(spark, str(tmp_path), received)
        assert counts.agg(F.sum("pickups")).first()[0] == len(rows)


def test_stream_refuses_files_of_another_schema(spark, tmp_path):
    rows = trip_rows([t for (t,) in nine_day_times()][:20])
    land(spark, rows, str(tmp_path), "part-0")
    assert hourly.maintain_hourly_counts(spark, f"{tmp_path}/landing").agg(F.sum("pickups")).first()[0] == 20
    spark.createDataFrame(rows, TRIP_SCHEMA).drop("pickup_datetime").write.parquet(f"{tmp_path}/landing/part-1.parquet")
    with pytest.raises(StreamingQueryException, match="SchemaMismatch"):
        hourly.maintain_hourly_counts(spark, f"{tmp_path}/landing/*")


def test_ingest_accepts_and_quarantines(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()][:50] + [None, None])
    out = incremental.ingest_trip_feed(spark, tables)
    assert out.count() == 52
    assert out.where(~F.col("accepted")).select("reason").distinct().collect()[0][0] == "null_pickup"
    accepted = incremental.accepted_trips(spark, tables)
    assert accepted.count() == 50 and accepted.select("pickup_date").distinct().count() >= 1
    quarantined = incremental.quarantined_trips(spark, tables)
    assert quarantined.count() == 2 and len(quarantined.columns) == 13  # the twelve columns and the reason


def test_hourly_build_stores_both_audits(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()])
    out = pickups.build_hourly_pickups(spark, tables)
    assert out.count() == 216
    audit = {(r.stage, r.pickup_date): r.hour_count
             for r in pickups.store_for(spark, tables).read("audit_incomplete_days").collect()}
    assert audit == {("before_fill", dt.date(2013, 3, 3)): 23, ("before_fill", dt.date(2013, 3, 5)): 22,
                     ("before_fill", dt.date(2013, 3, 10)): 23}


def test_closed_hours_are_forecast_once_across_restarts(spark, tmp_path):
    from hourcast.ml import models
    from hourcast.operators.features import training_table_from_days
    from hourcast.streaming import scoring

    times = [t for (t,) in nine_day_times()]
    rows = sorted(trip_rows(times), key=lambda r: r[10])
    ahead = list(rows[0])
    ahead[2] = dt.datetime(2030, 1, 1, 5)  # a meter years ahead closes no hour
    table = training_table_from_days(series.day_rows(spark.createDataFrame(rows, TRIP_SCHEMA)))
    fit = models.fit_linear(models.fit_rows(table))
    folder = str(tmp_path)
    half = len(rows) * 3 // 4
    land(spark, [*rows[:half], tuple(ahead)], folder, "part-0")
    first = scoring.score_closed_hours(spark, f"{folder}/landing", "*.parquet", fit.model, "test_linear", 1)
    seen = {r.pickup_datetime for r in first.collect()}
    assert max(seen) <= rows[half - 1][10] - dt.timedelta(hours=4)
    land(spark, rows[half:], folder, "part-1")
    both = scoring.score_closed_hours(spark, f"{folder}/landing", "*.parquet", fit.model, "test_linear", 1)
    got = both.collect()
    hours = [r.pickup_datetime for r in got]
    assert len(hours) == len(set(hours))  # no hour is forecast twice
    assert seen <= set(hours) and len(hours) > len(seen)
    newest = max(r[10] for r in rows)
    assert all(newest - h >= dt.timedelta(hours=4) for h in hours)  # only closed hours
    assert {r.batch_id for r in got} == {0, 1}
