"""Jobs that turn the trip feed into hourly series and training tables.

The trip feed is read with its declared schema; only ``pickup_datetime``
(and ``pickup_zone_id`` for the per-zone jobs) reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import HORIZON_HOURS
from hourcast.functions.factors import DW_FACTOR, HOUR_FACTOR
from hourcast.operators import audits, known, outages, series, shifts
from hourcast.operators.features import (
    FEATURE_COLUMNS,
    daily_totals,
    day_lags,
    hour_lags,
    labelled,
    lag_features,
    split_by_time,
    training_table,
)
from hourcast.plans import store_for, table_path
from hourcast.session import materialize
from hourcast.sources.tables import read_trips

DEFAULT_CUTOFF = "2013-04-13 00:00:00"
DST_HOUR = "2013-03-10 02:00:00"
ZONE = ["pickup_zone_id"]


def trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_trips(spark, table_path(tables, "taxi_trips"))


def zone_trips(spark: SparkSession, tables: str) -> DataFrame:
    return trips(spark, tables).where(F.col("pickup_zone_id").isNotNull())


def counts(spark: SparkSession, tables: str) -> DataFrame:
    return series.hourly_counts(trips(spark, tables))


def days(spark: SparkSession, tables: str) -> DataFrame:
    """One row per observed date with its 24 hourly trip counts (one pass over the feed)."""
    return series.day_rows(trips(spark, tables))


def repaired(spark: SparkSession, tables: str, internal: bool = False) -> DataFrame:
    return series.repaired_series_from_days(days(spark, tables), internal=internal)


# -- observed hours -----------------------------------------------------------

def hourly_pickup_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Pickups per observed wall-clock hour; hours without trips have no row."""
    return counts(spark, tables).select(series.TIME, "pickup_date", "pickups")


def zone_hourly_pickup_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Pickups per zone (NULL zone as its own group) and observed hour."""
    c = series.hourly_counts(trips(spark, tables), keys=ZONE)
    return c.select("pickup_zone_id", series.TIME, "pickups")


def borough_hourly_pickup_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Pickups per borough and observed hour, looking up each trip's pickup zone.

    Trips whose zone is NULL, unlisted or has no borough form one NULL-borough
    group.  The zone table is a fixed lookup, so the join is a broadcast
    many-to-one join that keeps every trip row.
    """
    zones = spark.read.parquet(table_path(tables, "taxi_zones")).select(
        F.col("zone_id").alias("pickup_zone_id"), "borough"
    )
    joined = trips(spark, tables).select(series.TIME, "pickup_zone_id").join(zones, "pickup_zone_id", "left")
    c = series.hourly_counts(joined, keys=["borough"])
    return c.select("borough", series.TIME, "pickups")


def observed_pickup_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct wall-clock dates with at least one pickup."""
    return series.observed_dates(days(spark, tables))


def observed_pickup_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct hours of day (0-23) with at least one pickup on any date."""
    return series.observed_hours(days(spark, tables))


def hourly_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of each zone's observed hourly counts.

    ``percentile_approx`` keeps a bounded sketch per zone, merged map-side, so a
    zone with a third of all hours is never gathered in one task; its rank
    error is at most n / 10,000.
    """
    c = zone_hourly_pickup_counts(spark, tables)
    q = F.percentile_approx("pickups", [0.5, 0.9], 10000)
    return c.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q")).select(
        "pickup_zone_id", "n_hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# -- audits and the grid -------------------------------------------------------

def incomplete_days_before_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Observed dates that lack a count for some of the 24 hours."""
    return audits.incomplete_observed_days(days(spark, tables))


def hour_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Every observed date paired with every observed hour of day."""
    return series.hour_grid(days(spark, tables))


def zero_filled_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """The grid with zero-filled counts and each hour's previous and next counts."""
    f = series.zero_filled(days(spark, tables))
    return f.select(series.TIME, "pickup_date", "pickups", "pickups_hour_lag_1", "pickups_hour_lead_1")


def incomplete_days_after_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Grid dates that still do not have 24 rows after the zero fill."""
    return audits.incomplete_days(zero_filled_pickups(spark, tables))


def zero_pickup_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Grid hours whose zero-filled count is 0, before the repair."""
    return audits.zero_hours(zero_filled_pickups(spark, tables))


def imputed_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Grid hours the isolated-zero rule changes, with their neighbours and new value."""
    return audits.imputed_hours(series.zero_filled(days(spark, tables)))


# -- the repaired series and its features --------------------------------------

def build_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """The repaired hourly series with its target calendar, stored as ``pickups_by_hour``.

    Also stores ``audit_incomplete_days``: the dates lacking 24 hours in the
    raw counts (stage ``before_fill``) and in the filled grid (``after_fill``),
    the two checks a person reads before trusting the series.  The feed is
    read once; the after-fill audit counts the rows of the stored series.
    """
    store = store_for(spark, tables)
    d = materialize(days(spark, tables))
    out = store.replace("pickups_by_hour", series.repaired_series_from_days(d))
    before = audits.incomplete_observed_days(d, ordered=False).withColumn("stage", F.lit("before_fill"))
    after = audits.incomplete_days(out, ordered=False).withColumn("stage", F.lit("after_fill"))
    store.replace("audit_incomplete_days", before.unionByName(after))
    return out


def lookup_pickup_hour(spark: SparkSession, tables: str, at: str = DST_HOUR) -> DataFrame:
    """One hour of the repaired series by wall-clock time (default: the skipped DST hour)."""
    return audits.lookup_hour(repaired(spark, tables), at)


def daily_pickup_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of the repaired hourly counts per grid date."""
    return daily_totals(repaired(spark, tables))


def daily_total_lags(spark: SparkSession, tables: str) -> DataFrame:
    """Each grid date with the daily totals of the seven grid dates before it."""
    return day_lags(daily_totals(repaired(spark, tables)))


def hour_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each grid hour with its repaired count and those of the seven grid rows before it."""
    lagged = hour_lags(repaired(spark, tables, internal=True))
    return lagged.select(series.TIME, *[f"pickups_hour_lag_{k}" for k in range(8)])


def build_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Hour and day lags for every grid hour, stored as ``pickups_by_hour_lag``."""
    feats = lag_features(repaired(spark, tables, internal=True)).select(*FEATURE_COLUMNS)
    return store_for(spark, tables).replace("pickups_by_hour_lag", feats)


def labelled_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every repaired hour with the repaired count five hours later (matched by time)."""
    out = labelled(repaired(spark, tables, internal=True), horizon=HORIZON_HOURS)
    return out.select(*series.SERIES_COLUMNS, "target_pickups")


def training(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled 22-column training table, computed (not stored)."""
    return training_table(repaired(spark, tables, internal=True))


def build_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled training table from raw trips, stored as ``pickups_train``."""
    return store_for(spark, tables).replace("pickups_train", training(spark, tables))


def training_table_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """The training table with every hour as the feed had delivered it by its end, stored as ``pickups_train_as_known``."""
    receipts = materialize(known.receipt_days(trips(spark, tables)))
    return store_for(spark, tables).replace("pickups_train_as_known", known.training_table_as_known(receipts))


def preview_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first 100 training rows in id order."""
    return audits.preview(training(spark, tables), 100)


def split_train_test(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Train and test rows at a cutoff, stored and exposed as views ``pickups_train_split`` / ``pickups_test_split``."""
    store = store_for(spark, tables)
    split = store.replace("pickups_split", split_by_time(training(spark, tables), cutoff))
    expose_splits(spark, split)
    return split


def expose_splits(spark: SparkSession, split: DataFrame) -> None:
    """Register the split's train and test rows as named views in ``spark``."""
    cols = [c for c in split.columns if c != "split"]
    split.where(F.col("split") == "train").select(*cols).createOrReplaceTempView("pickups_train_split")
    split.where(F.col("split") == "test").select(*cols).createOrReplaceTempView("pickups_test_split")


def splits(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The split table, computed (not stored)."""
    return split_by_time(training(spark, tables), cutoff)


def factor_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each training row's target hour and weekday as declared levels, labels and indexes."""
    t = training(spark, tables)
    return t.select(
        "id",
        HOUR_FACTOR.label().alias("hour_label"),
        HOUR_FACTOR.index().alias("hour_index"),
        DW_FACTOR.label().alias("dw_label"),
        DW_FACTOR.index().alias("dw_index"),
    )


# -- keyed series ---------------------------------------------------------------

def build_zone_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """The repaired hourly series of every pickup zone, stored as ``zone_pickups_by_hour``."""
    out = series.repaired_series(zone_trips(spark, tables), keys=ZONE)
    return store_for(spark, tables).replace("zone_pickups_by_hour", out)


def zone_training(spark: SparkSession, tables: str) -> DataFrame:
    """The training table of every pickup zone, computed (not stored)."""
    return training_table(series.repaired_series(zone_trips(spark, tables), keys=ZONE, internal=True), ZONE)


def build_zone_training_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The training table of every pickup zone, stored as ``zone_pickups_train``."""
    return store_for(spark, tables).replace("zone_pickups_train", zone_training(spark, tables))


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "events")).select(
        F.col("ts").alias(series.TIME), "event_type"
    )


def build_event_hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    """The repaired hourly series of the shared event stream (``ts`` as pickup time)."""
    return series.repaired_series(_events(spark, tables))


def build_event_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """The training table of the shared event stream (``ts`` as pickup time)."""
    return training_table(series.repaired_series(_events(spark, tables), internal=True))


def build_event_type_training_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The training table of every event type, each type as if it were the whole input."""
    ev = _events(spark, tables).where(F.col("event_type").isNotNull())
    keys = ["event_type"]
    return training_table(series.repaired_series(ev, keys=keys, internal=True), keys)



def smoothed_gap_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Each zone's probable pickups in the hours that the whole feed lost, with their variance.

    Every zone's hourly series, with these hours filled, is stored as ``zone_pickups_gaps_filled``.
    """
    found = materialize(series.day_rows(trips(spark, tables), keys=ZONE))
    stored = store_for(spark, tables).replace("zone_pickups_gaps_filled", outages.filled_series(found, ZONE[0]))
    return stored.where("lost").select(*ZONE, series.TIME, F.col("pickups").alias("estimate"), "variance")


def demand_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """The stretches of dates over which each zone's share of all pickups held, stored as ``demand_level_shifts``."""
    days = materialize(series.hourly_counts(trips(spark, tables), keys=ZONE).groupBy(*ZONE, "pickup_date").agg(F.sum("pickups").alias("pickups")))
    return store_for(spark, tables).replace("demand_level_shifts", shifts.level_shifts(days, ZONE[0]))


def weekly_pickup_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Average repaired pickups per weekday (Sunday 1) and hour of day: the seasonal shape the models learn.

    One row per weekday and hour present in the grid: the number of grid
    hours, their mean and their maximum repaired count.  The date to which
    meters are reset is no day of trips and is left out.
    """
    s = repaired(spark, tables).where(F.to_date(series.TIME) != F.lit("2000-01-01").cast("date"))
    return s.groupBy(
        F.dayofweek(series.TIME).alias("pickup_dw"), F.hour(series.TIME).alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("pickups").alias("mean_pickups"),
        F.max("pickups").alias("max_pickups"),
    )
