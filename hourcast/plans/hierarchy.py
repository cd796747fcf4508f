"""Forecasts for the zones, the boroughs and the whole city at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.ml import models
from hourcast.ml.design import LABEL
from hourcast.operators import hierarchy, series
from hourcast.operators.features import split_by_time, training_table
from hourcast.plans import pickups, store_for, table_path
from hourcast.session import materialize


def reconciled_forecasts(spark: SparkSession, tables: str, cutoff: str = pickups.DEFAULT_CUTOFF) -> DataFrame:
    """Forecasts of every node for the hours from ``cutoff`` on, so that parts add up; stored as ``reconciled_forecasts``.

    One boosted model per level learns from the train rows of all its nodes.  A node's weight falls with its model's
    squared error on them.  ``reconciliation_errors`` holds each level's error before and after.  Without train rows
    there is no model, and a level's forecasts are NULL.
    """
    zones = spark.read.parquet(table_path(tables, "taxi_zones")).select(F.col("zone_id").alias("pickup_zone_id"), "borough")
    trips = pickups.trips(spark, tables).select(series.TIME, "pickup_zone_id")
    per_zone = materialize(series.day_rows(trips, keys=["pickup_zone_id"]).join(zones, "pickup_zone_id", "left"))
    days = materialize(series.on_shared_grid(hierarchy.node_days(per_zone), "node"))
    hours = F.col("grid_hours")
    table = materialize(training_table(series.repaired_series_from_days(days, ["node"], internal=True, hours=hours), ["node"])
                        .withColumn("level", F.from_json("node", hierarchy.NODE)["level"]))
    split = split_by_time(table, cutoff)
    actuals = series.zero_filled(days, ["node"], hours).select(
        "node", F.col(series.TIME).alias("target_pickup_datetime"), F.col("pickups").alias("actual_pickups"))

    scored = []
    for level in (hierarchy.TOTAL, hierarchy.BOROUGH, hierarchy.ZONE):
        rows = split.where(F.col("level") == level)
        train, test = models.fit_rows(rows.where("split = 'train'")).persist(), rows.where("split = 'test'")
        keep = ["node", series.TIME, "target_pickup_datetime"]
        if train.isEmpty():
            scored.append(test.select(*keep, F.lit(None).cast("double").alias("base_forecast"), F.lit(1.0).alias("weight")))
        else:
            model = models.fit_boosted(train).model
            miss = F.avg(F.pow(F.col("forecasted_pickups") - F.col(LABEL), 2))
            weights = models.predict(model, train, ["node", LABEL]).groupBy("node").agg((1 / (1 + miss)).alias("weight"))
            forecasts = models.predict(model, test, keep).withColumnRenamed("forecasted_pickups", "base_forecast")
            scored.append(materialize(forecasts.join(weights, "node", "left").fillna(1.0, "weight")))
        train.unpersist()
    base = scored[0].unionByName(scored[1]).unionByName(scored[2]).join(actuals, ["node", "target_pickup_datetime"], "left")
    named = base.select(F.from_json("node", hierarchy.NODE).alias("of"), "*").select(
        "of.*", series.TIME, "target_pickup_datetime", "actual_pickups", "weight", "base_forecast")
    store = store_for(spark, tables)
    out = store.replace("reconciled_forecasts", hierarchy.reconciled(named))
    store.replace("reconciliation_errors", hierarchy.level_errors(out))
    return out
