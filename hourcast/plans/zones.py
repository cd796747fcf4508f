"""Models for the series of single zones: each is fitted once, on the training rows of all zones together.

The zone is not a predictor; its own lags tell a busy zone from a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import HORIZON_HOURS
from hourcast.ml import models
from hourcast.ml.design import LABEL
from hourcast.operators.features import split_by_time
from hourcast.plans import pickups, registry, store_for
from hourcast.session import materialize

ZONE = "pickup_zone_id"
ZONE_KEY = "zone_pickups_gbt"


def zone_model_comparison(spark: SparkSession, tables: str, cutoff: str = pickups.DEFAULT_CUTOFF) -> DataFrame:
    """Test error of the three regressors in every zone; stored as ``zone_model_comparison``.

    All three are judged on the same rows: labelled test rows whose target hour and weekday occur in training.
    """
    table = materialize(pickups.zone_training(spark, tables))
    split = split_by_time(table, cutoff)
    train = models.fit_rows(split.where(F.col("split") == "train")).persist()
    test = models.with_known_levels(models.fit_rows(split.where(F.col("split") == "test")), train)
    algorithms = list(models.FITTERS) if not train.isEmpty() else []
    errors = spark.createDataFrame([], f"{ZONE} int, algorithm string, n_test_rows long, rmse double, mae double, r2 double")
    for algorithm in algorithms:
        scored = models.predict(models.FITTERS[algorithm](train).model, test, [ZONE, LABEL])
        errors = errors.unionByName(models.regression_metrics(scored.groupBy(ZONE), "n_test_rows").select(
            ZONE, F.lit(algorithm).alias("algorithm"), "n_test_rows", "rmse", "mae", "r2"))
    names = F.explode(F.array(*map(F.lit, models.FITTERS))).alias("algorithm")
    out = table.select(ZONE).distinct().select(ZONE, names).join(errors, [ZONE, "algorithm"], "left")
    stored = store_for(spark, tables).replace("zone_model_comparison", out.fillna(0, "n_test_rows"))
    train.unpersist()
    return stored


def zone_batch_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts for every zone's hours without a label, appended to ``zone_pickup_forecasts``.

    The boosted model is fitted on all labelled rows, registered as the next version of its key and loaded from the
    registry for scoring.  Without any labelled row there is no model, and the forecasts are NULL.
    """
    table = materialize(pickups.zone_training(spark, tables))
    pending = table.where(F.col(LABEL).isNull())
    keep = [ZONE, "id", "pickup_datetime", "target_pickup_datetime"]
    train = models.fit_rows(table).persist()
    if train.isEmpty():
        version = registry.next_ids(spark, tables, ZONE_KEY).version
        scored = pending.select(*keep, F.lit(None).cast("double").alias("forecasted_pickups"))
    else:
        params = {**models.BOOSTED_PARAMS, "horizon_hours": HORIZON_HOURS}
        registry.register_model(spark, tables, models.fit_boosted(train), ZONE_KEY, params)
        row, model = registry.load_registered(spark, tables, ZONE_KEY)
        version, scored = row.version, models.predict(model, pending, keep)
    train.unpersist()
    out = scored.select(*keep, F.lit(version).cast("long").alias("model_version"), "forecasted_pickups")
    return store_for(spark, tables).append_part("zone_pickup_forecasts", out)
