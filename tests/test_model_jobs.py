"""Laws of the model, registry and stream-scoring jobs on the smallest tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hourcast.plans import bundles, modelling, pickups, registry, zones
from hourcast.streaming import scoring


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _train_stats(spark, tables):
    split = pickups.splits(spark, tables)
    train = split.where((F.col("split") == "train")).where(F.col("target_pickups").isNotNull())
    return split, train


def test_boosted_forecasts_beat_the_training_mean(spark, tables):
    out = modelling.fit_score_boosted_trees(spark, tables)
    split, _ = _train_stats(spark, tables)
    assert out.count() == split.count()
    train = out.where((F.col("split") == "train") & F.col("forecasted_pickups").isNotNull()
                      & F.col("target_pickups").isNotNull())
    mean = train.agg(F.avg("target_pickups")).first()[0]
    r = train.agg(
        F.sqrt(F.avg((F.col("forecasted_pickups") - F.col("target_pickups")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("target_pickups")) ** 2)).alias("mean"),
    ).first()
    assert r.model < r.mean
    assert all(math.isfinite(x.forecasted_pickups) for x in train.collect())


def test_forest_forecasts_within_training_labels(spark, tables):
    out = modelling.fit_score_forest(spark, tables)
    train = out.where(F.col("split") == "train").where(F.col("target_pickups").isNotNull())
    lo, hi = train.agg(F.min("target_pickups"), F.max("target_pickups")).first()
    f_lo, f_hi = out.agg(F.min("forecasted_pickups"), F.max("forecasted_pickups")).first()
    assert lo <= f_lo and f_hi <= hi


def test_linear_summary_and_comparison(spark, tables):
    s = modelling.linear_fit_summary(spark, tables).first()
    assert s.n_rows > s.n_parameters and 0 <= s.r2 <= 1 and s.adjusted_r2 <= s.r2
    lin = modelling.fit_score_linear(spark, tables).where(F.col("split") == "train")
    lin = lin.where(F.col("target_pickups").isNotNull() & F.col("forecasted_pickups").isNotNull())
    e = lin.agg(F.sum((F.col("forecasted_pickups") - F.col("target_pickups")) ** 2).alias("sse"),
                (F.var_pop("target_pickups") * F.count(F.lit(1))).alias("sst")).first()
    assert abs((1 - e.sse / e.sst) - s.r2) < 1e-9
    coefs = modelling.linear_coefficients(spark, tables)
    assert coefs.count() == s.n_parameters
    comp = {r.algorithm: r for r in modelling.model_comparison(spark, tables).collect()}
    assert set(comp) == {"linear", "boosted_trees", "forest"}
    for r in comp.values():
        assert r.mae <= r.rmse


def test_ensembles_and_boosting_curve(spark, tables):
    summary = {r.algorithm: r for r in modelling.ensemble_summary(spark, tables).collect()}
    gbt = summary["boosted_trees"]
    assert gbt.n_trees == 50 and gbt.max_depth_seen <= 6 and gbt.total_nodes >= gbt.n_trees
    assert summary["forest"].n_trees > 0 and summary["forest"].total_nodes >= summary["forest"].n_trees
    curve = [r.train_mse for r in modelling.boosting_error_curve(spark, tables).orderBy("round").collect()]
    assert len(curve) == 50 and all(b <= a + 1e-9 for a, b in zip(curve, curve[1:]))
    _, train = _train_stats(spark, tables)
    assert curve[-1] < train.agg(F.var_pop("target_pickups")).first()[0]


def test_register_then_score_in_a_fresh_session(spark, tables):
    test_rows = pickups.splits(spark, tables).where(F.col("split") == "test").count()
    first = registry.score_with_registered_model(spark, tables)
    assert first.count() == test_rows
    versions = registry.registry_of_record(spark, tables).where(F.col("model_key") == "pickups_gbt")
    top = versions.agg(F.max("version")).first()[0]
    second = registry.score_with_registered_model(spark, tables)
    assert second.count() == test_rows
    assert registry.registry_of_record(spark, tables).where(F.col("model_key") == "pickups_gbt").agg(
        F.max("version")).first()[0] == top + 1
    stored = pickups.store_for(spark, tables).read("pickups_score_registered")
    assert stored.count() >= 2 * test_rows  # a second run appends the rows again


def test_closed_hours_are_scored_once(spark, tables):
    first = scoring.stream_score_closed_hours(spark, tables)
    n = first.count()
    assert n > 0 and first.select("pickup_datetime").distinct().count() == n
    newest = spark.read.parquet(f"{tables}/taxi_trips.parquet").agg(F.max("received_at")).first()[0]
    latest = first.agg(F.max("pickup_datetime")).first()[0]
    assert (newest - latest).total_seconds() >= 4 * 3600
    assert scoring.stream_score_closed_hours(spark, tables).count() == n


def test_bundle_round_trip(spark, tables):
    rows = {r.name: r for r in bundles.save_and_load_bundle(spark, tables).collect()}
    assert set(rows) == {"hourly", "training", "linear_model"} and all(r.round_trip for r in rows.values())


def test_zone_models_are_judged_on_the_same_rows(spark, tables):
    rows = zones.zone_model_comparison(spark, tables).collect()
    by_zone = {}
    for r in rows:
        by_zone.setdefault(r.pickup_zone_id, {})[r.algorithm] = r
    training = pickups.zone_training(spark, tables)
    assert set(by_zone) == {r[0] for r in training.select("pickup_zone_id").distinct().collect()}
    for found in by_zone.values():
        assert set(found) == {"linear", "boosted_trees", "forest"} and len({r.n_test_rows for r in found.values()}) == 1
        for r in found.values():
            assert (r.rmse is None) == (r.n_test_rows == 0) and (r.rmse is None or r.mae <= r.rmse + 1e-9)


def test_zone_forecasts_cover_every_unlabelled_hour(spark, tables):
    given = registry.read_registry(spark, tables).where(F.col("model_key") == zones.ZONE_KEY).agg(F.max("version")).first()[0]
    found = zones.zone_batch_forecast(spark, tables)
    pending = pickups.zone_training(spark, tables).where("target_pickups is null").select("pickup_zone_id", "id")
    assert found.select("pickup_zone_id", "id").exceptAll(pending).isEmpty() and found.count() == pending.count()
    assert found.where("forecasted_pickups is null or isnan(forecasted_pickups)").isEmpty()
    assert {r[0] for r in found.select("model_version").distinct().collect()} == {(given or 0) + 1}
