"""Model laws on a seasonal fixture: least squares exactness, tree invariants, scoring rules."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.ml import design, models
from hourcast.operators.features import LAG_COLUMNS, split_by_time, training_table_from_counts

CUTOFF = "2013-04-15 00:00:00"


def seasonal_counts(spark, days=60, seed=7):
    """Hourly counts with hour-of-day and weekday effects, a trend and seeded noise."""
    rng = random.Random(seed)
    start = dt.date(2013, 2, 17)
    rows = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        for h in range(24):
            base = 40 + 30 * math.sin(math.pi * h / 12) + (15 if day.weekday() >= 5 else 0) + 0.2 * d
            rows.append((day, h, max(1, int(base + rng.gauss(0, 4)))))
    df = spark.createDataFrame(rows, "pickup_date date, pickup_hour int, pickups bigint")
    return df.withColumn("pickup_datetime", F.timestamp_add("HOUR", F.col("pickup_hour"),
                                                            F.col("pickup_date").cast("timestamp_ntz")))


@pytest.fixture(scope="module")
def fitted(spark):
    table = training_table_from_counts(seasonal_counts(spark)).checkpoint()
    split = split_by_time(table, CUTOFF).checkpoint()
    train = models.fit_rows(split.where(F.col("split") == "train")).persist()
    fits = {a: f(train) for a, f in models.FITTERS.items()}
    return split, train, fits


def rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_every_model_beats_the_training_mean(fitted):
    split, train, fits = fitted
    mean = train.agg(F.avg("target_pickups")).first()[0]
    test = models.fit_rows(split.where(F.col("split") == "test"))
    for algorithm, fit in fits.items():
        rows = models.predict(fit.model, test, ["target_pickups"]).collect()
        assert rows, algorithm
        model_err = rmse([(r.forecasted_pickups, r.target_pickups) for r in rows])
        mean_err = rmse([(mean, r.target_pickups) for r in rows])
        assert model_err < mean_err, algorithm


def test_linear_fit_equals_numpy_least_squares(fitted):
    _, train, fits = fitted
    fit = fits["linear"]
    pdf = train.orderBy("id").toPandas()
    cols = []
    for column, (_, values) in models.present_levels(train).items():
        cols += [(pdf[column] == v).astype(float).to_numpy() for v in values]
    cols += [pdf[c].astype(float).to_numpy() for c in LAG_COLUMNS]
    X = np.column_stack([np.ones(len(pdf))] + cols)
    beta, *_ = np.linalg.lstsq(X, pdf["target_pickups"].astype(float).to_numpy(), rcond=None)
    want = X @ beta
    got = models.predict(fit.model, train, ["id"]).orderBy("id").toPandas()["forecasted_pickups"].to_numpy()
    assert np.allclose(got, want, rtol=1e-7, atol=1e-6)
    # with a dummy per level, fitted values average to the label within each level
    scored = models.predict(fit.model, train, ["target_pickup_hour", "target_pickups"])
    by_level = scored.groupBy("target_pickup_hour").agg(
        F.avg("forecasted_pickups").alias("f"), F.avg("target_pickups").alias("y")
    ).collect()
    assert all(abs(r.f - r.y) < 1e-6 for r in by_level)


def test_linear_summary_statistics(spark, fitted):
    _, train, fits = fitted
    row = models.linear_fit_summary(fits["linear"], train).first()
    assert row.n_rows == train.count()
    assert row.n_parameters == 1 + 23 + 6 + 15
    assert 0 < row.r2 <= 1 and row.adjusted_r2 <= row.r2
    coefs = models.linear_coefficients(fits["linear"])
    assert coefs[0][0] == "(intercept)" and len(coefs) == row.n_parameters
    assert all(c[2] is not None and c[2] > 0 for c in coefs)


def test_linear_summary_counts_only_independent_predictors(fitted):
    _, train, _ = fitted
    train = train.withColumns({c: F.lit(100).cast("long") for c in train.columns if c.startswith("pickups_date_lag_")})
    row = models.linear_fit_summary(models.fit_linear(train), train).first()
    assert row.n_parameters == 38
    assert row.adjusted_r2 == pytest.approx(1 - (1 - row.r2) * (row.n_rows - 1) / (row.n_rows - 38))


def test_boosted_trees_invariants(fitted):
    _, train, fits = fitted
    fit = fits["boosted_trees"]
    algorithm, n_trees, depth, nodes = models.ensemble_summary(fit)
    assert (algorithm, n_trees) == ("boosted_trees", 50) and 1 <= depth <= 6 and nodes >= n_trees
    curve = [e for _, e in models.boosting_curve(fit, train)]
    assert len(curve) == 50
    assert all(b <= a + 1e-9 for a, b in zip(curve, curve[1:]))
    var = train.agg(F.var_pop("target_pickups")).first()[0]
    assert curve[-1] < var


def test_forest_forecasts_stay_within_training_labels(fitted):
    split, train, fits = fitted
    lo, hi = train.agg(F.min("target_pickups"), F.max("target_pickups")).first()
    scored = models.scored_splits(fits["forest"], split).where(F.col("forecasted_pickups").isNotNull())
    f_lo, f_hi = scored.agg(F.min("forecasted_pickups"), F.max("forecasted_pickups")).first()
    assert lo <= f_lo and f_hi <= hi


def test_importances_cover_the_17_predictors(fitted):
    _, _, fits = fitted
    for a in ("boosted_trees", "forest"):
        rows = models.feature_importances(fits[a])
        assert [r[1] for r in rows] == design.PREDICTORS
        assert abs(sum(r[2] for r in rows) - 1) < 1e-9 and all(r[2] >= 0 for r in rows)


def test_scoring_keeps_every_row(spark, fitted):
    split, _, fits = fitted
    rows = split.where(F.col("split") == "test").limit(2).collect()
    unlabelled = rows[0].asDict() | {"id": 900001, "target_pickups": None}
    missing_lag = rows[1].asDict() | {"id": 900002, "pickups_hour_lag_3": None}
    probe = spark.createDataFrame([unlabelled, missing_lag], split.schema)
    for fit in fits.values():
        got = {r.id: r.forecasted_pickups for r in models.scored_splits(fit, probe).collect()}
        assert set(got) == {900001, 900002}
        assert got[900001] is not None and math.isfinite(got[900001])
        assert got[900002] is None


def test_saved_model_gives_the_same_forecasts(spark, fitted, tmp_path):
    from pyspark.ml import PipelineModel

    split, _, fits = fitted
    path = str(tmp_path / "gbt")
    fits["boosted_trees"].model.write().save(path)
    before = models.scored_splits(fits["boosted_trees"], split)
    after = models.predict(PipelineModel.load(path), split, ["split", "id", "target_pickups"])
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_unseen_level_gives_no_linear_forecast(spark, fitted):
    split, _, fits = fitted
    row = split.where(F.col("split") == "test").first().asDict() | {"id": 900003, "target_pickup_dw": 0}
    probe = spark.createDataFrame([row], split.schema)
    got = models.scored_splits(fits["linear"], probe).first()
    assert got.forecasted_pickups is None


def test_boosted_fit_needs_no_more_tasks_for_rows_in_many_partitions(spark, fitted):
    """Each pass of the learner over a few hundred rows needs one task; only reading the table needs more."""
    _, train, _ = fitted
    context, settings = spark.sparkContext, {**models.BOOSTED_PARAMS, "n_tree": 3}
    tracker, tasks = context.statusTracker(), {}
    for parts in (2, 60):
        dealt = train.repartition(parts).checkpoint()
        context.setJobGroup(f"fit-{parts}", "boosted fit")
        models.fit_boosted(dealt, params=settings)
        context.setLocalProperty("spark.jobGroup.id", None)
        stages = {s for job in tracker.getJobIdsForGroup(f"fit-{parts}") for s in tracker.getJobInfo(job).stageIds}
        tasks[parts] = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks[60] <= tasks[2] + 3 * 60


def test_rows_are_dealt_out_by_their_number(fitted, monkeypatch):
    _, train, _ = fitted
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    n_rows = train.count()
    dealt = models.dealt_by_size(train.repartition(60), n_rows)
    assert dealt.rdd.getNumPartitions() == math.ceil(n_rows / 100) > 5
    assert sorted(dealt.collect()) == sorted(train.collect())
