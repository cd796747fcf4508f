"""Model evaluation on later hours, against counts and a least-squares fit worked out with pandas and numpy."""

import os

import numpy as np
import pandas as pd
import pytest

from fixtures import nine_day_times, write_trip_table
from hourcast.ml.design import LAG_COLUMNS, PREDICTORS
from hourcast.plans import evaluation, pickups, registry


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def labelled(spark, tables) -> pd.DataFrame:
    return pickups.training(spark, tables).where("target_pickups is not null").toPandas()


def test_walk_forward_tests_the_week_after_each_cutoff(spark, tables):
    cutoff = pd.Timestamp("2013-04-06")
    found = {r.algorithm: r for r in evaluation.walk_forward_evaluation(spark, tables, [str(cutoff)]).collect()}
    assert set(found) == {"linear", "boosted_trees", "forest"}
    rows = labelled(spark, tables)
    train = rows[rows.target_pickup_datetime < cutoff]
    test = rows[(rows.pickup_datetime >= cutoff) & (rows.pickup_datetime < cutoff + pd.Timedelta(days=7))]
    factors = PREDICTORS[:2]
    for factor in factors:
        test = test[test[factor].isin(train[factor])]
    for r in found.values():
        assert (r.n_train_rows, r.n_test_rows) == (len(train), len(test)) and 0 < r.mae <= r.rmse

    both = pd.concat([train, test])
    x = pd.get_dummies(both[factors].astype("category")).join(both[LAG_COLUMNS]).to_numpy(float)
    w = np.linalg.lstsq(x[: len(train)], train.target_pickups.to_numpy(float), rcond=None)[0]
    error = x[len(train):] @ w - test.target_pickups
    assert found["linear"].rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
    assert found["linear"].mae == pytest.approx(error.abs().mean(), rel=1e-6)


def test_walk_forward_without_rows_to_test_or_to_learn_from(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()])
    found = evaluation.walk_forward_evaluation(spark, tables, ["2012-01-01 00:00:00", "2014-01-01 00:00:00"]).collect()
    assert len(found) == 6 and all(r.n_test_rows == 0 and r.rmse is None and r.mae is None for r in found)
    assert {(r.cutoff.year, r.n_train_rows) for r in found} == {(2012, 0), (2014, 43)}


def test_tuning_registers_the_setting_with_the_smallest_error(spark, tables):
    found = evaluation.tune_boosted_trees(spark, tables, depths=(3, 1), learning_rates=(0.1,)).collect()
    assert [r.max_depth for r in found] == [1, 3]
    rows = labelled(spark, tables)
    start, cutoff = pd.Timestamp(evaluation.VALIDATION_START), pd.Timestamp(pickups.DEFAULT_CUTOFF)
    rows = rows[rows.target_pickup_datetime < cutoff]
    counts = (int((rows.target_pickup_datetime < start).sum()), int((rows.pickup_datetime >= start).sum()))
    assert {(r.n_fit_rows, r.n_validation_rows) for r in found} == {counts}
    best = min(found, key=lambda r: r.validation_rmse)
    assert [r for r in found if r.chosen] == [best]
    row, model = registry.load_registered(spark, tables, evaluation.TUNED_KEY)
    assert row.train_rows == len(rows) and max(t.depth for t in model.stages[-1].trees) == best.max_depth


def test_tuning_without_later_rows_chooses_nothing(spark, tables):
    found = evaluation.tune_boosted_trees(spark, tables, "2020-01-01 00:00:00").collect()
    assert len(found) == 6 and not any(r.chosen for r in found) and all(r.validation_rmse is None for r in found)
