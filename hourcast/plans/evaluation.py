"""Jobs that judge the pickup regressors on hours later than those they learned from.

Each fit is a chain of small Spark jobs, so independent fits run side by side, a few at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import HORIZON_HOURS
from hourcast.ml import models
from hourcast.ml.design import LABEL
from hourcast.operators.features import split_by_time
from hourcast.plans import pickups, registry
from hourcast.session import materialize

WEEKLY_CUTOFFS = ("2013-03-30 00:00:00", "2013-04-06 00:00:00", "2013-04-13 00:00:00", "2013-04-20 00:00:00")
VALIDATION_START = "2013-03-30 00:00:00"
TUNED_KEY = "pickups_gbt_tuned"


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 4) -> list:
    """``work`` of each item, in order, with up to ``at_once`` running."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)


def held_out_errors(fit: models.Fit, test: DataFrame) -> tuple:
    """RMSE and MAE of a model on labelled rows."""
    found = models.regression_metrics(models.predict(fit.model, test, [LABEL])).first()
    return found.rmse, found.mae


def walk_forward_evaluation(spark: SparkSession, tables: str, cutoffs: Sequence[str] = WEEKLY_CUTOFFS,
                            days: int = 7) -> DataFrame:
    """Error of the three regressors in the ``days`` after each cutoff, fitted on everything known before it.

    All three are tested on the same rows, those whose target hour and weekday occur among the fitted rows.  Without
    such rows the errors are NULL.
    """
    table = materialize(models.fit_rows(pickups.training(spark, tables)))
    windows = {}
    for cutoff in cutoffs:
        split = split_by_time(table, cutoff)
        train = split.where(F.col("split") == "train").persist()
        end = F.lit(cutoff).cast("timestamp_ntz") + F.expr(f"INTERVAL {int(days)} DAYS")
        later = split.where((F.col("split") == "test") & (F.col("pickup_datetime") < end))
        test = models.with_known_levels(later, train).persist()
        windows[cutoff] = train, test, train.count(), test.count()

    def judged(case: tuple) -> tuple:
        cutoff, algorithm = case
        train, test, n_train, n_test = windows[cutoff]
        errors = held_out_errors(models.FITTERS[algorithm](train), test) if n_test else (None, None)
        return dt.datetime.fromisoformat(cutoff), algorithm, n_train, n_test, *errors

    rows = side_by_side(spark, judged, product(windows, models.FITTERS))
    for train, test, *_ in windows.values():
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "cutoff timestamp_ntz, algorithm string, n_train_rows bigint, "
                                       "n_test_rows bigint, rmse double, mae double")


def tune_boosted_trees(spark: SparkSession, tables: str, validation_start: str = VALIDATION_START,
                       depths: Sequence[int] = (2, 4, 6), learning_rates: Sequence[float] = (0.05, 0.1)) -> DataFrame:
    """Validation error of each pairing of tree depth and learning rate, and which one is chosen.

    Candidates learn from the train rows known before ``validation_start`` and are judged on those after it; the test
    split plays no part.  The best setting is fitted again on all train rows and registered as the next version of
    ``pickups_gbt_tuned``.  Ties go to the smaller trees, then to the smaller rate.
    """
    train = materialize(models.fit_rows(pickups.splits(spark, tables).where(F.col("split") == "train")).drop("split"))
    parts = split_by_time(train, validation_start)
    known = parts.where(F.col("split") == "train").persist()
    later = parts.where(F.col("split") == "test").persist()
    n_known, n_later = known.count(), later.count()
    settings = [{**models.BOOSTED_PARAMS, "max_depth": depth, "learning_rate": rate}
                for depth, rate in sorted(product(depths, learning_rates))]

    def validated(params: dict) -> float | None:
        return held_out_errors(models.fit_boosted(known, params=params), later)[0] if n_known and n_later else None

    errors = side_by_side(spark, validated, settings)
    known.unpersist()
    later.unpersist()
    judged = [k for k, error in enumerate(errors) if error is not None]
    best = min(judged, key=errors.__getitem__, default=None)
    if best is not None:
        fit = models.fit_boosted(train, params=settings[best])
        registry.register_model(spark, tables, fit, TUNED_KEY, {**settings[best], "horizon_hours": HORIZON_HOURS})
    rows = [(p["max_depth"], p["learning_rate"], n_known, n_later, error, k == best)
            for k, (p, error) in enumerate(zip(settings, errors))]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, n_fit_rows bigint, "
                                       "n_validation_rows bigint, validation_rmse double, chosen boolean")
