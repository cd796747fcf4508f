"""Fitting, scoring and describing the three pickup regressors.

The fits run as Spark ML jobs over the cached training rows; only the fitted
model (a few kilobytes of trees or coefficients) lives on the driver.  Rows
with a NULL label or predictor are left out of a fit, as a learner cannot use
them, but every row is scored: an incomplete row gets a NULL forecast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.factors import FACTORS
from hourcast.ml.design import (
    LABEL,
    LAG_COLUMNS,
    PREDICTORS,
    complete_rows,
    dummy_name,
    linear_stages,
    predictors_present,
    tree_assembler,
    with_factor_indexes,
)

SEED = 20130310

# Settings of the boosted pickup model: 50 trees of depth 6,
# Gaussian (squared-error) loss, learning rate 0.1, at least 2 rows to split.
BOOSTED_PARAMS = {
    "n_tree": 50,
    "max_depth": 6,
    "min_split": 2,
    "learning_rate": 0.1,
    "loss": "gaussian",
}

# A boosted fit passes over its rows some 350 times; fewer rows than this aren't worth a task in every pass.
ROWS_PER_TASK = 20_000


@dataclass
class Fit:
    """A fitted pipeline with what is needed to describe it."""

    algorithm: str
    model: PipelineModel
    train_rows: int
    terms: list = field(default_factory=list)

    @property
    def learner(self):
        return self.model.stages[-1]


def fit_rows(table: DataFrame) -> DataFrame:
    """Rows a learner can use: label and all predictors present."""
    return table.where(complete_rows())


def with_known_levels(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Rows whose factor values all occur in ``train``, so that every model has learned about them."""
    for f in FACTORS:
        seen = train.select(f.column).distinct()  # 24 and 7 values at most
        rows = rows.join(F.broadcast(seen), f.column, "left_semi")
    return rows


def present_levels(train: DataFrame) -> dict:
    """Levels of each factor that occur in the training rows (at most 31 values).

    The least-squares design gets dummies only for these, with the first as
    reference, so an absent level cannot make the design singular.
    """
    row = train.agg(*[F.sort_array(F.collect_set(f.column)).alias(f.column) for f in FACTORS]).first()
    levels = {}
    for f in FACTORS:
        seen = [v for v in f.values if v in set(row[f.column] or [])]
        if seen:
            levels[f.column] = (seen[0], seen[1:])
    return levels


def fit_linear(train: DataFrame) -> Fit:
    """Least squares with an intercept (normal equations, no regularization)."""
    levels = present_levels(train)
    lr = LinearRegression(labelCol=LABEL, featuresCol="features", solver="normal",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    model = Pipeline(stages=linear_stages(levels) + [lr]).fit(train)
    terms = [dummy_name(c, v) for c, (_, vals) in levels.items() for v in vals] + LAG_COLUMNS
    return Fit("linear", model, train.count(), terms)


def boosted_regressor(seed: int = SEED, params: dict = BOOSTED_PARAMS) -> GBTRegressor:
    return GBTRegressor(
        labelCol=LABEL,
        featuresCol="features",
        maxIter=params["n_tree"],
        maxDepth=params["max_depth"],
        minInstancesPerNode=params["min_split"] - 1,
        stepSize=params["learning_rate"],
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        maxBins=32,
        seed=seed,
    )


def dealt_by_size(train: DataFrame, n_rows: int) -> DataFrame:
    """The ``n_rows`` rows of ``train`` in no more partitions than they are worth.

    The table comes in as many partitions as the trips behind it needed, however few its own rows are.
    """
    return train.coalesce(math.ceil(n_rows / ROWS_PER_TASK) or 1)


def fit_boosted(train: DataFrame, seed: int = SEED, params: dict = BOOSTED_PARAMS) -> Fit:
    """Gradient-boosted regression trees, by default with the pickup-model settings."""
    n_rows = train.count()
    rows = with_factor_indexes(dealt_by_size(train, n_rows))
    model = Pipeline(stages=[tree_assembler(), boosted_regressor(seed, params)]).fit(rows)
    return Fit("boosted_trees", model, n_rows, list(PREDICTORS))


def fit_forest(train: DataFrame, seed: int = SEED) -> Fit:
    """A regression forest with the learner's default settings."""
    forest = RandomForestRegressor(labelCol=LABEL, featuresCol="features", seed=seed)
    model = Pipeline(stages=[tree_assembler(), forest]).fit(with_factor_indexes(train))
    return Fit("forest", model, train.count(), list(PREDICTORS))


FITTERS = {"linear": fit_linear, "boosted_trees": fit_boosted, "forest": fit_forest}


def predict(model: PipelineModel, rows: DataFrame, keep: list) -> DataFrame:
    """Score rows; ``forecasted_pickups`` is NULL when a predictor is NULL or unusable."""
    out = model.transform(with_factor_indexes(rows))
    pred = F.col("prediction")
    forecast = F.when(predictors_present() & ~F.isnan(pred), pred)
    return out.select(*keep, forecast.cast("double").alias("forecasted_pickups"))


def scored_splits(fit: Fit, split_table: DataFrame) -> DataFrame:
    """Forecasts for every train and test row: split, id, target_pickups, forecasted_pickups."""
    return predict(fit.model, split_table, ["split", "id", LABEL])


def regression_metrics(scored: DataFrame, prefix_n: str = "n_rows") -> DataFrame:
    """n, RMSE, MAE and R^2 (around the mean label) over rows with forecast and label."""
    both = F.col("forecasted_pickups").isNotNull() & F.col(LABEL).isNotNull()
    err = F.when(both, F.col("forecasted_pickups") - F.col(LABEL))
    y = F.when(both, F.col(LABEL).cast("double"))
    n = F.count(err)
    sst = F.var_pop(y) * n
    return scored.agg(
        n.alias(prefix_n),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(sst > 0, 1.0 - F.sum(err * err) / sst).alias("r2"),
    )


def design_rank(fit: Fit, train: DataFrame) -> int:
    """Rank of the design with its intercept: one more than the rank of the predictors' correlations.

    Constant predictors have no correlation and add nothing to the intercept.
    """
    prepared = train
    for stage in fit.model.stages[:-1]:
        prepared = stage.transform(prepared)
    variance = prepared.agg(Summarizer.variance(F.col("features"))).first()[0].toArray()
    varies = np.flatnonzero(variance > 0)
    if not len(varies):
        return 1
    r = Correlation.corr(prepared, "features").first()[0].toArray()[np.ix_(varies, varies)]
    return 1 + int((np.linalg.eigvalsh(r) > 1e-10).sum())


def linear_fit_summary(fit: Fit, train: DataFrame) -> DataFrame:
    """n, rank p (intercept included), R^2, adjusted R^2 and residual standard error."""
    p = design_rank(fit, train)
    scored = predict(fit.model, train, [LABEL])
    m = regression_metrics(scored)
    n = F.col("n_rows")
    sse = (F.col("rmse") * F.col("rmse")) * n
    fits = n > F.lit(p)
    return m.select(
        n.cast("long").alias("n_rows"),
        F.lit(p).cast("long").alias("n_parameters"),
        F.col("r2"),
        F.when(fits, 1.0 - (1.0 - F.col("r2")) * (n - 1) / (n - F.lit(p))).alias("adjusted_r2"),
        F.when(fits, F.sqrt(sse / (n - F.lit(p)))).alias("residual_std_error"),
    )


def _safe(get, n):
    try:
        got = list(get())
    except UnsupportedOperationException:
        return [None] * n
    return [None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in got]


def linear_coefficients(fit: Fit) -> list:
    """(term, estimate, std_error, t_value, p_value) rows; the intercept comes first.

    Spark reports standard errors only for a full-rank normal-equation fit
    with more rows than parameters; otherwise they are NULL.
    """
    lr = fit.learner
    names = fit.terms + ["(intercept)"]
    estimates = [float(x) for x in lr.coefficients] + [float(lr.intercept)]
    n = len(names)
    s = lr.summary
    se, tv, pv = (_safe(lambda a=a: getattr(s, a), n) for a in ("coefficientStandardErrors", "tValues", "pValues"))
    rows = list(zip(names, estimates, se, tv, pv))
    return rows[-1:] + rows[:-1]


def tree_depth(tree) -> int:
    return int(tree.depth)


def ensemble_summary(fit: Fit) -> tuple:
    """(algorithm, n_trees, deepest leaf, total nodes) of a fitted tree ensemble."""
    m = fit.learner
    return (fit.algorithm, int(m.getNumTrees), max(tree_depth(t) for t in m.trees), int(m.totalNumNodes))


def feature_importances(fit: Fit) -> list:
    """(algorithm, predictor, importance) for the 17 predictors, summing to 1 (or all 0)."""
    imp = fit.learner.featureImportances.toArray()
    return [(fit.algorithm, name, float(imp[i])) for i, name in enumerate(PREDICTORS)]


def boosting_curve(fit: Fit, train: DataFrame) -> list:
    """(round, training MSE) of the boosted model truncated after each round."""
    prepared = fit.model.stages[0].transform(with_factor_indexes(train))
    errors = fit.learner.evaluateEachIteration(prepared, "squared")
    return [(i + 1, float(e)) for i, e in enumerate(errors)]
