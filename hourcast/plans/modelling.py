"""Jobs that fit, score, compare and describe the pickup regressors.

The split table is checkpointed to the shared folder once per job, and the
rows a learner uses are cached while it fits: both are series-sized, and
boosting passes over its input once per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.ml import design, models
from hourcast.plans import store_for
from hourcast.plans.pickups import DEFAULT_CUTOFF, splits, training
from hourcast.session import materialize

SCORE_SCHEMA = "split string, id bigint, target_pickups bigint, forecasted_pickups double"


def prepared_split(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The train/test split of the training table, materialized in the shared folder."""
    return materialize(splits(spark, tables, cutoff))


def train_fit_rows(split: DataFrame) -> DataFrame:
    """Train rows whose label and 17 predictors are all present, cached for fitting."""
    return models.fit_rows(split.where(F.col("split") == "train")).persist()


def fit_on_split(spark: SparkSession, tables: str, algorithm: str):
    split = prepared_split(spark, tables)
    train = train_fit_rows(split)
    return split, train, models.FITTERS[algorithm](train)


def fit_and_score(spark: SparkSession, tables: str, algorithm: str) -> DataFrame:
    """Fit on the train split, then replace the train and test score tables of ``algorithm``."""
    split, train, fit = fit_on_split(spark, tables, algorithm)
    scored = models.scored_splits(fit, split)
    store = store_for(spark, tables)
    parts = []
    for name in ("train", "test"):
        rows = scored.where(F.col("split") == name)
        parts.append(store.replace(f"{algorithm}_score_{name}", rows))
    train.unpersist()
    return parts[0].unionByName(parts[1])


def fit_score_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares forecasts for the train and test splits."""
    return fit_and_score(spark, tables, "linear")


def fit_score_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted-tree forecasts for the train and test splits."""
    return fit_and_score(spark, tables, "boosted_trees")


def fit_score_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Random-forest forecasts for the train and test splits."""
    return fit_and_score(spark, tables, "forest")


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE, MAE and R^2 of the three models on the complete test rows."""
    split = prepared_split(spark, tables)
    train = train_fit_rows(split)
    test = models.fit_rows(split.where(F.col("split") == "test"))
    parts = []
    for algorithm in ("linear", "boosted_trees", "forest"):
        fit = models.FITTERS[algorithm](train)
        scored = models.predict(fit.model, test, [design.LABEL])
        both = F.col("forecasted_pickups").isNotNull() & F.col(design.LABEL).isNotNull()
        err = F.when(both, F.col("forecasted_pickups") - F.col(design.LABEL))
        y = F.when(both, F.col(design.LABEL).cast("double"))
        sst = F.var_pop(y) * F.count(err)
        parts.append(
            scored.agg(
                F.lit(algorithm).alias("algorithm"),
                F.count(F.lit(1)).alias("n_test_rows"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(F.abs(err)).alias("mae"),
                F.when(sst > 0, 1.0 - F.sum(err * err) / sst).alias("r2"),
            )
        )
    train.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store_for(spark, tables).replace("model_comparison", out.select("algorithm", "n_test_rows", "rmse", "mae", "r2"))


def linear_fit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows fitted, rank, R^2, adjusted R^2 and residual standard error of the linear model."""
    _, train, fit = fit_on_split(spark, tables, "linear")
    row = models.linear_fit_summary(fit, train).first()
    train.unpersist()
    schema = "n_rows bigint, n_parameters bigint, r2 double, adjusted_r2 double, residual_std_error double"
    return spark.createDataFrame([tuple(row)], schema)


def linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Each least-squares coefficient with its standard error, t value and p value."""
    _, train, fit = fit_on_split(spark, tables, "linear")
    rows = models.linear_coefficients(fit)
    train.unpersist()
    schema = "term string, estimate double, std_error double, t_value double, p_value double"
    return spark.createDataFrame(rows, schema)


def boosting_error_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Training MSE of the boosted model after each of its 50 rounds."""
    _, train, fit = fit_on_split(spark, tables, "boosted_trees")
    rows = models.boosting_curve(fit, train)
    train.unpersist()
    return spark.createDataFrame(rows, "round int, train_mse double")


def ensemble_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Number of trees, deepest leaf and total nodes of the boosted and forest models."""
    split = prepared_split(spark, tables)
    train = train_fit_rows(split)
    rows = [models.ensemble_summary(models.FITTERS[a](train)) for a in ("boosted_trees", "forest")]
    train.unpersist()
    return spark.createDataFrame(rows, "algorithm string, n_trees int, max_depth_seen int, total_nodes bigint")


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of each of the 17 predictors in the boosted and forest models."""
    split = prepared_split(spark, tables)
    train = train_fit_rows(split)
    rows = []
    for a in ("boosted_trees", "forest"):
        rows += models.feature_importances(models.FITTERS[a](train))
    train.unpersist()
    out = spark.createDataFrame(rows, "algorithm string, predictor string, importance double")
    return out.orderBy("algorithm", F.desc("importance"), "predictor")


def design_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """The predictor values of every training row, in tree and dummy coding."""
    return design.design_matrix(training(spark, tables))


def batch_forecast_next_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts for the rows whose target is not yet observed, stored as ``pickups_forecast_next_hours``.

    The boosted model is fitted on every labelled, complete row of the
    training table; the rows without a label are the real forecasts.
    """
    table = materialize(training(spark, tables))
    train = models.fit_rows(table).persist()
    fit = models.fit_boosted(train)
    pending = table.where(F.col(design.LABEL).isNull())
    out = models.predict(fit.model, pending, ["id", "pickup_datetime", "target_pickup_datetime"])
    stored = store_for(spark, tables).replace("pickups_forecast_next_hours", out)
    train.unpersist()
    return stored

