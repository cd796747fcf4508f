"""Jobs over the model registry: current versions, lookups and conflicts."""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import HORIZON_HOURS
from hourcast.ml import models
from hourcast.operators import registry
from hourcast.plans import pickups, store_for, table_path
from hourcast.plans.modelling import fit_on_split
from hourcast.session import materialize, shared_dir
from hourcast.sources.schemas import REGISTRY_SCHEMA
from hourcast.sources.tables import read_declared

DEFAULT_KEY = "pickups_gbt"


def read_registry(spark: SparkSession, tables: str) -> DataFrame:
    return read_declared(spark, table_path(tables, "model_registry"), REGISTRY_SCHEMA)


def latest_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The current registry row of every model key."""
    reg = read_registry(spark, tables)
    latest = registry.latest_versions(reg).select("registry_id", "model_key")
    return reg.join(latest, ["registry_id", "model_key"], "left_semi").select(
        "registry_id", "model_key", "version", "algorithm", "trained_at"
    )


def load_model_by_key(spark: SparkSession, tables: str, model_key: str = DEFAULT_KEY) -> DataFrame:
    """The current row of one key with its artifact bytes; an unknown key raises."""
    rows = registry.model_by_key(read_registry(spark, tables), model_key)
    return rows.select("registry_id", "model_key", "version", "algorithm", "trained_at", "artifact")


def registry_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Model versions registered more than once."""
    return registry.conflicts(read_registry(spark, tables)).select(
        "model_key", "version", "n_rows", F.col("registry_ids")
    )


# -- training into and scoring from the registry --------------------------------

#: Models registered for a feed; feeds don't share versions.
APPENDED = "model_registry_appended"


def registry_of_record(spark: SparkSession, tables: str) -> DataFrame:
    """The given registry plus the rows this library appended (which point to saved models)."""
    given = read_registry(spark, tables).withColumn("model_path", F.lit(None).cast("string"))
    store = store_for(spark, tables)
    if not store.exists(APPENDED):
        return given
    return given.unionByName(store.read(APPENDED))


def next_ids(spark: SparkSession, tables: str, model_key: str):
    """The next ``version`` of a key and the next ``registry_id``."""
    return registry_of_record(spark, tables).agg(
        (F.coalesce(F.max(F.when(F.col("model_key") == F.lit(model_key), F.col("version"))), F.lit(0)) + 1)
        .cast("long").alias("version"),
        (F.coalesce(F.max("registry_id"), F.lit(0)) + 1).cast("long").alias("registry_id"),
    ).first()


def register_model(spark: SparkSession, tables: str, fit, model_key: str, params: dict) -> DataFrame:
    """Save a fitted pipeline, then append its registry row as the key's next version.

    The model is written first to a fresh folder under the shared folder; only
    then is the registry row (version = 1 + the key's highest version) added,
    so a registry row always points to a complete model.  Versions assume a
    single writer per key; :func:`registry_conflicts` finds violations.
    """
    ids = next_ids(spark, tables, model_key)
    path = f"{shared_dir(spark)}/models/{model_key}/version-{ids.version}-{uuid.uuid4().hex[:12]}"
    fit.model.write().save(path)
    row = spark.createDataFrame(
        [(ids.registry_id, model_key, ids.version, fit.algorithm, fit.train_rows, json.dumps(params), path)],
        "registry_id bigint, model_key string, version bigint, algorithm string, train_rows bigint, "
        "params string, model_path string",
    ).select(
        "registry_id", "model_key", "version", "algorithm",
        F.localtimestamp().alias("trained_at"), "train_rows", "params",
        F.lit(None).cast("binary").alias("artifact"), "model_path",
    )
    return store_for(spark, tables).append_part(APPENDED, row, tag=f"{model_key}:{ids.version}")


def train_and_register_boosted(spark: SparkSession, tables: str, model_key: str = DEFAULT_KEY) -> DataFrame:
    """Fit the boosted model on the train split and store it as the key's next registry version."""
    _, train, fit = fit_on_split(spark, tables, "boosted_trees")
    train.unpersist()
    added = register_model(spark, tables, fit, model_key, {**models.BOOSTED_PARAMS, "horizon_hours": HORIZON_HOURS})
    return added.select("model_key", "version", "algorithm", "train_rows", "params", "trained_at")


def retrain_and_promote(spark: SparkSession, tables: str, model_key: str = DEFAULT_KEY, current_until: str = "2013-03-30 00:00:00",
                        challenger_until: str = pickups.DEFAULT_CUTOFF) -> DataFrame:
    """Retrain the boosted model on newer hours and register it only if it beats the current one on later hours.

    The current model learns from targets before ``current_until`` and is registered first; the challenger learns from
    those before ``challenger_until``.  Both forecast the labelled hours from then on.  The result has one row each,
    and exactly one is ``in_use``.
    """
    table = materialize(models.fit_rows(pickups.training(spark, tables)))
    at = lambda time: F.lit(time).cast("timestamp_ntz")
    test = table.where(F.col("pickup_datetime") >= at(challenger_until))
    params = {**models.BOOSTED_PARAMS, "horizon_hours": HORIZON_HOURS}

    def fitted(until: str):
        train = table.where(F.col("target_pickup_datetime") < at(until)).persist()
        fit = models.fit_boosted(train)
        train.unpersist()
        return fit

    def judged(model: PipelineModel):
        return models.regression_metrics(models.predict(model, test, [models.LABEL])).first()

    current = fitted(current_until)
    register_model(spark, tables, current, model_key, params)
    row, model = load_registered(spark, tables, model_key)
    old = judged(model)
    challenger = fitted(challenger_until)
    new = judged(challenger.model)
    better = new.rmse is not None and new.rmse < old.rmse
    version = register_model(spark, tables, challenger, model_key, params).first().version if better else None
    return spark.createDataFrame(
        [("current", row.version, current.train_rows, old.n_rows, old.rmse, not better),
         ("challenger", version, challenger.train_rows, new.n_rows, new.rmse, better)],
        "role string, version long, n_train_rows long, n_test_rows long, rmse double, in_use boolean")


TEST_QUERY = "SELECT * FROM pickups_test_split"


def load_registered(spark: SparkSession, tables: str, model_key: str = DEFAULT_KEY):
    """The current model of ``model_key`` as a fitted pipeline; raises if it is unknown or opaque."""
    row = registry.model_by_key(registry_of_record(spark, tables), model_key).first()
    if row.model_path is None:
        raise registry.UnknownModelKey(f"{model_key} v{row.version} has no loadable model")
    return row, PipelineModel.load(row.model_path)


def score_with_registered_model(spark: SparkSession, tables: str, query: str = TEST_QUERY,
                                model_key: str = DEFAULT_KEY) -> DataFrame:
    """Train and register the boosted model, then score a caller's query with it in a fresh session.

    The fresh session sees only the stored split (as the views
    ``pickups_train_split`` / ``pickups_test_split``) and the registry; the
    forecasts are appended to ``pickups_score_registered`` by column name, so
    a second run appends the rows again.
    """
    train_and_register_boosted(spark, tables, model_key)
    fresh = spark.newSession()
    pickups.split_train_test(fresh, tables)
    _, model = load_registered(fresh, tables, model_key)
    scored = models.predict(model, fresh.sql(query), ["id", "target_pickups"])
    return store_for(fresh, tables).append_part("pickups_score_registered", scored)
