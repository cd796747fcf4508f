"""Model registry reads: current versions, key lookups and conflict checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownModelKey(KeyError):
    """No registry row carries the requested model key."""


def latest_versions(registry: DataFrame) -> DataFrame:
    """The current row of every model key.

    Highest version wins; among rows sharing it the later ``trained_at``, then
    the larger ``registry_id``.  Computed as a max over a struct, an aggregate
    that is combined map-side, so a key with many rows is never gathered.
    """
    best = registry.groupBy("model_key").agg(
        F.max(F.struct("version", "trained_at", "registry_id")).alias("_best")
    )
    return best.select(
        F.col("_best.registry_id").alias("registry_id"),
        "model_key",
        F.col("_best.version").alias("version"),
        F.col("_best.trained_at").alias("trained_at"),
    )


def current_rows(registry: DataFrame) -> DataFrame:
    """Full registry rows (all columns) of the current version of every key."""
    latest = latest_versions(registry).select("registry_id", "model_key")
    return registry.join(latest, ["registry_id", "model_key"], "left_semi")


def model_by_key(registry: DataFrame, model_key: str) -> DataFrame:
    """The current registry row of one key, compared exactly; raises if unknown."""
    rows = current_rows(registry.where(F.col("model_key") == F.lit(model_key)))
    if rows.limit(1).count() == 0:
        raise UnknownModelKey(model_key)
    return rows


def conflicts(registry: DataFrame) -> DataFrame:
    """(model_key, version) pairs held by two or more registry rows."""
    return (
        registry.groupBy("model_key", "version")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("registry_id")).alias("registry_ids"))
        .where(F.col("n_rows") >= 2)
    )


def next_version(registry: DataFrame, model_key: str) -> DataFrame:
    """One row: 1 + the highest version of ``model_key`` (1 when the key is new)."""
    return registry.where(F.col("model_key") == F.lit(model_key)).agg(
        (F.coalesce(F.max("version"), F.lit(0)) + 1).cast("long").alias("version")
    )
