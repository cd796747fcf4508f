"""Named bundles: several session objects saved under one key and restored by name.

Tables are written as Parquet and fitted pipelines with their ML writer, each
to its own folder; a manifest row per object (key, bundle id, name, kind,
path) is appended to the ``bundles`` table after all objects are written, so a
bundle is either complete or invisible.  Loading a key restores its newest
bundle as a dict of DataFrames and models.
"""

from __future__ import annotations

import importlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.ml import models
from hourcast.plans import pickups, store_for
from hourcast.session import materialize, shared_dir

MANIFEST = "bundles"


def save_bundle(spark: SparkSession, key: str, objects: dict) -> str:
    """Save DataFrames and ML models under ``key``; returns the new bundle id."""
    bundle = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    base = f"{shared_dir(spark)}/bundles/{bundle}"
    rows = []
    for name, obj in objects.items():
        path = f"{base}/{name}"
        if isinstance(obj, DataFrame):
            obj.write.parquet(path)
            kind = "table"
        elif hasattr(obj, "write"):
            obj.write().save(path)
            kind = f"{type(obj).__module__}.{type(obj).__qualname__}"
        else:
            raise TypeError(f"{name}: cannot store a {type(obj).__name__}")
        rows.append((key, bundle, name, kind, path))
    manifest = spark.createDataFrame(rows, "key string, bundle string, name string, kind string, path string")
    store_for(spark).append(MANIFEST, manifest, tag=bundle)
    return bundle


def load_bundle(spark: SparkSession, key: str) -> dict:
    """The objects of the newest bundle saved under ``key``; raises if there is none."""
    store = store_for(spark)
    manifest = store.read(MANIFEST).where(F.col("key") == F.lit(key))
    newest = manifest.agg(F.max("bundle")).first()[0]
    if newest is None:
        raise KeyError(key)
    out = {}
    for r in manifest.where(F.col("bundle") == newest).collect():
        if r.kind == "table":
            out[r.name] = spark.read.parquet(r.path)
        else:
            module, _, cls = r.kind.rpartition(".")
            out[r.name] = getattr(importlib.import_module(module), cls).load(r.path)
    return out


def save_and_load_bundle(spark: SparkSession, tables: str) -> DataFrame:
    """Save the hourly series, the training table and a fitted linear model as one bundle, then restore it.

    One row per object: its name and kind, the rows of a restored table, and
    whether the restored object equals the saved one (same rows for a table,
    same forecasts for a model).
    """
    hourly = materialize(pickups.repaired(spark, tables))
    table = materialize(pickups.training(spark, tables))
    fit = models.fit_linear(models.fit_rows(table))
    key = "pickups_bundle"
    save_bundle(spark, key, {"hourly": hourly, "training": table, "linear_model": fit.model})
    restored = load_bundle(spark, key)
    rows = []
    for name, saved in (("hourly", hourly), ("training", table)):
        back = restored[name]
        same = back.exceptAll(saved).limit(1).count() == 0 and saved.exceptAll(back).limit(1).count() == 0
        rows.append((key, name, "table", back.count(), same))
    before = models.predict(fit.model, table, ["id"])
    after = models.predict(restored["linear_model"], table, ["id"])
    same = before.exceptAll(after).limit(1).count() == 0
    rows.append((key, "linear_model", "model", None, same))
    return spark.createDataFrame(rows, "key string, name string, kind string, restored_rows bigint, round_trip boolean")
