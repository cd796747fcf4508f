"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.hourcast.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs
    keep their stored tables, models and stream checkpoints below it unless
    ``spark.hourcast.store.dir`` names another shared location.
    """
    store = spark.conf.get(STORE_CONF, None)
    if store:
        return store.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.hourcast.store.dir) "
            "to a location every executor can reach"
        )
    return ckpt.rstrip("/") + "/hourcast"


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing its plan once.

    ``DataFrame.checkpoint`` runs the plan for its count and again for the
    write; caching first makes the write read the cached blocks, and the
    cache is dropped once the checkpoint files exist.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
