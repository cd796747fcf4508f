"""Jobs that resolve the queued object-store requests."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import objects
from hourcast.plans import store_for, table_path
from hourcast.session import materialize
from hourcast.sources.schemas import OBJECT_REQUEST_SCHEMA, OBJECT_STORE_SCHEMA
from hourcast.sources.tables import read_declared


def _inputs(spark, tables):
    store = read_declared(spark, table_path(tables, "object_store"), OBJECT_STORE_SCHEMA)
    requests = read_declared(spark, table_path(tables, "object_requests"), OBJECT_REQUEST_SCHEMA)
    return store, requests


def put_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of every queued put; the store with the inserted rows is stored as ``object_store``."""
    store, requests = _inputs(spark, tables)
    tables_out = store_for(spark, tables)
    outcomes = tables_out.replace("object_put_outcomes", objects.put_outcomes(store, requests))
    tables_out.replace("object_store", objects.apply_puts(store, requests, outcomes))
    return outcomes


def get_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Stored payloads for the queued gets."""
    store, requests = _inputs(spark, tables)
    return objects.get_payloads(store, requests)


def delete_objects(spark: SparkSession, tables: str) -> DataFrame:
    """The store without the keys queued deletes name, stored as the new ``object_store`` version."""
    store, requests = _inputs(spark, tables)
    return store_for(spark, tables).replace("object_store", objects.delete_keys(store, requests))


def apply_object_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The store after the whole queue, applied in request order.

    Keeps each request's effect (every get's payload as of its turn, every
    put's outcome) as ``object_request_log`` and the final store as the new
    ``object_store`` version.
    """
    store, requests = _inputs(spark, tables)
    out = store_for(spark, tables)
    out.replace("object_request_log", objects.replay_queue(store, requests))
    return out.replace("object_store", objects.final_store(store, requests))


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Path and content of every file; the ``binaryFile`` source leaves out empty files, so they are added from its list."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    listed = spark.createDataFrame([(unquote(f),) for f in files.inputFiles()], "path string")
    plain = lambda path: F.regexp_replace(path, "^file:/+", "file:/")
    empty = listed.join(files.select(plain("path").alias("_path")), plain("path") == F.col("_path"), "left_anti")
    return files.unionByName(empty.select("path", F.lit(b"").alias("content")))


def put_files(spark: SparkSession, pattern: str, table: str = "object_store", key_from: str = "name",
              base: DataFrame | None = None, tables: str | None = None) -> DataFrame:
    """Insert files matching ``pattern`` as keyed binary rows of the stored object table.

    Files are read in parallel, one row each.  Those whose key exists already
    are rejected and returned; of files with the same key the first by path is
    stored.  ``base`` is the store to start from when the table has not been
    written yet, and ``tables`` the feed it belongs to.
    """
    out = store_for(spark, tables)
    current = out.read(table) if out.exists(table) else (
        base if base is not None else spark.createDataFrame([], OBJECT_STORE_SCHEMA)
    )
    new, rejected = objects.put_new(current, objects.files_as_objects(read_files(spark, pattern), key_from))
    rejected = materialize(rejected.select("key", F.length("value").cast("long").alias("bytes")))
    if out.exists(table):
        out.append(table, new)
    else:
        out.replace(table, current.unionByName(new))
    return rejected
