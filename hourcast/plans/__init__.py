"""End-to-end jobs over a folder of input tables.

Every job takes a Spark session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that keep their
result write it to the versioned :class:`~hourcast.sources.store.TableStore`
below the session's shared folder and return the stored table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from hourcast.session import shared_dir
from hourcast.sources.store import TableStore


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def feed_namespace(tables: str) -> str:
    """A short stable name for a feed, so stored state of different feeds stays apart."""
    return "feeds/" + hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:12]


def store_for(spark: SparkSession, tables: str | None = None) -> TableStore:
    """The stored tables of a feed, or those that belong to no feed."""
    root = shared_dir(spark) + "/tables"
    return TableStore(spark, f"{root}/{feed_namespace(tables)}" if tables else root)
