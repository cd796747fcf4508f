"""A versioned table store on a shared folder.

Plain Parquet folders have no transactions: overwriting a folder that a job is
still reading corrupts the job, and a writer that dies halfway leaves a broken
table.  The store therefore never rewrites or deletes anything.  Each write of a
table lands in a fresh version folder, and only then is a one-row commit record
appended to the table's commit log.  Readers see the newest committed ``full``
version plus any ``delta`` versions committed after it; folders without a
commit record (a job that stopped midway) are ignored, which makes every job
safe to rerun.  A commit can carry a tag, such as the id of the batch it
applied, so that a rerun can tell that its work is already done.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
    ]
)


class StaleVersion(RuntimeError):
    """A table changed between reading it and replacing it; read it again and retry."""


class TableStore:
    """Named tables kept as immutable, committed versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def log(self, name: str) -> DataFrame:
        """All commit records of a table; none if it was never written."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._log(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def commits(self, name: str) -> list:
        """The versions that make up a table now, oldest first: the newest full one and those added to it."""
        log = self.log(name)
        newest = log.where(F.col("kind") == "full").agg(F.max("version")).scalar()
        rows = log.where(F.col("version") >= F.coalesce(newest, F.lit(""))).collect()
        return sorted(rows, key=lambda r: r.version)

    def version(self, name: str) -> str | None:
        """The newest committed version; None if the table was never written."""
        return self.log(name).agg(F.max("version")).first()[0]

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def has_tag(self, name: str, tag: str) -> bool:
        return not self.log(name).where(F.col("tag") == tag).isEmpty()

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None,
               partition_by: list | None = None, base: str | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/version-{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if base is not None and self.version(name) != base:
            raise StaleVersion(f"table {name!r} has changed since version {base}")
        commit = self.spark.createDataFrame([(version, kind, tag, path)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._log(name))
        return path

    def replace(self, name: str, df: DataFrame, tag: str | None = None,
                partition_by: list | None = None, base: str | None = None) -> DataFrame:
        """Make ``df`` the whole content of table ``name``; returns it as stored.

        A caller that derives ``df`` from the table gives the version it read as ``base``; if another writer has
        committed since, this raises :class:`StaleVersion`.  The check comes right before the commit; writers that
        commit within the same moment are not told apart.
        """
        return self.spark.read.parquet(self._write(name, df, "full", tag, partition_by, base))

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the columns, order and types of the stored table, if there is one."""
        commits = self.commits(name)
        if not commits:
            return df
        stored = self.spark.read.parquet(commits[0].path).schema
        return df.select(*[F.col(c.name).cast(c.dataType) for c in stored])

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to table ``name``, matching columns by name."""
        self._write(name, self._fitted(name, df), "delta", tag)
        return self.read(name)

    def append_part(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Like :meth:`append`, but returns only the rows this call added."""
        return self.spark.read.parquet(self._write(name, self._fitted(name, df), "delta", tag))

    def paths(self, name: str) -> list:
        """Folders that make up the current content of a table."""
        commits = self.commits(name)
        if not commits:
            raise KeyError(f"table {name!r} has no committed version in {self.root}")
        return [c.path for c in commits]

    def read(self, name: str) -> DataFrame:
        """The current content of table ``name``, in one scan."""
        return self.spark.read.parquet(*self.paths(name))
