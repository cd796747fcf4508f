"""Readers for the input tables.

Every reader is lazy: Catalyst prunes the columns a job uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

import pandas as pd
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.sources.schemas import TRIP_SCHEMA


class SchemaMismatch(ValueError):
    """Raised when input files do not carry the declared schema."""


def _same_fields(found: T.StructType, declared: T.StructType) -> bool:
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    return got == want


def _other_schemas(declared: T.StructType):
    """For ``mapInPandas``: the files whose footer doesn't carry ``declared``, with what it carries."""
    def check(batches):
        for batch in batches:
            found = []
            for file in batch["file"]:
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    schema = from_arrow_schema(parquet.read_schema(source), prefer_timestamp_ntz=True)
                if not _same_fields(schema, declared):
                    found.append((file, schema.simpleString()))
            yield pd.DataFrame(found, columns=["file", "found"])

    return check


def require_schema(files: DataFrame, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet file listed in column ``file`` carries exactly ``schema``.

    The files' footers are read by parallel tasks.
    """
    for file, found in files.mapInPandas(_other_schemas(schema), "file string, found string").take(1):
        raise SchemaMismatch(f"{file}: found {found}, declared {schema.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files and insist that they carry exactly ``schema``.

    The check compares every file's schema (names, order and types) with the
    declared one before any data is read, so a file that does not match fails
    the job instead of being silently cast or padded with NULLs.  The footers
    of a folder's files are read by parallel tasks.
    """
    given = spark.read.parquet(path)
    files = given.inputFiles()
    if not _same_fields(given.schema, schema):
        raise SchemaMismatch(f"{path}: found {given.schema.simpleString()}, declared {schema.simpleString()}")
    if len(files) > 1:
        require_schema(spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000)), schema)
    return spark.read.schema(schema).parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip feed with its declared twelve-column schema."""
    return read_declared(spark, path, TRIP_SCHEMA)


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int | None = None,
                  fetchsize: int = 5000, **options) -> DataFrame:
    """A database table through JDBC, read in parallel slices of ``partition_column``.

    ``fetchsize`` is the number of rows per round trip (5,000 by default).  Connection options such as ``user``,
    ``password`` or ``driver`` come from the caller; nothing is hard-coded.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
