"""Hourly pickup counts maintained from the trip feed read as a stream.

Each job reads trip files as they land, in micro-batches, and keeps its
result in a table of the versioned store.  The sink is a ``foreachBatch``
merge: the batch's counts are added to the stored counts and the sum is
committed as a new version tagged with the batch id.  Spark's checkpoint
records which files each batch id covers, and a batch id that is replayed
after a stop finds its tag already committed and is skipped, so a restart
neither loses nor double-counts a record.  Late records simply add to their
hour whenever they arrive; nothing is dropped for lateness.  State is the
stored table itself (series-sized), not an in-memory aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.calendar import hour_start, shift_hours
from hourcast.session import shared_dir
from hourcast.sources.schemas import TRIP_SCHEMA
from hourcast.sources.store import TableStore
from hourcast.sources.tables import require_schema

TIME = "pickup_datetime"
#: The file that a streamed record comes from.
FILE = "_trip_file"


def source_id(source: str, pattern: str) -> str:
    """A short stable name for a stream source, to keep its state apart from other feeds."""
    return hashlib.sha1(f"{source}|{pattern}".encode()).hexdigest()[:12]


def trip_stream(spark: SparkSession, source: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip files landing in ``source`` (matching ``pattern``) as a stream with the declared schema, and their paths."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select("*", F.col("_metadata.file_path").alias(FILE))


def batch_counts(batch: DataFrame, keys: Sequence[str] = (), measures: dict | None = None) -> DataFrame:
    """Counts of one micro-batch per (keys, hour): ``pickups`` or the given conditional counts."""
    rows = batch.where(F.col(TIME).isNotNull()).withColumn("_hour", hour_start(TIME))
    measures = measures or {"pickups": F.lit(True)}
    aggs = [F.count_if(cond).cast("long").alias(name) for name, cond in measures.items()]
    return rows.groupBy(*keys, F.col("_hour").alias(TIME)).agg(*aggs)


class CountMerge:
    """A ``foreachBatch`` sink that adds each micro-batch's counts to a stored table once."""

    def __init__(self, store: TableStore, table: str, keys: Sequence[str] = (), measures: dict | None = None,
                 side_outputs: dict | None = None):
        self.store, self.table, self.keys = store, table, list(keys)
        self.measures = measures or {"pickups": F.lit(True)}
        self.side_outputs = side_outputs or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        store = TableStore(batch.sparkSession, self.store.root)
        for name, cond in self.side_outputs.items():
            if not store.has_tag(name, tag):
                store.append(name, batch.where(cond), tag=tag)
        if store.has_tag(self.table, tag):
            return
        new = batch_counts(batch, self.keys, self.measures)
        base = store.version(self.table)
        if base:
            both = store.read(self.table).unionByName(new)
            new = both.groupBy(*self.keys, TIME).agg(
                *[F.sum(m).cast("long").alias(m) for m in self.measures]
            )
        store.replace(self.table, new, tag=tag, base=base)


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str):
    """Process everything that has landed, then stop (``availableNow``).

    A batch with a file of another schema fails before anything of it is stored; read as they are, its records would
    lose the columns it lacks.
    """
    def checked(batch: DataFrame, batch_id: int) -> None:
        require_schema(batch.select(F.col(FILE).alias("file")).distinct(), TRIP_SCHEMA)
        sink(batch.drop(FILE), batch_id)

    q = (
        stream.writeStream.foreachBatch(checked)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def _store(spark):
    return TableStore(spark, shared_dir(spark) + "/tables")


def maintain_hourly_counts(spark: SparkSession, source: str, pattern: str = "*.parquet",
                           keys: Sequence[str] = (), table: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored hourly counts of a landing folder up to date; returns the stored table."""
    sid = source_id(source, pattern)
    name = table or f"stream_hourly_counts/{'_'.join(keys) or 'all'}/{sid}"
    store = _store(spark)
    ckpt = f"{shared_dir(spark)}/streams/{name}"
    stream = trip_stream(spark, source, pattern, max_files_per_trigger)
    run_until_caught_up(stream, CountMerge(store, name, keys), ckpt)
    return store.read(name)


def late_condition(lateness_hours: int = 3):
    """True when a record arrived after its pickup hour's end plus the allowed lateness."""
    deadline = shift_hours(hour_start(TIME), 1 + lateness_hours)
    return F.col("received_at") >= deadline


def maintain_on_time_counts(spark: SparkSession, source: str, pattern: str = "*.parquet",
                            lateness_hours: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour, records that arrived on time and records that arrived late.

    A record is late when ``received_at`` is at or after its hour's end plus
    the allowed lateness.  The rule depends only on the record, so the result
    does not depend on batch boundaries.  Late records are also appended, as
    they arrive, to a side table ``.../late_records``.
    """
    sid = source_id(source, pattern)
    name = f"stream_on_time_counts/{sid}"
    late = late_condition(lateness_hours)
    measures = {"on_time_pickups": ~late, "late_pickups": late}
    side = {f"{name}/late_records": F.col(TIME).isNotNull() & late}
    store = _store(spark)
    stream = trip_stream(spark, source, pattern, max_files_per_trigger)
    run_until_caught_up(stream, CountMerge(store, name, (), measures, side), f"{shared_dir(spark)}/streams/{name}")
    return store.read(name)


def late_records(spark: SparkSession, source: str, pattern: str = "*.parquet") -> DataFrame:
    """The side output of :func:`maintain_on_time_counts` for a source."""
    return _store(spark).read(f"stream_on_time_counts/{source_id(source, pattern)}/late_records")


# -- jobs over a folder of input tables ----------------------------------------------

def feed(tables: str) -> str:
    """The trip table as a stream source: a pattern, because a source can't be one file; also fits a folder of part files."""
    return f"{tables.rstrip('/')}/taxi_trips.[p]arquet"


def stream_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Observed hourly pickup counts kept up to date from the trip feed read as a stream."""
    out = maintain_hourly_counts(spark, feed(tables))
    return out.select(TIME, F.to_date(TIME).alias("pickup_date"), "pickups")


def stream_zone_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Observed hourly pickup counts per zone (NULL zone its own group) from the streamed feed."""
    out = maintain_hourly_counts(spark, feed(tables), keys=["pickup_zone_id"])
    return out.select("pickup_zone_id", TIME, "pickups")


def stream_on_time_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour, the streamed records that arrived on time and those that arrived too late."""
    out = maintain_on_time_counts(spark, feed(tables))
    return out.select(TIME, "on_time_pickups", "late_pickups")
