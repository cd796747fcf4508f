"""Incremental jobs: ingest the feed, merge new batches into stored counts, refresh the training table.

The training table depends on the trips only through the hourly counts, so a
refresh scans just the new batch of trips (rows are stored in ``received_at``
order, so the Parquet scan skips old row groups by their statistics), replaces
the stored counts of its receipt dates, and rebuilds the series-sized
features from the counts.  Each step commits a tagged version of its table;
a rerun finds the tag and skips the step, so a job stopped midway can simply
be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import series
from hourcast.operators.features import training_table_from_counts
from hourcast.plans import store_for, table_path
from hourcast.sources.store import TableStore
from hourcast.sources.tables import read_trips

DEFAULT_RECEIVED = "2013-04-20 00:00:00"
COUNT_COLUMNS = ["pickup_datetime", "pickup_date", "pickups"]
RECEIPT_COUNTS = "hourly_pickup_counts_by_receipt"
REFRESHED = "pickups_train_refreshed"
INGESTED = "trips_ingested"


def receipt_counts(trips: DataFrame) -> DataFrame:
    """Hourly counts per date of receipt, the shape in which counts are stored."""
    dated = trips.withColumn("received_date", F.to_date("received_at"))
    return series.hourly_counts(dated, keys=["received_date"]).select("received_date", *COUNT_COLUMNS)


def hourly_totals(stored: DataFrame) -> DataFrame:
    return stored.groupBy("pickup_datetime", "pickup_date").agg(F.sum("pickups").cast("long").alias("pickups"))


WATERMARK = "received<="
INITIAL = "received<"


def apply_new_records(store: TableStore, name: str, trips: DataFrame, received: str) -> DataFrame:
    """Bring the stored counts up to date with the records received at or after ``received``; returns hourly totals.

    Receipt dates are replaced, never added to: every date from the earlier of ``received`` and the last stored one is
    counted again, and so are the records without a receipt time.  Records that fell between two runs, or share their
    receipt time with counted ones, are therefore included once, and a rerun that finds the same counts stores nothing.
    """
    base = store.version(name)
    stored = store.read(name)
    last = stored.agg(F.max("received_date")).first()[0]
    first = F.lit(received).cast("timestamp_ntz").cast("date")
    first = F.least(first, F.lit(last)) if last else first
    batch = trips.where((F.col("received_at") >= first.cast("timestamp_ntz")) | F.col("received_at").isNull())
    counted = receipt_counts(batch).persist()
    before = stored.where((F.col("received_date") >= first) | F.col("received_date").isNull())
    if not (counted.exceptAll(before).isEmpty() and before.exceptAll(counted).isEmpty()):
        newest = batch.agg(F.max("received_at")).first()[0]
        kept = stored.where(F.col("received_date") < first)
        store.replace(name, kept.unionByName(counted), tag=f"{WATERMARK}{newest}", base=base)
    counted.unpersist()
    return hourly_totals(store.read(name))


def counts_with_hour(counts: DataFrame) -> DataFrame:
    return counts.select(*COUNT_COLUMNS, F.hour("pickup_datetime").alias("pickup_hour"))


def _received_before(trips: DataFrame, at: str):
    return F.col("received_at") < F.lit(at).cast("timestamp_ntz")


def initial_load(store: TableStore, name: str, trips: DataFrame, received_before: str) -> None:
    """Load the counts of the records received before a time, unless the table already exists."""
    if not store.exists(name):
        loaded = trips.where(_received_before(trips, received_before))
        store.replace(name, receipt_counts(loaded), tag=f"{INITIAL}{received_before}")


def upsert_hourly_pickup_counts(spark: SparkSession, tables: str, received: str = DEFAULT_RECEIVED) -> DataFrame:
    """Hourly counts of all records so far, with those received at or after ``received`` merged in.

    The stored table starts as the counts of the records received before
    ``received`` (the load that was already done).
    """
    store = store_for(spark, tables)
    trips = read_trips(spark, table_path(tables, "taxi_trips"))
    initial_load(store, RECEIPT_COUNTS, trips, received)
    return apply_new_records(store, RECEIPT_COUNTS, trips, received)


def refresh_training_table(spark: SparkSession, tables: str, received: str = DEFAULT_RECEIVED) -> DataFrame:
    """Bring the stored counts and training table up to date with the records received since ``received``.

    The training table is rebuilt from the stored counts (series-sized) and
    tagged with the counts version it was built from, so a rerun with nothing
    new skips the rebuild.
    """
    store = store_for(spark, tables)
    counts = upsert_hourly_pickup_counts(spark, tables, received)
    tag = f"counts:{store.version(RECEIPT_COUNTS)}"
    if not store.has_tag(REFRESHED, tag):
        store.replace(REFRESHED, training_table_from_counts(counts_with_hour(counts)), tag=tag)
    return store.read(REFRESHED)


def applied_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The batches merged into a feed's stored hourly counts, from the table's commit log."""
    log = store_for(spark, tables).log(RECEIPT_COUNTS)
    return log.select("version", F.col("tag").alias("batch")).orderBy("version")


def ingest_trip_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Read the trip files with their declared schema, accept or quarantine each record.

    A file that does not carry the declared twelve-column schema fails the
    job.  Records with a NULL pickup time are quarantined whole, with their
    reason; all others are accepted unchanged.  Both go out in one pass over
    the feed, partitioned by status and pickup date.  Rows are rebalanced on
    these first: small dates share a task and large ones are split, so late
    records don't add a file per task and date: ``status=accepted`` holds the accepted trips by date and
    ``status=quarantine`` the rejected ones.  The result is read back from
    what was written.
    """
    store = store_for(spark, tables)
    trips = read_trips(spark, table_path(tables, "taxi_trips"))
    ok = F.col("pickup_datetime").isNotNull()
    flagged = trips.select(
        "*",
        F.when(~ok, F.lit("null_pickup")).alias("reason"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("status"),
        F.to_date("pickup_datetime").alias("pickup_date"),
    )
    stored = store.replace(
        INGESTED, flagged.hint("rebalance", "status", "pickup_date").sortWithinPartitions("status", "pickup_date"),
        partition_by=["status", "pickup_date"],
    )
    return stored.select(
        "trip_id", "pickup_datetime", "received_at", (F.col("status") == "accepted").alias("accepted"), "reason"
    )


def accepted_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The accepted trips of the last ingest, with their pickup date (partition-pruned read)."""
    t = store_for(spark, tables).read(INGESTED)
    return t.where(F.col("status") == "accepted").drop("status", "reason")


def quarantined_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantined records of the last ingest, whole, with their reason."""
    t = store_for(spark, tables).read(INGESTED)
    return t.where(F.col("status") == "quarantine").drop("status", "pickup_date")
