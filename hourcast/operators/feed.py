"""Quality checks of the raw trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METER_RESET = "2000-01-01 00:00:00"


def distinct_row_counts(trips: DataFrame) -> DataFrame:
    """One row per distinct trip record (all columns, NULLs equal): trip_id, received_at and its copy count.

    Records are told apart by a SHA-256 digest of all their columns, so only narrow rows are shuffled.
    """
    record = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in trips.columns]))
    rows = trips.select("trip_id", "received_at", F.unhex(F.sha2(record, 256)).alias("_record"))
    return rows.groupBy("trip_id", "received_at", "_record").agg(F.count(F.lit(1)).alias("copies"))


def repeated_trip_records(trips: DataFrame) -> DataFrame:
    """Trip ids delivered on two or more rows, with how many of the copies differ."""
    per_trip = distinct_row_counts(trips).groupBy("trip_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_trip.where(F.col("n_rows") >= 2)


def trip_feed_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row counting each kind of dirty record in the feed.

    Checks of single records are counted where they are read; only the repeats need a shuffle.
    """
    listed = zones.select(F.col("zone_id").alias("pickup_zone_id"), F.lit(True).alias("_listed")).distinct()
    pickup, dropoff, zone = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("pickup_zone_id")
    checks = {
        "total_rows": F.lit(True),
        "null_pickup_rows": pickup.isNull(),
        "meter_reset_rows": pickup == F.lit(METER_RESET).cast("timestamp_ntz"),
        "dropoff_before_pickup_rows": dropoff < pickup,
        "null_zone_rows": zone.isNull(),
        "unlisted_zone_rows": zone.isNotNull() & F.col("_listed").isNull(),
        "late_rows": F.col("received_at") > F.timestamp_add("HOUR", F.lit(1), dropoff),
    }
    single = trips.join(listed, "pickup_zone_id", "left").agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    repeated = repeated_trip_records(trips).agg(
        F.sum(F.col("n_rows") - F.col("n_distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("repeated_trip_ids"),
    )
    columns = [*list(checks)[:-1], "repeated_rows", "repeated_trip_ids", "late_rows"]
    both = single.unionByName(repeated, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in columns])
