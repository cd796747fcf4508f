"""What single cabs did: their trips grouped into shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wall_seconds(time: str) -> Column:
    """Seconds on the wall clock since 1970, the same in every session time zone."""
    of_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.unix_date(F.to_date(time)).cast("long") * 86_400 + of_day


def driver_shifts(trips: DataFrame, rest_hours: int = 6, longest_trip_hours: int = 24) -> DataFrame:
    """One row per shift of a cab, which ends when the cab has no passenger for more than ``rest_hours``.

    ``idle_seconds`` is the time without a passenger within the shift, ``rest_seconds`` the break before it (null for a
    cab's first).  Of a trip delivered more than once, the record received last counts.  Records without a cab or a time,
    with a dropoff before the pickup, or longer than ``longest_trip_hours`` (a meter whose clock was reset) are left out.

    The trips are shuffled once, by cab.  Their number per cab is bounded by the time that the feed spans.
    """
    columns = ["received_at", "pickup_datetime", "dropoff_datetime", "pickup_zone_id", "dropoff_zone_id", "fare_amount"]
    last = (trips.where(F.col("medallion").isNotNull()).select("medallion", "trip_id", *columns).repartition("medallion")
            .groupBy("medallion", "trip_id").agg(F.max(F.struct(*columns)).alias("t")).select("medallion", "trip_id", "t.*"))
    begun, ended = wall_seconds("pickup_datetime"), wall_seconds("dropoff_datetime")
    rides = last.withColumns({"begun": begun, "ended": ended}).where((F.col("ended") - F.col("begun")).between(0, longest_trip_hours * 3600))

    in_order = Window.partitionBy("medallion").orderBy("begun", "ended", "trip_id")
    free_since = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = rides.withColumn("free_since", free_since).withColumn(
        "gap", F.when(F.col("free_since").isNotNull(), F.greatest(F.col("begun") - F.col("free_since"), F.lit(0))))
    opens = F.col("gap").isNull() | (F.col("gap") > rest_hours * 3600)
    numbered = gaps.withColumn("opens", opens).withColumn("shift", F.sum(F.col("opens").cast("int")).over(in_order))
    return numbered.groupBy("medallion", F.col("shift").cast("int").alias("shift")).agg(
        F.min("pickup_datetime").alias("started_at"),
        F.max("dropoff_datetime").alias("ended_at"),
        F.min_by("pickup_zone_id", F.struct("begun", "ended", "trip_id")).alias("first_zone_id"),
        F.max_by("dropoff_zone_id", F.struct("ended", "begun", "trip_id")).alias("last_zone_id"),
        F.count("*").alias("n_trips"),
        F.sum("fare_amount").alias("fares"),
        F.coalesce(F.sum(F.when(~F.col("opens"), F.col("gap"))), F.lit(0)).alias("idle_seconds"),
        F.max(F.when(F.col("opens"), F.col("gap"))).alias("rest_seconds"),
    )
