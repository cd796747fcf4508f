"""The training table as the feed would have given it at the time.

Trips arrive late, so the newest hours look emptier when a forecast is made than they turn out to be.  A model trained on
final counts never meets such hours.  Here each hour is described by the trips received before it ended, and only its
label is final.

Counts have two time axes: the hour of pickup and the hour of receipt.  One aggregate over the trips gives them as day
rows per hour of receipt; everything after it is series-sized.  For each hour, the days that its features can reach are
looked up as they were known then, and the usual grid, repair and lags run on these days as a series of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast import DAY_LAGS, HORIZON_HOURS
from hourcast.functions.calendar import hour_number
from hourcast.operators.features import DAY_LAG_COLUMNS, TRAINING_COLUMNS, lag_features
from hourcast.operators.series import HOURS, TIME, day_rows, repaired_series_from_days, series_window, summed_days


def receipt_days(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`day_rows` per hour of receipt, ``received_hour``, counted like ``hour_number``."""
    received = hour_number(F.to_date("received_at"), F.hour("received_at"))
    return day_rows(trips.withColumn("received_hour", received), keys=[*keys, "received_hour"])


def days_as_known(receipts: DataFrame, keys: Sequence[str] = (), days_back: int = DAY_LAGS + 1) -> DataFrame:
    """For each hour ``as_of``, the day rows around it by the trips received up to its end.

    They hold at least the ``days_back`` known dates before the hour's own and the next one after it, and
    ``known_hours``, the mask of the hours of day known by then on any date.  Hours whose date wasn't known yet are left
    out.  Trips without a receipt time are never known.
    """
    known = receipts.where(F.col("received_hour").isNotNull())
    firsts = F.array(*[F.min(F.when(F.get("hour_counts", F.lit(h)) > 0, F.col("received_hour"))) for h in HOURS])
    dates = known.groupBy(*keys, "pickup_date").agg(F.min("received_hour").alias("first"), firsts.alias("first_hours"))
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    midnight = hour_number("pickup_date", F.lit(0))
    # ``place`` counts the earlier dates that were known by their own end.  All of these are known on later dates, so
    # going back ``days_back`` places meets that many known dates, and whatever became known late between them.
    dates = dates.select(
        *keys, "pickup_date", "first", midnight.alias("midnight"),
        F.count_if(F.col("first") < midnight + 24).over(earlier).alias("place"),
        F.array(*[F.min(F.get("first_hours", F.lit(h))).over(series) for h in HOURS]).alias("first_hours"),
        # Dates known before they began, from meters that run ahead: one of them may follow an hour in its grid.
        F.collect_list(F.when(F.col("first") < midnight, F.struct("pickup_date", "first"))).over(series).alias("ahead"),
    )
    mask = F.expr("aggregate(sequence(0, 23), 0, (bits, h) -> bits | IF(get(first_hours, h) <= as_of, shiftleft(1, h), 0))")
    follows = F.filter("ahead", lambda d: (d["pickup_date"] > F.col("pickup_date")) & (d["first"] <= F.col("as_of")))
    hours = (dates.withColumn("as_of", F.explode(F.sequence("midnight", F.col("midnight") + 23))).where(F.col("first") <= F.col("as_of"))
             .select(*keys, "as_of", "pickup_date", "place", mask.alias("known_hours"), F.array_min(F.transform(follows, lambda d: d["pickup_date"])).alias("next")))
    before = (hours.withColumnRenamed("pickup_date", "own").withColumn("place", F.explode(F.sequence(F.col("place") - days_back, "place")))
              .join(dates.select(*keys, "place", "pickup_date"), [*keys, "place"]).where(F.col("pickup_date") <= F.col("own")))
    after = hours.where(F.col("next").isNotNull()).drop("pickup_date").withColumnRenamed("next", "pickup_date")
    columns = [*keys, "pickup_date", "as_of", "known_hours"]
    asked = before.select(*columns).unionByName(after.select(*columns)).withColumn("at", F.col("as_of"))
    both = known.withColumnRenamed("received_hour", "at").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "pickup_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = F.array(*[F.coalesce(F.sum(F.get("hour_counts", F.lit(h))).over(so_far), F.lit(0)) for h in HOURS])
    return (both.select(*columns, sums.alias("hour_counts"))
            .where(F.col("as_of").isNotNull() & F.exists("hour_counts", lambda n: n > 0)))


def training_table_as_known(receipts: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_HOURS) -> DataFrame:
    """The training table with features as known when each hour ended and final labels; one series per ``keys``.

    ``receipts`` comes from :func:`receipt_days`.  Keys are never null.
    """
    as_of = [*keys, "as_of"]
    known = repaired_series_from_days(days_as_known(receipts, keys), as_of, horizon, internal=True, hours=F.col("known_hours"))
    features = lag_features(known, as_of).where((F.col("hour_number") == F.col("as_of")) & F.col(DAY_LAG_COLUMNS[-1]).isNotNull())
    final = repaired_series_from_days(summed_days(receipts, keys), keys, horizon)
    labels = final.select(*keys, F.col(TIME).alias("target_pickup_datetime"), F.col("pickups").alias("target_pickups"))
    rows = features.join(labels, [*keys, "target_pickup_datetime"], "left")
    return rows.withColumn("id", F.row_number().over(series_window(keys)).cast("long")).select(*keys, *TRAINING_COLUMNS)
