"""Lag features, the look-ahead label and the training table.

All of them are window passes over the repaired series, which is already
partitioned by its keys: the eight hour lags and the label share one
specification (series keys, ordered by the wall-clock hour number); the
daily total is a sum over (keys, date), which the same partitioning
satisfies; and the day lags are range frames over the date rank.  So the
training table needs no join and no exchange beyond the series' own.  Lags
count grid rows (hour lags) or grid dates (day lags), not clock time; the
label is matched by time with a range frame of exactly ``horizon`` hours
ahead, so a hole in the grid gives a NULL label rather than a wrong
neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast import DAY_LAGS, HORIZON_HOURS, HOUR_LAGS
from hourcast.operators.series import TIME, repaired_series_from_counts, repaired_series_from_days, series_window

HOUR_LAG_COLUMNS = [f"pickups_hour_lag_{k}" for k in range(HOUR_LAGS + 1)]
DAY_LAG_COLUMNS = [f"pickups_date_lag_{k}" for k in range(1, DAY_LAGS + 1)]
LAG_COLUMNS = HOUR_LAG_COLUMNS + DAY_LAG_COLUMNS
CALENDAR_COLUMNS = [TIME, "pickup_date", "target_pickup_datetime", "target_pickup_hour", "target_pickup_dw"]
FEATURE_COLUMNS = CALENDAR_COLUMNS + LAG_COLUMNS
TRAINING_COLUMNS = ["id"] + FEATURE_COLUMNS + ["target_pickups"]


def daily_totals(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of the repaired hourly counts per grid date."""
    return series.groupBy(*keys, "pickup_date").agg(F.sum("pickups").cast("long").alias("pickups"))


def day_lags(daily: DataFrame, keys: Sequence[str] = (), n: int = DAY_LAGS) -> DataFrame:
    """Each grid date with the totals of the ``n`` grid dates before it.

    Lags count listed dates, not calendar days, so an absent date is skipped.
    """
    w = Window.partitionBy(*keys).orderBy("pickup_date")
    return daily.select(
        *keys,
        "pickup_date",
        *[F.lag("pickups", k).over(w).alias(f"pickups_date_lag_{k}") for k in range(1, n + 1)],
    )


def hour_lags(series: DataFrame, keys: Sequence[str] = (), n: int = HOUR_LAGS,
              horizon: int | None = None) -> DataFrame:
    """Add the count as lag 0 and the counts 1..n grid rows earlier.

    ``series`` must carry ``hour_number``.  With ``horizon`` the label
    ``target_pickups`` (the count exactly ``horizon`` hours later, or NULL) is
    added in the same window pass.
    """
    w = series_window(keys)
    cols = [F.col("pickups").alias("pickups_hour_lag_0")]
    cols += [F.lag("pickups", k).over(w).alias(f"pickups_hour_lag_{k}") for k in range(1, n + 1)]
    if horizon is not None:
        ahead = w.rangeBetween(horizon, horizon)
        cols.append(F.max("pickups").over(ahead).alias("target_pickups"))
    return series.select("*", *cols)


def lag_features(series: DataFrame, keys: Sequence[str] = (), horizon: int | None = None,
                 n_days: int = DAY_LAGS) -> DataFrame:
    """Hour lags and day lags for every grid hour (the warm-up rows included).

    ``series`` must carry ``hour_number`` and ``date_rank``.  A date's total
    is the sum of its repaired counts; day lag k is the total of the grid date
    whose rank is k lower, found with a range frame over the rank.
    """
    with_daily = series.withColumn("_daily", F.sum("pickups").over(Window.partitionBy(*keys, "pickup_date")))
    lagged = hour_lags(with_daily, keys, horizon=horizon)
    by_rank = Window.partitionBy(*keys).orderBy("date_rank")
    days = [
        F.max("_daily").over(by_rank.rangeBetween(-k, -k)).cast("long").alias(f"pickups_date_lag_{k}")
        for k in range(1, n_days + 1)
    ]
    out = lagged.select("*", *days)
    label = ["target_pickups"] if horizon is not None else []
    return out.select(*keys, *FEATURE_COLUMNS, "hour_number", *label)


def labelled(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_HOURS) -> DataFrame:
    """Every grid hour with the count ``horizon`` hours later (NULL if no such grid row)."""
    w = series_window(keys).rangeBetween(horizon, horizon)
    return series.select("*", F.max("pickups").over(w).alias("target_pickups"))


def training_table(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_HOURS) -> DataFrame:
    """The labelled training table.

    Lags and labels are computed on the whole grid first; then rows with fewer
    than seven earlier grid dates are dropped and the survivors are numbered
    from 1 in time order (per series).  Seven grid dates or fewer give no rows.
    The last ``horizon`` grid hours, and hours whose target is absent from the
    grid, keep a NULL label.
    """
    feats = lag_features(series, keys, horizon=horizon)
    kept = feats.where(F.col(DAY_LAG_COLUMNS[-1]).isNotNull())
    ids = kept.withColumn("id", F.row_number().over(series_window(keys)).cast("long"))
    return ids.select(*keys, *TRAINING_COLUMNS)


def training_table_from_days(days: DataFrame, keys: Sequence[str] = (),
                             horizon: int = HORIZON_HOURS) -> DataFrame:
    """Day rows -> repaired series -> lags -> label -> warm-up trim -> ids."""
    series = repaired_series_from_days(days, keys, horizon, internal=True)
    return training_table(series, keys, horizon)


def training_table_from_counts(counts: DataFrame, keys: Sequence[str] = (),
                               horizon: int = HORIZON_HOURS) -> DataFrame:
    """Hourly counts (``pickup_date, pickup_hour, pickups``) -> the training table."""
    series = repaired_series_from_counts(counts, keys, horizon, internal=True)
    return training_table(series, keys, horizon)


def split_by_time(table: DataFrame, cutoff) -> DataFrame:
    """Label rows 'train' or 'test' at a wall-clock cutoff, leaving out the rows between.

    A row trains when its *target* time is before the cutoff, so no label from
    the test period leaks into training; it tests when its own time is at or
    after the cutoff.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    split = (
        F.when(F.col("target_pickup_datetime") < c, F.lit("train"))
        .when(F.col(TIME) >= c, F.lit("test"))
    )
    return table.select(split.alias("split"), *table.columns).where(F.col("split").isNotNull())
