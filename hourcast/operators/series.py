"""From events to a repaired hourly series.

A series is identified by its ``keys`` (empty for one global series) and has
one row per grid hour.  Event-sized data is touched once: :func:`day_rows`
is a single ``groupBy(keys, date)`` whose 24 conditional counts are combined
map-side, so the shuffle carries at most one row per (series, date) from each
task, and a hot key (one zone with a third of all trips) is reduced before
it moves.  Everything after it is series-sized: at most 24 rows per observed
date and series, whatever the number of events.

The grid, the zero fill, the neighbours, the repair, the daily totals, the
lags and the label are then window passes over one exchange by the series
keys; each series is processed alone, and no self-join is needed.  With no
keys the series is a single window partition whose size is bounded by the
calendar span (8,760 rows a year), not by the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import HORIZON_HOURS
from hourcast.functions.calendar import hour_number, hour_start_of, shift_hours

TIME = "pickup_datetime"
HOURS = range(24)


def series_window(keys: Sequence[str], order: str = "hour_number") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def hourly_counts(events: DataFrame, time_col: str = TIME, keys: Sequence[str] = ()) -> DataFrame:
    """Events per observed wall-clock hour (and series).

    Rows with a NULL time are dropped; every other row counts, repeats
    included.  Hours without events have no row.  Columns: ``*keys,
    pickup_datetime, pickup_date, pickup_hour, pickups``.
    """
    ts = F.col(time_col)
    return (
        events.where(ts.isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("pickup_date"), F.hour(ts).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select(
            *keys,
            hour_start_of("pickup_date", "pickup_hour").alias(TIME),
            "pickup_date",
            "pickup_hour",
            "pickups",
        )
    )


def day_rows(events: DataFrame, time_col: str = TIME, keys: Sequence[str] = ()) -> DataFrame:
    """One row per series and observed date with its 24 hourly event counts.

    Columns: ``*keys, pickup_date, hour_counts`` (array of 24 longs, 0 where
    the hour has no event).  A single aggregate, combined map-side.
    """
    ts = F.col(time_col)
    hour = F.hour(ts)
    aggs = [F.count_if(hour == F.lit(h)).alias(f"_h{h}") for h in HOURS]
    grouped = events.where(ts.isNotNull()).groupBy(*keys, F.to_date(ts).alias("pickup_date")).agg(*aggs)
    return grouped.select(
        *keys, "pickup_date", F.array(*[F.col(f"_h{h}").cast("long") for h in HOURS]).alias("hour_counts")
    )


def summed_days(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day rows of finer series added up to one row per ``keys`` and date."""
    sums = F.array(*[F.sum(F.get("hour_counts", F.lit(h))).cast("long") for h in HOURS])
    return days.groupBy(*keys, "pickup_date").agg(sums.alias("hour_counts"))


def on_shared_grid(days: DataFrame, key: str) -> DataFrame:
    """Day rows of every series for the dates of all series together, and the hours of all in ``grid_hours``.

    Give ``grid_hours`` to :func:`zero_filled` as its hours.  Keys are never NULL.
    """
    shared = days.agg(F.collect_set("pickup_date").alias("dates"), F.bit_or(hour_mask()).alias("hours")).first()
    if not shared.dates:
        return days.withColumn("grid_hours", F.lit(0))
    every = days.select(key).distinct().withColumn("pickup_date", F.explode(F.lit(shared.dates)))
    none = F.array_repeat(F.lit(0).cast("long"), len(HOURS))
    return (every.join(days, [key, "pickup_date"], "left")
            .select(key, "pickup_date", F.coalesce("hour_counts", none).alias("hour_counts"), F.lit(shared.hours).alias("grid_hours")))


def day_rows_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`day_rows` built from stored hourly counts (``pickup_date, pickup_hour, pickups``)."""
    aggs = [
        F.sum(F.when(F.col("pickup_hour") == F.lit(h), F.col("pickups")).otherwise(F.lit(0))).alias(f"_h{h}")
        for h in HOURS
    ]
    grouped = counts.where(F.col("pickups") > 0).groupBy(*keys, "pickup_date").agg(*aggs)
    return grouped.select(
        *keys, "pickup_date", F.array(*[F.col(f"_h{h}").cast("long") for h in HOURS]).alias("hour_counts")
    )


def hour_mask(hour_counts: str = "hour_counts") -> Column:
    """24-bit mask of the hours with at least one event."""
    return F.expr(
        f"aggregate(sequence(0, 23), 0, (acc, h) -> acc | IF(element_at({hour_counts}, h + 1) > 0, shiftleft(1, h), 0))"
    )


def _hours_in(mask: str) -> Column:
    """The hours 0-23 whose bit is set in an integer mask column."""
    return F.expr(f"filter(sequence(0, 23), h -> (shiftright({mask}, h) & 1) = 1)")


def observed_dates(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct dates with at least one event, per series."""
    return days.select(*keys, "pickup_date")


def observed_hours(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct hours of day (0-23) with at least one event on any date, per series."""
    mask = days.groupBy(*keys).agg(F.bit_or(hour_mask()).alias("_mask"))
    return mask.select(*keys, F.explode(_hours_in("_mask")).alias("pickup_hour"))


def observed_hour_counts(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Observed (non-zero) hourly counts, one row per series and hour with an event."""
    rows = days.select(*keys, "pickup_date", F.posexplode("hour_counts").alias("pickup_hour", "pickups"))
    return rows.where(F.col("pickups") > 0).select(
        *keys, hour_start_of("pickup_date", "pickup_hour").alias(TIME), "pickup_date", "pickup_hour", "pickups"
    )


def zero_filled(days: DataFrame, keys: Sequence[str] = (), hours: Column | None = None) -> DataFrame:
    """The hour grid with each hour's count (0 when no event) and its grid neighbours.

    The grid pairs every observed date with every observed hour of day of the
    series: each date row is expanded to the hours in the series' hour mask
    (a bit-or over its dates), so no cross product or join is formed.
    ``pickups_hour_lag_1`` / ``pickups_hour_lead_1`` are the zero-filled counts
    of the previous / next grid row in time order (NULL at the ends); they
    cross midnight and absent dates.  ``date_rank`` numbers the series' dates
    from 1 and ``hour_number`` orders its hours.  ``hours`` replaces the
    series' hour mask, for grids that depend on more than the given rows.
    """
    by_date = Window.partitionBy(*keys).orderBy("pickup_date")
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = days.select(
        *keys,
        "pickup_date",
        "hour_counts",
        (F.bit_or(hour_mask()).over(whole) if hours is None else hours).alias("_mask"),
        F.row_number().over(by_date).cast("long").alias("date_rank"),
    )
    grid = ranked.select(
        *keys, "pickup_date", "date_rank", "hour_counts", F.explode(_hours_in("_mask")).alias("pickup_hour")
    ).select(
        *keys,
        hour_start_of("pickup_date", "pickup_hour").alias(TIME),
        "pickup_date",
        "pickup_hour",
        "date_rank",
        hour_number("pickup_date", "pickup_hour").alias("hour_number"),
        F.element_at("hour_counts", F.col("pickup_hour") + 1).alias("pickups"),
    )
    w = series_window(keys)
    return grid.select(
        "*",
        F.lag("pickups", 1).over(w).alias("pickups_hour_lag_1"),
        F.lead("pickups", 1).over(w).alias("pickups_hour_lead_1"),
    )


def hour_grid(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every observed date paired with every observed hour of day, per series."""
    return zero_filled(days, keys).select(*keys, TIME, "pickup_date", "pickup_hour")


def isolated_zero(col: str = "pickups") -> Column:
    """True for a 0 whose previous and next grid counts are both above 0."""
    return (F.col(col) == 0) & (F.col("pickups_hour_lag_1") > 0) & (F.col("pickups_hour_lead_1") > 0)


def repaired_count() -> Column:
    """The isolated-zero rule: such a 0 becomes the integer mean of its neighbours."""
    mean = F.expr("(pickups_hour_lag_1 + pickups_hour_lead_1) div 2")
    return F.when(isolated_zero(), mean).otherwise(F.col("pickups"))


def with_target_calendar(df: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Add the forecast target time and its hour (0-23) and weekday (Sunday 1)."""
    target = shift_hours(TIME, horizon)
    return df.withColumns(
        {
            "target_pickup_datetime": target,
            "target_pickup_hour": F.hour(target),
            "target_pickup_dw": F.dayofweek(target),
        }
    )


SERIES_COLUMNS = [
    TIME,
    "pickup_date",
    "target_pickup_datetime",
    "target_pickup_hour",
    "target_pickup_dw",
    "pickups",
]
INTERNAL_COLUMNS = ["hour_number", "date_rank"]


def repaired_series_from_days(days: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_HOURS,
                              internal: bool = False, hours: Column | None = None) -> DataFrame:
    """The repaired hourly series built from :func:`day_rows`.

    The grid is zero-filled and every isolated zero is replaced by
    ``(previous + next) div 2`` in one pass over the zero-filled neighbours;
    runs of zeros, and zeros in the first or last row, stay 0.  With
    ``internal`` the ordering helpers ``hour_number`` and ``date_rank`` are
    kept for later windows.  ``hours`` is passed on to :func:`zero_filled`.
    """
    filled = zero_filled(days, keys, hours)
    repaired = filled.select(*keys, TIME, "pickup_date", *INTERNAL_COLUMNS, repaired_count().alias("pickups"))
    out = with_target_calendar(repaired, horizon)
    return out.select(*keys, *SERIES_COLUMNS, *(INTERNAL_COLUMNS if internal else []))


def repaired_series_from_counts(counts: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_HOURS,
                                internal: bool = False) -> DataFrame:
    """The repaired series from hourly counts (``pickup_date, pickup_hour, pickups``)."""
    return repaired_series_from_days(day_rows_from_counts(counts, keys), keys, horizon, internal)


def repaired_series(events: DataFrame, time_col: str = TIME, keys: Sequence[str] = (),
                    horizon: int = HORIZON_HOURS, internal: bool = False) -> DataFrame:
    """Events -> day rows -> grid -> zero fill -> isolated-zero repair -> target calendar."""
    return repaired_series_from_days(day_rows(events, time_col, keys), keys, horizon, internal)
