"""Completeness and repair audits of an hourly series, and table previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.series import TIME, isolated_zero


def incomplete_days(hourly: DataFrame, keys: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Dates whose number of hourly rows is not 24 (in date order unless ``ordered`` is false).

    Run on the raw counts it lists dates with missing hours; run on the
    zero-filled grid or the repaired series it lists either no date or every
    date, because every grid date carries the same observed hours of day.
    """
    out = (
        hourly.groupBy(*keys, "pickup_date")
        .agg(F.count(F.lit(1)).alias("hour_count"))
        .where(F.col("hour_count") != 24)
    )
    return out.orderBy(*keys, "pickup_date") if ordered else out


def incomplete_observed_days(days: DataFrame, keys: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Observed dates with fewer than 24 hours that have an event (in date order unless ``ordered`` is false).

    Reads the day rows of :func:`hourcast.operators.series.day_rows`: the
    number of hours with a count equals the number of raw hourly rows.
    """
    n = F.size(F.filter("hour_counts", lambda c: c > 0)).cast("long")
    out = days.select(*keys, "pickup_date", n.alias("hour_count")).where(F.col("hour_count") != 24)
    return out.orderBy(*keys, "pickup_date") if ordered else out


def zero_hours(filled: DataFrame) -> DataFrame:
    """Grid hours whose zero-filled count is 0, before the repair."""
    return filled.where(F.col("pickups") == 0)


def imputed_hours(filled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Grid hours the isolated-zero rule changes, with neighbours and new value."""
    return filled.where(isolated_zero()).select(
        *keys,
        TIME,
        F.col("pickups_hour_lag_1").alias("previous_pickups"),
        F.col("pickups_hour_lead_1").alias("next_pickups"),
        F.expr("(pickups_hour_lag_1 + pickups_hour_lead_1) div 2").alias("pickups"),
    )


def lookup_hour(series: DataFrame, at: str) -> DataFrame:
    """The row whose wall-clock hour equals the literal ``at`` exactly, if any.

    The literal is parsed as ``timestamp_ntz``, so the answer does not depend
    on the session time zone.
    """
    return series.where(F.col(TIME) == F.lit(at).cast("timestamp_ntz"))


def preview(table: DataFrame, n: int = 100, order: str = "id") -> DataFrame:
    """The first ``n`` rows by a 1-based dense ``order`` column, in that order."""
    return table.where(F.col(order) <= n).orderBy(order)
