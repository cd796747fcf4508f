"""Alarms when the errors of a model in use have risen for good (a cumulative sum test)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.forecasts import deduplicate

SERIES = ["model_key", "model_version", "pickup_zone_id"]


def rises(errors: np.ndarray, learn: int, slack: float, limit: float) -> list[tuple[int, int, float, float]]:
    """For each alarm: the rows at which errors began to rise and at which that was certain, the usual error and the new one.

    The first ``learn`` errors tell the usual error and its spread.  Each later one adds its distance above the usual
    error, in spreads and less ``slack``, to a sum that never falls below zero.  The alarm comes when the sum passes
    ``limit``.  The rise began at the row, since the sum left zero, from which on the errors speak most clearly for a
    new level (the likelihood ratio for a known old one).  Then the usual error is learnt anew from the next rows.
    """
    found, start = [], 0
    while start + learn < len(errors):
        known = errors[start : start + learn]
        usual, spread = known.mean(), max(known.std(), 0.1)  # a tenth of a pickup is no change worth an alarm
        total, since = 0.0, start + learn
        for row in range(start + learn, len(errors)):
            total = max(total + (errors[row] - usual) / spread - slack, 0.0)
            if not total:
                since = row + 1
            elif total > limit:
                above = np.cumsum((errors[since : row + 1] - usual)[::-1])
                rows = 1 + int(np.argmax(np.maximum(above, 0) ** 2 / np.arange(1, len(above) + 1)))
                found.append((row + 1 - rows, row, usual, usual + above[rows - 1] / rows))
                start = row + 1
                break
        else:
            break
    return found


def drift_alarms(forecasts: DataFrame, learn_hours: int = 48, slack: float = 0.75, limit: float = 10.0) -> DataFrame:
    """One row per alarm of a model version in a zone (null: all zones), numbered in time order.

    ``changed_at`` is the target hour from which errors were higher, ``alarm_at`` the one at which that was certain.
    ``usual_error`` and ``new_error`` are mean absolute errors before and since.  Forecasts without an actual are left out,
    and a series with no more than ``learn_hours`` hours gives no alarm.

    Errors are first averaged by target hour, so a series has at most one row for each hour, however many runs scored it.
    """
    error = F.abs(F.col("forecasted_pickups") - F.col("target_pickups"))
    hours = (deduplicate(forecasts).where(error.isNotNull() & ~F.isnan(error))
             .groupBy(*SERIES, F.col("target_pickup_datetime").alias("at")).agg(F.avg(error).alias("error")))

    def alarms(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        at = rows["at"].to_numpy()
        found = rises(rows["error"].to_numpy(), learn_hours, slack, limit)
        zone = None if pd.isna(key[2]) else key[2]
        made = [(*key[:2], zone, k, at[since], at[row], usual, new) for k, (since, row, usual, new) in enumerate(found, 1)]
        out = pd.DataFrame(made, columns=[*SERIES, "alarm", "changed_at", "alarm_at", "usual_error", "new_error"])
        return out.astype({"pickup_zone_id": "Int32"})

    return hours.groupBy(*SERIES).applyInPandas(
        alarms, "model_key string, model_version long, pickup_zone_id int, alarm int, changed_at timestamp_ntz, "
                "alarm_at timestamp_ntz, usual_error double, new_error double")
