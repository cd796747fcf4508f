"""Dates on which a series' share of all events changed for good.

The dates are cut into stretches of constant share.  A stretch costs twice its negative log-likelihood, and every stretch
after the first a fixed amount more, so a cut must pay for itself.  Dynamic programming finds the cheapest division: the
best one up to a date extends the best one up to an earlier date.  Earlier dates that can't win any more are dropped, so
the work stays near the number of dates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stretches(counts: np.ndarray, totals: np.ndarray, penalty: float) -> list[int]:
    """Positions at which the stretches of the cheapest division start.

    Equal costs go to fewer stretches, then to the division whose first differing stretch starts earlier.
    """
    held, of_all = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, totals))
    cost, paths = np.full(len(held), -penalty), [()]
    starts = np.array([0])
    for end in range(1, len(held)):
        n, total = held[end] - held[starts], of_all[end] - of_all[starts]
        reached = cost[starts] - 2 * n * np.log(np.where(n > 0, n / total, 1))
        lowest = reached.min()
        slack = 1e-9 * (1 + abs(lowest))  # costs that differ by rounding only are equal
        paths.append(min(((*paths[s], int(s)) for s in starts[reached <= lowest + slack]), key=lambda p: (len(p), p)))
        cost[end] = lowest + penalty
        starts = np.append(starts[reached <= cost[end] + slack], end)
    return list(paths[-1])


def level_shifts(days: DataFrame, key: str) -> DataFrame:
    """``key``, ``stretch`` (from 1), ``first_date``, ``last_date``, ``pickups`` and ``share``, one row per stretch.

    ``days`` holds ``pickups`` per ``key`` and ``pickup_date``; a missing row counts 0.  Rows with a NULL key count
    towards the dates' totals only.  The totals, one row a date, are known to every task.
    """
    totals = days.groupBy("pickup_date").agg(F.sum("pickups").alias("pickups")).orderBy("pickup_date").toPandas()
    dates, of_all = totals["pickup_date"].to_numpy(), totals["pickups"].to_numpy(np.int64)
    place = {date: k for k, date in enumerate(dates)}

    def divided(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(dates), np.int64)
        counts[rows["pickup_date"].map(place).to_numpy(np.int64)] = rows["pickups"]
        first = np.array(stretches(counts, of_all, 3 * np.log(len(dates))))
        last = np.append(first[1:], len(dates)) - 1
        held = np.add.reduceat(counts, first)
        return pd.DataFrame({key: rows[key].iat[0], "stretch": np.arange(1, len(first) + 1), "first_date": dates[first], "last_date": dates[last],
                             "pickups": held, "share": held / np.add.reduceat(of_all, first)})

    schema = f"{key} {days.schema[key].dataType.simpleString()}, stretch int, first_date date, last_date date, pickups long, share double"
    return days.where(F.col(key).isNotNull()).groupBy(key).applyInPandas(divided, schema)
