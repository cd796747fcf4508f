"""Forecasts for zones, boroughs and the city that add up.

Each level is forecast on its own, so the zones' forecasts don't add up to their borough's.  Of all forecasts that do, the
reconciled ones change the given ones least, by weighted squares.  A tree of nodes needs no matrix for that.  On the way
up, a borough's own forecast and the sum of its zones are averaged by how much each can be trusted, and the city's
likewise.  On the way down, what a node gained or lost is shared out among its parts, more to those trusted less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.series import TIME, summed_days

TOTAL, BOROUGH, ZONE = "total", "borough", "zone"
NODE = "level string, borough string, pickup_zone_id int"


def node(level: str) -> Column:
    """A text that names a node of the level: equal for equal nulls, and never null itself."""
    known = {TOTAL: [], BOROUGH: ["borough"], ZONE: ["borough", "pickup_zone_id"]}[level]
    return F.to_json(F.struct(F.lit(level).alias("level"), *known))


def node_days(days: DataFrame) -> DataFrame:
    """Day rows per ``node`` of all three levels, from those per ``borough`` and ``pickup_zone_id``."""
    levels = [summed_days(days.withColumn("node", node(level)), ["node"]) for level in (TOTAL, BOROUGH, ZONE)]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def reconciled(forecasts: DataFrame) -> DataFrame:
    """Add ``reconciled_forecast`` to rows of ``level``, ``borough``, ``pickup_zone_id``, ``pickup_datetime``,
    ``base_forecast`` and ``weight``.

    Every hour needs all nodes.  The weights say how much a squared change of a node's forecast costs.
    """
    level, base, slack = F.col("level"), F.col("base_forecast"), 1 / F.col("weight")
    borough, hour = Window.partitionBy(TIME, "borough"), Window.partitionBy(TIME)
    of = lambda name, value, window: F.sum(F.when(level == name, value)).over(window)
    zones, zone_slack = of(ZONE, base, borough), of(ZONE, slack, borough)
    own, own_slack = of(BOROUGH, base, borough), of(BOROUGH, slack, borough)
    up = forecasts.withColumns({
        "_zones": zones, "_zone_slack": zone_slack,
        "_borough": (own * zone_slack + zones * own_slack) / (own_slack + zone_slack),
        "_slack": own_slack * zone_slack / (own_slack + zone_slack),
    })
    boroughs, borough_slack = of(BOROUGH, F.col("_borough"), hour), of(BOROUGH, F.col("_slack"), hour)
    total, total_slack = of(TOTAL, base, hour), of(TOTAL, slack, hour)
    down = up.withColumns({
        "_total": (total * borough_slack + boroughs * total_slack) / (total_slack + borough_slack),
        "_boroughs": boroughs, "_borough_slack": borough_slack,
    })
    in_borough = F.col("_borough") + F.col("_slack") / F.col("_borough_slack") * (F.col("_total") - F.col("_boroughs"))
    in_zone = base + slack / F.col("_zone_slack") * (in_borough - F.col("_zones"))
    result = F.when(level == TOTAL, F.col("_total")).when(level == BOROUGH, in_borough).otherwise(in_zone)
    return down.select(*forecasts.columns, result.alias("reconciled_forecast"))


def level_errors(forecasts: DataFrame) -> DataFrame:
    """Per level: rows with an actual, and the root mean squared error before and after reconciliation."""
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_pickups"), 2)))
    return forecasts.where(F.col("actual_pickups").isNotNull()).groupBy("level").agg(
        F.count("*").alias("n_judged"), rmse("base_forecast").alias("rmse_before"), rmse("reconciled_forecast").alias("rmse_after"))
