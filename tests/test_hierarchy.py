"""Reconciled forecasts against a least-squares solution, and the job's sums."""

import random
from collections import defaultdict

import numpy as np
from fixtures import nine_day_times, trip_rows

from hourcast.operators.hierarchy import reconciled
from hourcast.plans import hierarchy, store_for
from hourcast.sources.schemas import TRIP_SCHEMA, ZONE_SCHEMA


def solved(zones, weights, base):
    """Weighted least squares over free zones; ``zones`` gives each zone's borough, the nodes are city, boroughs, zones."""
    boroughs = list(dict.fromkeys(zones))
    sums = np.array([[1.0] * len(zones)] + [[float(z == b) for z in zones] for b in boroughs] + np.eye(len(zones)).tolist())
    root = np.sqrt(weights)[:, None]
    return sums @ np.linalg.lstsq(root * sums, root[:, 0] * base, rcond=None)[0]


def test_smallest_weighted_change_that_adds_up(spark):
    rng, zones = random.Random(1), ["a", "a", "b", None, None, None, ""]
    nodes = [("total", None, None)] + [("borough", b, None) for b in dict.fromkeys(zones)] + [("zone", b, k or None) for k, b in enumerate(zones)]
    weights = [rng.uniform(0.001, 3) for _ in nodes]
    hours = ["2013-04-13 00:00:00", "2013-04-13 01:00:00"]
    rows = [(*n, h, rng.uniform(-5, 90), w) for h in hours for n, w in zip(nodes, weights)]
    table = spark.createDataFrame(rows, "level string, borough string, pickup_zone_id int, pickup_datetime string, base_forecast double, weight double")
    found = {tuple(r)[:4]: r.reconciled_forecast for r in reconciled(table).collect()}
    for h in hours:
        want = solved(zones, np.array(weights), np.array([r[4] for r in rows if r[3] == h]))
        assert np.allclose([found[(*n, h)] for n in nodes], want)


def test_job_forecasts_every_node_and_hour(spark, tmp_path):
    tables = str(tmp_path)
    spark.createDataFrame(trip_rows([t for (t,) in nine_day_times()]), TRIP_SCHEMA).write.parquet(f"{tables}/taxi_trips.parquet")
    spark.createDataFrame([(1, "x", "North", "Core"), (2, "y", "North", None), (132, "z", None, None)], ZONE_SCHEMA).write.parquet(f"{tables}/taxi_zones.parquet")
    rows = hierarchy.reconciled_forecasts(spark, tables, "2013-03-11 12:00:00").collect()
    hours = defaultdict(dict)
    for r in rows:
        assert r.weight > 0
        hours[r.pickup_datetime][r.level, r.borough, r.pickup_zone_id] = r
    assert len(hours) == 12
    for at, nodes in hours.items():
        assert set(nodes) == {("total", None, None), ("borough", "North", None), ("borough", None, None), ("zone", "North", 1), ("zone", "North", 2), ("zone", None, 132), ("zone", None, None)}
        for column in ("reconciled_forecast", *(["actual_pickups"] if at.hour < 19 else [])):
            value = {k: r[column] for k, r in nodes.items()}
            for whole, level, borough in (("total", "borough", ...), ("borough", "zone", "North"), ("borough", "zone", None)):
                parts = sum(v for (x, b, _), v in value.items() if x == level and borough in (..., b))
                assert abs(value[whole, None if borough is ... else borough, None] - parts) < 1e-6
    assert {r.actual_pickups for r in rows if r.pickup_datetime.hour >= 19} == {None}
    assert store_for(spark, tables).read("reconciliation_errors").count() == 3
