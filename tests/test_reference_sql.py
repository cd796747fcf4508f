"""Each job against its reference SQL, run in DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from compare import same_rows
from hourcast.plans import  pickups
from hourcast.plans import reference_sql as sql

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        for p in glob.glob(os.path.join(data_dir, scale, "*.parquet")):
            con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
        cons[scale] = con
    return cons


def test_gappy_event_type_series(spark, data_dir, duck):
    """At sf0.01 one event type has empty hours, so fill and repair are exercised."""
    tables = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW events AS SELECT * FROM '{tables}/events.parquet'")
    got = [tuple(r) for r in pickups.build_event_type_training_tables(spark, tables).collect()]
    ok, msg = same_rows(got, con.sql(sql.BUILD_EVENT_TYPE_TRAINING_TABLES).fetchall())
    assert ok, msg
    purchase = [r for r in got if r[0] == "purchase"]
    assert len(purchase) == 552 and sum(r[-1] is None for r in purchase) == 5


def test_quantiles_within_rank_error(spark, data_dir, duck):
    tables = os.path.join(data_dir, "sf0.001")
    got = {r.pickup_zone_id: r for r in pickups.hourly_count_quantiles(spark, tables).collect()}
    counts = duck["sf0.001"].sql(sql.ZONE_HOURLY_PICKUP_COUNTS).fetchall()
    by_zone = {}
    for zone, _, n in counts:
        by_zone.setdefault(zone, []).append(n)
    assert set(got) == set(by_zone)
    for zone, values in by_zone.items():
        values.sort()
        n = len(values)
        r = got[zone]
        assert r.n_hours == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (zone, q)
