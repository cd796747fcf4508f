"""Registry lookups and the versioned table store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import nine_day_times, write_trip_table
from hourcast.operators import registry
from hourcast.plans import registry as plans
from hourcast.sources.schemas import REGISTRY_SCHEMA
from hourcast.sources.store import StaleVersion, TableStore

SCHEMA = "registry_id bigint, model_key string, version bigint, algorithm string, trained_at timestamp_ntz"


def test_latest_version_with_tie_rules(spark):
    t = dt.datetime(2013, 3, 1)
    rows = [
        (1, "m", 1, "linear", t),
        (2, "m", 2, "linear", t),
        (3, "m", 2, "linear", t + dt.timedelta(hours=1)),  # same version, later: wins
        (4, "n", 5, "forest", t),
        (5, "n", 5, "forest", t),  # full tie: larger id wins
        (6, "M", 9, "forest", t),  # keys compare exactly
    ]
    reg = spark.createDataFrame(rows, SCHEMA)
    got = {r.model_key: r.registry_id for r in registry.latest_versions(reg).collect()}
    assert got == {"m": 3, "n": 5, "M": 6}
    assert registry.model_by_key(reg, "m").first().registry_id == 3
    with pytest.raises(registry.UnknownModelKey):
        registry.model_by_key(reg, "missing")
    conflicts = {(r.model_key, r.version): list(r.registry_ids) for r in registry.conflicts(reg).collect()}
    assert conflicts == {("m", 2): [2, 3], ("n", 5): [4, 5]}
    assert registry.next_version(reg, "m").first().version == 3
    assert registry.next_version(reg, "new").first().version == 1


def test_store_replace_append_and_ignored_partial_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    assert not store.exists("t")
    store.replace("t", spark.range(3))
    store.append("t", spark.range(10, 12), tag="b1")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11]
    assert store.has_tag("t", "b1") and not store.has_tag("t", "b2")
    # a folder written without its commit record (a writer that stopped) is not visible
    spark.range(100, 105).write.parquet(str(tmp_path / "tables" / "t" / "version-99999999999999999999-x"))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(1).withColumn("id", F.lit(7).cast("long")))
    assert [r.id for r in store.read("t").collect()] == [7]
    with pytest.raises(KeyError):
        store.read("never")


def test_appends_are_read_in_one_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for k in range(5):
        store.append("t", spark.range(k, k + 1).select(F.lit(k).alias("n"), "id"))
    found = store.read("t")
    assert sorted(r.id for r in found.collect()) == list(range(5))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_of_two_competing_merges_one_fails_and_can_be_retried(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(1))
    base = store.version("t")
    merge = lambda base, n: store.replace("t", store.read("t").unionByName(spark.range(n, n + 1)), base=base)
    merge(base, 1)
    with pytest.raises(StaleVersion):
        merge(base, 2)
    merge(store.version("t"), 2)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_a_challenger_is_registered_only_if_it_wins(spark, tmp_path):
    tables = write_trip_table(spark, str(tmp_path), [t for (t,) in nine_day_times()])
    spark.createDataFrame([], REGISTRY_SCHEMA).write.parquet(f"{tables}/model_registry.parquet")
    stored = lambda: plans.registry_of_record(spark, tables).count()
    both = plans.retrain_and_promote(spark, tables, current_until="2013-03-11 06:00:00", challenger_until="2013-03-11 10:00:00")
    current, challenger = both.orderBy(F.desc("role")).collect()
    assert current.version == 1 and current.in_use != challenger.in_use and current.n_test_rows == challenger.n_test_rows == 9
    assert challenger.in_use == (challenger.rmse < current.rmse) and challenger.version == (2 if challenger.in_use else None)
    assert stored() == 1 + challenger.in_use
    # Without later hours there is nothing to win by.
    before = stored()
    rows = plans.retrain_and_promote(spark, tables, current_until="2013-03-11 06:00:00", challenger_until="2013-03-20 00:00:00").collect()
    assert [(r.role, r.version, r.rmse, r.in_use) for r in rows] == [("current", before + 1, None, True), ("challenger", None, None, False)]
    assert stored() == before + 1
