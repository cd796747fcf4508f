"""The object store against a one-request-at-a-time simulation of the queue."""

import random

import pytest

from hourcast.operators import objects
from hourcast.plans import objects as plans

STORE = "key string, value binary"
REQUESTS = "request_id bigint, action string, key string, value binary, requested_at timestamp_ntz"


def simulate(store, requests):
    """Apply the queue one request at a time; returns (final store, per-request effects)."""
    state = dict(store)
    effects = {}
    for rid, action, key, value in sorted(requests):
        if key is None:
            effects[rid] = ({"put": "null_key", "get": "not_found"}.get(action, "absent"), None)
        elif action == "put":
            effects[rid] = ("exists", None) if key in state else ("inserted", None)
            state.setdefault(key, value)
        elif action == "delete":
            effects[rid] = ("deleted" if key in state else "absent", None)
            state.pop(key, None)
        else:
            effects[rid] = ("found", state[key]) if key in state else ("not_found", None)
    return state, effects


def random_queue(seed):
    rng = random.Random(seed)
    keys = ["a", "A", "a ", "b", "ключ", "c", None]
    store = {"a": b"\x00\x01", "b": b"", "ключ": bytes(range(256))}
    reqs = []
    for rid in range(1, 60):
        key = rng.choice(keys)
        action = rng.choice(["put", "put", "get", "delete"])
        value = bytes([rng.randrange(256) for _ in range(rng.randrange(4))]) if action == "put" else None
        reqs.append((rid * 3, action, key, value))
    return store, reqs


def frames(spark, store, reqs):
    s = spark.createDataFrame(list(store.items()), STORE)
    r = spark.createDataFrame([(a, b, c, d, None) for a, b, c, d in reqs], REQUESTS)
    return s, r


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_queue_matches_simulation(spark, seed):
    store, reqs = random_queue(seed)
    s, r = frames(spark, store, reqs)
    final, effects = simulate(store, reqs)
    for block in (1 << 20, 7, 40):  # one block per key, and keys cut into many blocks
        replay = {row.request_id: (row.outcome, None if row.value is None else bytes(row.value))
                  for row in objects.replay_queue(s, r, block=block).collect()}
        assert replay == effects
        got = {row.key: bytes(row.value) for row in objects.final_store(s, r, block=block).collect()}
        assert got == final


def test_puts_and_gets_against_the_stored_state(spark):
    store, reqs = random_queue(4)
    s, r = frames(spark, store, reqs)
    seen = set(store)
    want = {}
    for rid, action, key, value in sorted(reqs):
        if action != "put":
            continue
        if key is None:
            want[rid] = "null_key"
        elif key in seen:
            want[rid] = "exists"
        else:
            want[rid] = "inserted"
            seen.add(key)
    got = {row.request_id: row.outcome for row in objects.put_outcomes(s, r).collect()}
    assert got == want
    gets = {row.request_id: (row.found, row.value) for row in objects.get_payloads(s, r).collect()}
    for rid, action, key, _ in reqs:
        if action == "get":
            assert gets[rid] == ((True, store[key]) if key in store else (False, None))


def test_bytes_round_trip_and_repeated_key_is_rejected(spark):
    payload = bytes(range(256))
    s = spark.createDataFrame([("k", payload)], STORE)
    r = spark.createDataFrame([(1, "put", "new", b"", None), (2, "put", "new", b"x", None),
                               (3, "put", "k", b"y", None)], REQUESTS)
    outcomes = {row.request_id: (row.outcome, row.bytes) for row in objects.put_outcomes(s, r).collect()}
    assert outcomes == {1: ("inserted", 0), 2: ("exists", 1), 3: ("exists", 1)}
    after = {row.key: bytes(row.value) for row in objects.apply_puts(s, r, objects.put_outcomes(s, r)).collect()}
    assert after == {"k": payload, "new": b""}
    deleted = objects.delete_keys(s, spark.createDataFrame([(4, "delete", "K", None, None)], REQUESTS))
    assert [row.key for row in deleted.collect()] == ["k"]


def test_files_become_keyed_rows_and_existing_keys_are_rejected(spark, tmp_path):
    for folder in ("x y", "z"):
        (tmp_path / folder).mkdir()
    (tmp_path / "x y" / "a.bin").write_bytes(bytes(range(256)))
    (tmp_path / "z" / "a.bin").write_bytes(b"second file of that name")
    (tmp_path / "x y" / "b.bin").write_bytes(b"new")
    (tmp_path / "x y" / "empty.bin").write_bytes(b"")
    store = spark.createDataFrame([("b.bin", b"old")], STORE)
    rejected = plans.put_files(spark, f"{tmp_path}/*/*.bin", base=store, tables=str(tmp_path))
    assert sorted(tuple(r) for r in rejected.collect()) == [("a.bin", 24), ("b.bin", 3)]
    stored = plans.store_for(spark, str(tmp_path)).read("object_store").collect()
    assert {r.key: bytes(r.value) for r in stored} == {"a.bin": bytes(range(256)), "b.bin": b"old", "empty.bin": b""}
    again = plans.put_files(spark, f"{tmp_path}/*/*.bin", tables=str(tmp_path))
    assert again.count() == 4
