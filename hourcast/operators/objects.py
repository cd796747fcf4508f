"""A keyed binary object store held as a ``(key string, value binary)`` table.

Keys compare exactly (case, blanks and code points matter).  The queue of
requests is resolved with joins and aggregates keyed by object key; payloads
are carried only where they are needed, never through a sort of the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _action(requests: DataFrame, action: str) -> DataFrame:
    return requests.where(F.col("action") == F.lit(action))


def _stored_flags(store: DataFrame) -> DataFrame:
    return store.select("key", F.lit(True).alias("_stored"))


def put_outcomes(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve every queued put against the store as it was before the queue.

    'inserted' for the first put (by request_id) of a non-null key the store
    lacks, 'exists' for any other put of a non-null key, 'null_key' otherwise.
    ``bytes`` is the payload length (NULL for a NULL payload).  The first put of
    each key is found by an aggregate and marked by its request id, so neither
    payloads nor a key with many puts meet in one task.
    """
    puts = _action(requests, "put").select("request_id", "key", F.length("value").cast("long").alias("bytes"))
    first = puts.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("request_id").alias("request_id"))
    new = first.join(store.select("key"), "key", "left_anti").select("request_id", F.lit(True).alias("_new"))
    outcome = F.when(F.col("key").isNull(), "null_key").when(F.col("_new"), "inserted").otherwise("exists")
    return puts.join(new, "request_id", "left").select("request_id", "key", outcome.alias("outcome"), "bytes")


def apply_puts(store: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The store with the inserted payloads added; stored rows never change."""
    inserted = outcomes.where(F.col("outcome") == "inserted").select("request_id")
    new = _action(requests, "put").join(inserted, "request_id", "left_semi").select("key", "value")
    return store.select("key", "value").unionByName(new)


def files_as_objects(files: DataFrame, key_from: str = "name") -> DataFrame:
    """Rows of the ``binaryFile`` source as (key, value, path) objects.

    ``key_from`` is 'name' (the file name) or 'path' (the full path).
    """
    key = F.element_at(F.split("path", "/"), -1) if key_from == "name" else F.col("path")
    return files.select(key.alias("key"), F.col("content").alias("value"), "path")


def put_new(store: DataFrame, objects: DataFrame, order: str = "path") -> tuple:
    """Split candidate objects into (rows to add, rejected rows) against the store's keys.

    As if they were put one by one in the order of the column ``order``, whose
    values differ: of a key given twice the first is added.  Objects whose key
    is stored already or NULL are rejected.
    """
    first = objects.where(F.col("key").isNotNull()).groupBy("key").agg(F.min(order).alias(order))
    new = first.join(store.select("key"), "key", "left_anti").select(order)
    kept = ["key", "value"]
    return objects.join(new, order, "left_semi").select(*kept), objects.join(new, order, "left_anti").select(*kept)


def _block(block: int):
    """Requests of one key are handled in blocks of request ids, so that a key with many of them is spread out."""
    return F.floor(F.col("request_id") / F.lit(block)).alias("_block")


def get_payloads(store: DataFrame, requests: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each queued get with the stored payload of its key (NULL key: not found)."""
    gets = _action(requests, "get").select("request_id", "key", _block(block))
    keyed = gets.where(F.col("key").isNotNull())
    stored = store.select("key", "value", F.lit(True).alias("_found"))
    found = keyed.select("key", "_block").distinct().join(stored, "key")
    rows = keyed.join(found, ["key", "_block"], "left")
    rows = rows.unionByName(gets.where(F.col("key").isNull()), allowMissingColumns=True)
    return rows.select("request_id", "key", F.coalesce("_found", F.lit(False)).alias("found"), "value")


def delete_keys(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The store without the keys that any queued delete names."""
    deletes = _action(requests, "delete").where(F.col("key").isNotNull()).select("key").distinct()
    return store.join(deletes, "key", "left_anti").select("key", "value")


def _segments(requests: DataFrame, block: int) -> DataFrame:
    """Keyed requests with ``_deletes``, the deletes before them in their block, and ``_put``, the first put since."""
    keyed = requests.where(F.col("key").isNotNull()).select("request_id", "action", "key", _block(block))
    earlier = (Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("key", "_block").orderBy("request_id").rowsBetween(*earlier)
    since = Window.partitionBy("key", "_block", "_deletes").orderBy("request_id").rowsBetween(*earlier)
    deletes = F.coalesce(F.count_if(F.col("action") == "delete").over(in_block), F.lit(0))
    put = F.when(F.col("action") == "put", F.col("request_id"))
    return keyed.withColumn("_deletes", deletes).withColumn("_put", F.min(put).over(since))


def _block_states(store: DataFrame, segments: DataFrame) -> DataFrame:
    """What each key holds before and after each of its blocks.

    ``before`` and ``after`` are (stored, put): the stored value, or that of a
    put, or none.  A block without a delete leaves its first put only if the
    key held nothing; one with a delete leaves the first put after its last
    delete.  Only one row per key and block is ordered.
    """
    put = F.when(F.col("action") == "put", F.col("request_id"))
    segment = (F.col("_deletes") + (F.col("action") == "delete").cast("int")).alias("_segment")
    first_puts = segments.groupBy("key", "_block", segment).agg(F.min(put).alias("_put"))
    last = first_puts.groupBy("key", "_block").agg(F.max(F.struct("_segment", "_put")).alias("_last"))
    blocks = Window.partitionBy("key").orderBy("_block")
    since = Window.partitionBy("key", "_deleting").orderBy("_block")
    ends = last.join(_stored_flags(store), "key", "left").withColumn(
        "_deleting", F.count_if(F.col("_last._segment") > 0).over(blocks))
    initial = F.col("_stored").isNotNull()
    stored = initial & (F.col("_deleting") == 0)
    after = F.struct(stored.alias("stored"), F.when(~stored, F.min("_last._put").over(since)).alias("put"))
    at_start = F.struct(initial.alias("stored"), F.lit(None).cast("long").alias("put"))
    return ends.withColumn("after", after).select(
        "key", "_block", F.coalesce(F.lag("after").over(blocks), at_start).alias("before"), "after"
    )


def final_store(store: DataFrame, requests: DataFrame, block: int = 1 << 16) -> DataFrame:
    """The store after applying the whole queue one request at a time.

    What a key holds after its last block decides; payloads are looked up by request id.
    """
    states = _block_states(store, _segments(requests, block))
    final = states.groupBy("key").agg(F.max_by("after", "_block").alias("_final"))
    changed = final.where(~F.col("_final.stored")).select("key", F.col("_final.put").alias("request_id"))
    filled = changed.where(F.col("request_id").isNotNull()).select("request_id")
    new = _action(requests, "put").join(filled, "request_id", "left_semi").select("key", "value")
    return store.join(changed, "key", "left_anti").select("key", "value").unionByName(new)


def replay_queue(store: DataFrame, requests: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Every request with its effect when the queue is applied in request_id order.

    Columns: request_id, action, key, outcome ('inserted', 'exists',
    'null_key', 'deleted', 'absent', 'found', 'not_found') and value (a get's
    payload as of its turn).

    What a key holds at a request follows from what it held before the block
    and from the deletes and puts of the block so far.  Payloads are fetched
    once per key, block and origin, and then joined to the gets of that block.
    """
    segments = _segments(requests, block)
    states = _block_states(store, segments).select("key", "_block", "before")
    rows = segments.join(states, ["key", "_block"])
    carried = F.col("_deletes") == 0
    from_store = carried & F.col("before.stored")
    from_put = F.when(~from_store, F.coalesce(F.when(carried, F.col("before.put")), F.col("_put")))
    held = from_store | from_put.isNotNull()
    action = F.col("action")
    outcome = (
        F.when(action == "put", F.when(held, "exists").otherwise("inserted"))
        .when(action == "delete", F.when(held, "deleted").otherwise("absent"))
        .when(action == "get", F.when(held, "found").otherwise("not_found"))
    )
    origin = F.when((action == "get") & held, F.coalesce(from_put.cast("string"), F.lit("store")))
    resolved = rows.select("request_id", "action", "key", "_block", outcome.alias("outcome"), origin.alias("_origin"))

    wanted = resolved.where(F.col("_origin").isNotNull()).select("key", "_block", "_origin").distinct()
    puts = _action(requests, "put").select(F.col("request_id").cast("string").alias("_origin"), "value")
    values = wanted.where(F.col("_origin") != "store").join(puts, "_origin").unionByName(
        wanted.where(F.col("_origin") == "store").join(store.select("key", "value"), "key"))
    keyed = resolved.join(values, ["key", "_block", "_origin"], "left")
    unkeyed = requests.where(F.col("key").isNull()).select(
        "request_id", "action", "key",
        F.when(action == "put", "null_key").when(action == "get", "not_found").otherwise("absent").alias("outcome"),
        F.lit(None).cast("binary").alias("value"),
    )
    return keyed.select("request_id", "action", "key", "outcome", "value").unionByName(unkeyed)
