"""Deal documents into shards that all hold the same mixture of sources.

The rows of each source are put in an order drawn by hash, the k-th of n rows gets the fractional rank (k - 1 + u) / n,
and all rows together are sorted by it.  So the sources run through the whole order at an even pace, and so does every
piece cut from it.  ``u`` is drawn once for each source, from 0 to 1; it spreads sources of one or two rows.

Ranks are exact without sorting a source in one task: rows fall into slices of about ``slice_rows``, each slice is
sorted on its own, and running sums over the slices' counts tell how many rows come before it.

Null sources form a source of their own.  The same rows get the same places whatever files hold them.  Rows that agree in
all kept columns and the source are counted first and then numbered, so each of them has a place of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.rows import numbered
from hourcast.session import materialize


def _ranked(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 by ``slice`` and ``order`` within ``keys``, and ``total``, the rows of the keys."""
    slices = Window.partitionBy(*keys)
    counted = rows.groupBy(*keys, "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(slices.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sizes = counted.select(*keys, "slice", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(slices).alias("total"))
    within = F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(sizes, [*keys, "slice"]).withColumn("rank", F.col("before") + F.col("within")).drop("before", "within")


def interleaved_shards(docs: DataFrame, n_shards: int = 16, source: str = "source", keep: Sequence[str] = ("doc_id",), seed: int = 1,
                       slice_rows: int = 50_000) -> DataFrame:
    """Columns ``keep``, ``shard`` and ``slot``, the place in the shard from 0.

    Shards differ by one row at most.  ``keep`` should hold narrow columns; ``write_shards`` writes whole documents.
    """
    # The letter in front tells the null source from an empty one.
    stratum = F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit(""))
    alike = docs.select(F.struct(*keep).alias("row"), stratum.alias("stratum")).groupBy("row", "stratum").agg(F.count("*").alias("n"))
    each = alike.select("row", "stratum", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    drawn = materialize(each.withColumn("drawn", F.xxhash64(F.lit(seed), "stratum", "row", "copy")))
    n = drawn.count()
    slices = 1 + n // slice_rows
    shuffled = _ranked(drawn.withColumn("slice", F.pmod("drawn", F.lit(slices))), ["stratum"], ["drawn", "row", "copy"])
    start = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(2**20)) / 2**20
    paced = (shuffled.withColumn("pace", (F.col("rank") + start) / F.col("total"))
             .withColumn("slice", F.least(F.floor(F.col("pace") * slices), F.lit(slices - 1)))
             .select("row", "stratum", "pace", "slice", F.col("rank").alias("turn")))
    placed = _ranked(materialize(paced), [], ["pace", "stratum", "turn"])
    shard = F.expr(f"rank * {n_shards} div total")
    return (placed.select("row", "rank", "total", shard.alias("shard"))
            .select("row.*", F.col("shard").cast("int").alias("shard"), F.expr(f"rank - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot")))


def write_shards(docs: DataFrame, folder: str, n_shards: int = 16, source: str = "source", seed: int = 1) -> None:
    """Write whole documents as Parquet below ``folder``, one subfolder ``shard=...`` each, sorted by ``slot``.

    These two columns replace given ones of their names.
    """
    rows, row = numbered(docs)
    places = interleaved_shards(rows, n_shards, source, [row], seed)
    (rows.drop("shard", "slot").join(places, row).drop(row).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
