"""The operators as stages of one corpus: ``(spark, docs, tables)`` to the documents that go on.

Each stage decides on the rows it is given, whether their ids are null, repeated or unique.  Columns beyond those it reads
pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import mixing, near_duplicates, pseudonyms, quality_rules
from hourcast.llm.queries import encode_and_digest, pseudonym_key
from hourcast.llm.rows import free_name, numbered
from hourcast.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``.

    Each row is judged by statistics of its own text, counted a second time as it passes.
    """
    rules = quality_rules.learn_rules(materialize(quality_rules.text_statistics(docs)), spark.read.parquet(f"{tables}/labels.parquet"))
    judged = quality_rules.text_statistics(docs.select("text", F.struct(*docs.columns).alias("_doc")), keep=("_doc",))
    return judged.where(~quality_rules.base_failed() & quality_rules.verdict(rules)).select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, at five words and 80% of the word runs.

    A row without an id stays only if no row of its group has one.
    """
    rows, row = numbered(docs)
    groups = near_duplicates.near_duplicates(rows, key=row, words_each=5).select(row, "component_id")
    named = rows.select(row, "doc_id").select(row, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("name"))
    kept = groups.join(named, row).groupBy("component_id").agg(F.min("name").alias("name")).select(F.col("name.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def take_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    rows, row = numbered(docs)
    order = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    times = free_name(docs, "copies")
    copies = mixing.mix(rows, key=row, order=order).where("copies > 0").select(row, F.col("copies").cast("int").alias(times))
    taken = rows.join(copies, row)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(times)).select(*docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts and digests of the tokens and of the bytes they decode to."""
    return encode_and_digest(docs)
