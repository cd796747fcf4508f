"""One job per operator over a table folder that holds ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os
import secrets as random_keys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (byte_pairs, centroids, language_id, mixing, near_duplicates, pseudonyms, quality_model, quality_rules,
                          secret_scan, sharding, source_divergence, token_counts, vector_duplicates)
from hourcast.llm.text import remainder
from hourcast.session import materialize, shared_dir

KEY_CONF = "spark.hourcast.pseudonym.key"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The configured key, or a random one: then pseudonyms are linked within this run only."""
    return spark.conf.get(KEY_CONF, None) or random_keys.token_hex(32)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    weights = quality_model.train(docs, _table(spark, tables, "labels").where(~held_out))
    return quality_model.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", quality_model.good().alias("predicted"))


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_duplicates.vector_duplicates(_table(spark, tables, "embeddings"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, scanned with a new ledger."""
    ledger = f"{shared_dir(spark)}/secret-ledger/{uuid.uuid4().hex}"
    found = secret_scan.scan(_table(spark, tables, "documents"), ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = secret_scan.written(F.col("spans"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a balanced mix of all sources takes from each document."""
    return mixing.mix(_table(spark, tables, "documents"))


def rule_filtered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    statistics = materialize(quality_rules.text_statistics(_table(spark, tables, "documents")))
    rules = quality_rules.learn_rules(statistics, _table(spark, tables, "labels"))
    failed = quality_rules.base_failed()
    return statistics.select("doc_id", *quality_rules.COUNTS[:5], failed.alias("base_failed"),
                             (~failed & quality_rules.verdict(rules)).alias("kept"))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    counted = token_counts.token_prefixes(_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))
    n = token_counts.n_tokens()
    return counted.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(_table(spark, tables, "documents"), pseudonym_key(spark))


def encode_and_digest(docs: DataFrame) -> DataFrame:
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    written = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes they decode to."""
    return encode_and_digest(_table(spark, tables, "documents"))


def sharded_documents(spark: SparkSession, tables: str, n_shards: int = 16) -> DataFrame:
    """The shard of every document and its place there, each shard with the same mixture of sources."""
    data = F.coalesce(F.encode("text", "UTF-8"), F.encode(F.lit(""), "UTF-8"))
    sized = _table(spark, tables, "documents").select("doc_id", "source", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = sharding.interleaved_shards(sized, n_shards, keep=("doc_id", "size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart in their terms, and which terms stand out in each."""
    return source_divergence.divergence(_table(spark, tables, "documents"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding after three rounds, with the inertia of each cluster and of all."""
    return centroids.with_inertia(*centroids.clustered(_table(spark, tables, "embeddings")))
