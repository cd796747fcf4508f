"""From raw documents to token digests: quality rules, near-duplicates, privacy, mixing and encoding.

Each stage reads all that the one before it kept and returns the columns of ``documents``, the last one its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourcast.llm import stages
from hourcast.session import shared_dir

STAGES = [
    ("quality rules", stages.reject_low_quality),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("personal data", stages.replace_personal_data),
    ("source mix", stages.take_mix),
    ("tokens", stages.encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
