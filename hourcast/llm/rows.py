"""Numbers and column names for rows whose own columns may hold anything."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import shared_dir


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and the name of that column.

    The rows are written to the shared folder and read again, so that the numbers stay the same.
    """
    row = free_name(docs, "_row")
    folder = f"{shared_dir(docs.sparkSession)}/numbered/{uuid.uuid4().hex}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), row
