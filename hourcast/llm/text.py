"""Shared steps of the jobs that read whole texts in Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.  Words are
compared by 64-bit hashes, so two different words count as equal with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of text whose results are sent on together.
PIECE = 2_000_000
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text (``bytes.split`` cuts at exactly the six characters named above)."""
    return text.split()


def hash_words(found: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(33))) * _MULTIPLIER
    return x ^ (x >> np.uint64(33))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n]
    for k in range(1, size):
        out = scramble(out * _ODD + hashes[k : k + n])
    return out


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], fields: Sequence[tuple[str, T.DataType]],
              prepare: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Columns ``keep`` and, for each text, the values that a function returns for it.

    ``prepare`` runs once per task and returns the function; a null text is passed as an empty one.  Other columns are
    not read, so their names can't clash with the results.
    """
    given = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    schema = T.StructType([given.schema[k] for k in keep] + [T.StructField(n, t) for n, t in fields])
    types = [to_arrow_type(t) for _, t in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = None
        for batch in batches:
            of_text = of_text or prepare()
            texts, start, size, rows = batch.column(len(keep)), 0, 0, []
            for k in range(len(texts)):
                text = texts[k].as_py()
                rows.append(of_text(text))
                size += len(text)
                if size >= PIECE or k == len(texts) - 1:  # results leave in pieces, so that few wait in memory
                    kept = batch.slice(start, len(rows)).columns[: len(keep)]
                    made = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                    yield pa.RecordBatch.from_arrays([*kept, *made], names=names)
                    start, size, rows = k + 1, 0, []

    return given.mapInArrow(run, schema)


def remainder(doc_id: str, modulus: int):
    """crc32 of the identifier written as text, modulo ``modulus``: fixed folds for held-out rows."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus
