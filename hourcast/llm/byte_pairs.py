"""Encode texts to byte-level BPE tokens with a local rank file, and decode tokens back to bytes.

The split pattern never matches across a letter, digit or underscore that is followed by a space or line break.  Long
texts are therefore encoded in pieces cut at such places, with the same tokens as in one go.  A text without such a
place is encoded whole.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourcast.llm.text import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(r"(?<=\w)(?=[ \n])")


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int) -> Iterator[str]:
    """The text in parts of ``size`` characters or a little more, cut where no match of the pattern can be."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(coder: tiktoken.Encoding, text: str, size: int = 100_000) -> np.ndarray:
    parts = [coder.encode_ordinary(part) for part in pieces(text, size)]
    return np.concatenate([np.array(p, np.int32) for p in parts])


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``ids``, the tokens of the whole text.  ``ranks`` is the path of the rank file."""
    content = read_small_file(ranks)

    def prepare():
        coder = encoding(content)
        return lambda t: (encode_text(coder, t),)

    return map_texts(docs, text, keep, [("ids", T.ArrayType(T.IntegerType(), False))], prepare)


def decode_ids(tokens: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes of the tokens; bytes, because tokens may end inside a character."""
    content = read_small_file(ranks)
    schema = T.StructType([f for f in tokens.schema if f.name != decoded] + [T.StructField(decoded, T.BinaryType())])
    kept = tokens.select(*schema.names[:-1])
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or encoding(content)
            out = [coder.decode_bytes(x.as_py()) if x.is_valid else None for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=schema.names)

    return kept.mapInArrow(run, schema)


def read_small_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
