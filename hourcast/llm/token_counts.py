"""Exact token counts at every prefix of a text, so that truncation and budgets need no second encoding.

The vocabulary drops white space and never merges across it.  So the count at a word's end is the count at the end of
the word before, plus the tokens of that word alone: one step of a running table over the text.  The table holds every
word's end.  For a prefix that ends inside a word, only that word is encoded (``cut``).

Words repeat, so a Python worker encodes each word with the library once and remembers its count for all its tasks.
Letters never merge with the marks after them, so forms of a word with different marks or capitals share one encoding.

Null and empty texts have an empty table and 0 tokens.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Sequence
from itertools import islice
from types import ModuleType

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hourcast.llm.text import ASCII_LOWER, map_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Letters whose small form is one letter again, then marks.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!,.:;?]*)")
#: Longer words are encoded each time, so that memory stays bounded.
LONGEST = 64


class WordCounter:
    """Tokens of single words.  At most ``remembered`` words stay in memory; forgotten ones are encoded again."""

    def __init__(self, tokenizer: Tokenizer, remembered: int = 1_000_000):
        self.tokenizer, self.remembered = tokenizer, remembered
        self.words: dict[bytes, int] = {}
        self.parts: dict[str, int] = {"": 0}
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _learn_parts(self, parts: list[str], at_once: int = 100) -> None:
        """Encode many parts as one text and tell them apart by the tokens that end a word."""
        some = [parts[k : k + at_once] for k in range(0, len(parts), at_once)]
        for each, found in zip(some, self._encoded([" ".join(x) for x in some])):
            ends = np.flatnonzero(self.ends[found.ids])
            counts = np.diff(ends, prepend=-1).tolist() if len(ends) == len(each) else map(len, self._encoded(each))
            self.parts.update(zip(each, counts))

    def _learn(self, new: list[bytes]) -> None:
        split, whole = {}, []
        for word in new:
            plain = PLAIN.fullmatch(word.decode())
            if plain:
                split[word] = plain[1].lower(), plain[2]
            else:
                whole.append(word)
        self._learn_parts(list({part for both in split.values() for part in both}.difference(self.parts)))
        self.words.update((word, self.parts[a] + self.parts[b]) for word, (a, b) in split.items())
        self.words.update(zip(whole, map(len, self._encoded([w.decode() for w in whole]))))

    def __call__(self, found: list[bytes]) -> np.ndarray:
        new = set(found).difference(self.words)
        if len(self.words) + len(new) > self.remembered:
            self.words.clear()
            self.parts = {"": 0}
            new = set(found)
        if new:
            self._learn(list(new))
        counts = np.fromiter(map(self.words.__getitem__, found), np.int64, len(found))
        for word in new:
            if len(word) > LONGEST:
                del self.words[word]
        return counts


def prefix_table(text: str, count: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """Tokens from the start of the text to the end of each of its words.

    The vocabulary ignores case, so ASCII letters are put in lower case, unless the text may hold a special string.
    """
    data = text.encode()
    return np.cumsum(count(words(data if b"<|" in data else data.translate(ASCII_LOWER))))


def cut(text: str, budget: int, table: np.ndarray, tokenizer: Tokenizer) -> int:
    """Characters of the text that its first ``budget`` tokens cover.  Encodes at most one word."""
    if not len(table) or table[-1] <= budget:
        return len(text)
    k = int(np.searchsorted(table, budget, side="right"))
    left = budget - (int(table[k - 1]) if k else 0)
    if not left and not k:
        return 0
    word = next(islice(WORD.finditer(text), k if left else k - 1, None))
    return word.start() + tokenizer.encode(word[0], add_special_tokens=False).offsets[left - 1][1] if left else word.end()


def worker_counter(content: str) -> WordCounter:
    """The counter of a vocabulary, kept as long as the Python worker lives, whichever task asks for it."""
    kept = sys.modules.setdefault("hourcast_worker_memory", ModuleType("hourcast_worker_memory")).__dict__
    if kept.get("vocabulary") != content:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        kept.update(vocabulary=content, counter=WordCounter(tokenizer))
    return kept["counter"]


def read_vocabulary(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as f:
        return f.read()


def token_prefixes(docs: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``n_bytes`` (UTF-8) and ``token_ends``: tokens up to the end of word 1, 2, ...

    ``vocabulary`` is the path of a tokenizers file that drops white space and ignores case.
    """
    content = read_vocabulary(vocabulary)

    def prepare():
        count = worker_counter(content)
        return lambda t: (len(t.encode()), prefix_table(t, count))

    fields = [("n_bytes", T.LongType()), ("token_ends", T.ArrayType(T.LongType(), False))]
    return map_texts(docs, text, keep, fields, prepare)


def n_tokens(token_ends: str = "token_ends") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(F.col(token_ends), F.lit(-1)), F.lit(0).cast("long"))


def truncated(docs: DataFrame, vocabulary: str, budget: int, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``text``, the part that the first ``budget`` tokens cover, and ``n_tokens`` of the whole text."""
    content = read_vocabulary(vocabulary)

    def prepare():
        count = worker_counter(content)

        def shortened(t: str) -> tuple[str, int]:
            table = prefix_table(t, count)
            return t[: cut(t, budget, table, count.tokenizer)], int(table[-1]) if len(table) else 0

        return shortened

    return map_texts(docs, text, keep, [("text", T.StringType()), ("n_tokens", T.LongType())], prepare)
