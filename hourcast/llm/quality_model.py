"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

The n-grams are words, word pairs, and the same over word forms (the classes of a word's first and last two
characters), so that unseen words still carry their shape.  A word that repeats the one before it makes a pair of its
own.  A text's features are the shares of its n-grams, and its score is one sparse dot product.

Null and empty texts have no n-grams; their score is that of the intercept.  Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.text import hash_words, map_texts, scramble, windows, words

DIMENSIONS = 1 << 18
#: Lower-case letters become x, capitals X, digits 9 and all non-ASCII bytes u; other characters stay.
FORMS = bytes(120 if 97 <= b < 123 else 88 if 65 <= b < 91 else 57 if 48 <= b < 58 else 117 if b > 127 else b
              for b in range(256))
SCALE = 20.0


def n_grams(text: str) -> np.ndarray:
    """Hashed positions of all n-grams of a text, repeats included."""
    data = text.encode()
    plain = hash_words(words(data))
    forms = hash_words([w[:1] + w[-2:] for w in words(data.translate(FORMS))]) ^ np.uint64(1)
    pairs = np.where(plain[1:] == plain[:-1], np.uint64(2), windows(plain, 2))
    return (scramble(np.concatenate([plain, pairs, forms, windows(forms, 2)])) % np.uint64(DIMENSIONS)).astype(np.int32)


class FollowTheLeader:
    """Per-coordinate FTRL-proximal state of a logistic regression."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.002, l2: float = 0.002):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(DIMENSIONS + 1)
        self.n = np.zeros(DIMENSIONS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def fit(examples: list[tuple[np.ndarray, int]], passes: int = 4) -> np.ndarray:
    """Weights of the dimensions and, last, the intercept."""
    prepared = []
    for grams, label in examples:
        at, times = np.unique(grams, return_counts=True)
        prepared.append((np.append(at, DIMENSIONS), np.append(SCALE * times / max(1, len(grams)), 1.0), label))
    model = FollowTheLeader()
    for _ in range(passes):
        for at, x, label in prepared:
            model.learn(at, x, label)
    return model.weights()


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_labelled: int = 8_000) -> np.ndarray:
    """Fit on at most ``max_labelled`` labelled documents, those with the smallest hash of their key.

    The bound makes the sample small enough to broadcast and to fit in one task, which returns the weights.
    """
    sample = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key, "_label").limit(max_labelled))
    chosen = docs.select(key, text).join(F.broadcast(sample), key)
    grams = map_texts(chosen, text, [key, "_label"], [("grams", T.ArrayType(T.IntegerType(), False))],
                      lambda: lambda t: (n_grams(t),))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(g, y) for rows in batches for g, y in zip(rows["grams"], rows["_label"])]
        w = fit(examples)
        at = np.flatnonzero(w)
        yield pd.DataFrame({"at": at, "weight": w[at]})

    ordered = grams.repartition(1).sortWithinPartitions(F.xxhash64(key), key, "_label", F.hash("grams"))
    found = ordered.select("grams", "_label").mapInPandas(fitted, "at long, weight double").toPandas()
    weights = np.zeros(DIMENSIONS + 1, np.float32)
    weights[found["at"].to_numpy(int)] = found["weight"]
    return weights


def score_text(weights: np.ndarray, text: str) -> float:
    grams = n_grams(text)
    dot = float(weights[-1]) + (SCALE * float(weights[grams].mean(dtype=float)) if len(grams) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(dot, -35, 35))))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score``: how likely the text is a good one, 0 to 1."""
    return map_texts(docs, text, keep, [("score", T.DoubleType())], lambda: lambda t: (score_text(weights, t),))


def good(limit: float = 0.3) -> Column:
    return (F.col("score") >= limit).cast("int")
