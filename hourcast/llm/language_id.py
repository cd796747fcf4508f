"""Language identification in two steps: first the language family, then the language within it.

Both steps use one-versus-one linear support vector machines on hashed letter trigrams of the whole text.  Each machine
is fitted by its own task on a bounded sample.  Texts that are null or have no letter are ``und`` with score 0, and so
is every text if nothing was learned.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.text import ASCII_LOWER, map_texts

DIMENSIONS = 4096
UNKNOWN = "und"
#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


class Machine(NamedTuple):
    """Separates two classes: a positive margin votes for ``first``."""

    first: str
    second: str
    weights: np.ndarray


class Model(NamedTuple):
    languages: dict[str, list[str]]
    machines: list[Machine]


def trigrams(text: str, block: int = 1 << 20) -> np.ndarray | None:
    """Unit vector of hashed byte trigrams, ASCII letters in lower case; None without letters."""
    if not any(map(str.isalpha, text)):
        return None
    data = np.frombuffer(b" %b " % text.encode().translate(ASCII_LOWER), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data) - 2, block):
        d = data[start : start + block + 2].astype(np.uint32)
        code = (d[:-2] << np.uint32(16)) | (d[1:-1] << np.uint32(8)) | d[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Squared-hinge linear SVM by accelerated gradient steps; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - (ridge * ahead - 2 * x.T @ (share * y * slack)) / (ridge + 4)
        w, ahead = after, after + k / (k + 3) * (after - w)
    return w


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          per_language: int = 400) -> Model:
    """Fit on at most ``per_language`` documents of each language, those with the smallest hash of their key."""
    first = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    chosen = (docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(key, language)
              .withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= per_language)
              .select(key, F.col(language).alias("_language")).distinct())
    vectors = map_texts(docs.select(key, text, F.col(language).alias("_language")).join(F.broadcast(chosen), [key, "_language"]),
                        text, ["_language"], [("x", T.ArrayType(T.FloatType()))], lambda: lambda t: (trigrams(t),))
    known = sorted(r[0] for r in docs.select(language).where(F.col(language).isNotNull()).distinct().collect())
    members: dict[str, list[str]] = {}
    for name in known:
        members.setdefault(family(name), []).append(name)
    problems = [(a, b, x, 1.0 if x in members[a] else -1.0) for a, b in combinations(members, 2)
                for x in members[a] + members[b]]
    problems += [(a, b, x, 1.0 if x == a else -1.0) for group in members.values() for a, b in combinations(group, 2)
                 for x in (a, b)]
    if not problems:
        return Model(members, [])

    def fitted(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["y", "order"])
        w = fit_machine(np.stack(rows["x"]), rows["y"].to_numpy())
        return pd.DataFrame({"first": [pair[0]], "second": [pair[1]], "weights": [w.tolist()]})

    pairs = docs.sparkSession.createDataFrame(problems, "first string, second string, _language string, y double")
    found = (vectors.where(F.col("x").isNotNull()).withColumn("order", F.xxhash64("x"))
             .join(F.broadcast(pairs), "_language").groupBy("first", "second")
             .applyInPandas(fitted, "first string, second string, weights array<double>").collect())
    return Model(members, [Machine(r.first, r.second, np.array(r.weights, np.float32)) for r in
                           sorted(found, key=lambda r: (r.first, r.second))])


def identify(model: Model, text: str) -> tuple[str, float]:
    """The language of a text and how sure the closest of the winner's decisions was, 0 to 1."""
    x = trigrams(text)
    if x is None or not model.languages:
        return UNKNOWN, 0.0
    margins = {(m.first, m.second): float(m.weights[:-1] @ x + m.weights[-1]) for m in model.machines}

    def winner(names: list[str]) -> tuple[str, float]:
        against = {a: [m if p[0] == a else -m for p, m in margins.items() if a in p and p[0] in names and p[1] in names]
                   for a in names}
        best = max(names, key=lambda a: (sum(m > 0 for m in against[a]), sum(against[a])))
        return best, min(against[best], default=np.inf)

    of_family, sure = winner(list(model.languages))
    name, surer = winner(model.languages[of_family])
    return name, float(1 / (1 + np.exp(-3 * min(sure, surer, 10))))


def predict(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score``."""
    return map_texts(docs, text, keep, [("lang_pred", T.StringType()), ("score", T.DoubleType())],
                     lambda: lambda t: identify(model, t))
