"""Quality rules: text statistics, fixed limits, and a decision list learned from labelled documents.

``text_statistics`` counts words, symbols, repeated lines and repeated passages of every text.  ``learn_rules`` grows
rules that reject low-quality documents by sequential covering: a rule is a conjunction of thresholds, grown on two
thirds of the labelled rows, pruned on the rest, and kept only if it is precise there.  ``verdict`` turns the list into
one ordered Spark conditional, so that applying it costs no Python.

Null and empty texts have no words; they fail the fixed limits.  Without usable labels no rule is learned and the fixed
limits decide alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.text import hash_words, map_texts, windows, words

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
          "n_distinct_words"]


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def count_statistics(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    data = text.encode()
    hashes = hash_words(words(data))
    triples = windows(hashes, 3)
    covered = np.zeros(len(hashes), bool)
    if len(triples):
        _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
        again = times[which] > 1
        for k in range(3):
            covered[k : k + len(again)] |= again
    lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
    return (len(hashes), len(text) - _count(data, SPACES), _count(data, SYMBOLS), len(lines) - len(set(lines)),
            int(covered.sum()), len(lines), _count(data, CAPITALS), _count(data, MARKS), len(np.unique(hashes)))


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    return map_texts(docs, text, keep, [(c, T.LongType()) for c in COUNTS], lambda: count_statistics)


def base_failed() -> Column:
    """Fixed limits: under 50 words, or more than half of the words in passages that the text repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def ratios() -> dict[str, Column]:
    """What rules may test: none depends on the length of a text."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "distinct_words": per("n_distinct_words", "n_words"),
    }


class Test(NamedTuple):
    """``feature`` above ``limit``, or at most ``limit`` if not ``above``."""

    feature: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.feature].to_numpy()
        return x > self.limit if self.above else x <= self.limit


def _covered(rule: list[Test], rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for test in rule:
        out &= test.holds(rows)
    return out


def _best_test(rows: pd.DataFrame, bad: np.ndarray, features: list[str]) -> tuple[float, Test | None]:
    """The test with the highest information gain for the bad rows among those that ``rows`` still hold."""
    before = np.log2(bad.mean())
    best, chosen = 1e-9, None
    for feature in features:
        x = rows[feature].to_numpy()
        limits = np.unique(np.quantile(x, np.linspace(0, 1, 65)))
        order = np.argsort(x, kind="stable")
        at = np.searchsorted(x[order], limits, side="right")
        low_bad = np.concatenate([[0], np.cumsum(bad[order])])[at]
        for above, hit, total in ((False, low_bad, at), (True, bad.sum() - low_bad, len(x) - at)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hit > 0, hit * (np.log2(hit / total) - before), 0.0)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, chosen = float(gain[k]), Test(feature, above, float(limits[k]))
    return best, chosen


def cover(rows: pd.DataFrame, bad: np.ndarray, features: list[str], precision: float = 0.9, max_rules: int = 16,
          max_tests: int = 4) -> list[list[Test]]:
    """Rules that pick the bad rows, in order.  Every third row only prunes and judges."""
    judge = np.arange(len(rows)) % 3 == 2
    grow_rows, grow_bad = rows[~judge], bad[~judge]
    prune_rows, prune_bad = rows[judge], bad[judge]
    rules: list[list[Test]] = []
    while len(rules) < max_rules and grow_bad.any() and prune_bad.any():
        rule: list[Test] = []
        inside = np.ones(len(grow_rows), bool)
        while len(rule) < max_tests and not grow_bad[inside].all():
            _, test = _best_test(grow_rows[inside], grow_bad[inside], features)
            if test is None:
                break
            rule.append(test)
            inside &= test.holds(grow_rows)

        def worth(n: int) -> float:
            hit = _covered(rule[:n], prune_rows)
            return (2 * prune_bad[hit].sum() - hit.sum()) / max(1, hit.sum())

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        hit = _covered(rule, prune_rows)
        if not hit.any() or prune_bad[hit].mean() < precision:
            break
        rules.append(rule)
        left = ~_covered(rule, grow_rows)
        grow_rows, grow_bad = grow_rows[left], grow_bad[left]
        prune_rows, prune_bad = prune_rows[~hit], prune_bad[~hit]
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                max_labelled: int = 20_000) -> list[list[Test]]:
    """Learn from at most ``max_labelled`` labelled rows, those with the smallest hash of their key.

    Rows that fail the fixed limits teach nothing more.  Needs the columns of ``text_statistics``.
    """
    labelled = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
                .join(statistics, key).where(~base_failed()).withColumn("_order", F.xxhash64(key)))
    # The quantile leaves a little more than the rows wanted, so that tasks don't each send that many to be sorted.
    share = 1.1 * max_labelled / max(1, labelled.count())
    if share < 1 and labelled.where(F.col("_order") <= int((share - 0.5) * 2**64)).count() >= max_labelled:
        labelled = labelled.where(F.col("_order") <= int((share - 0.5) * 2**64))
    sample = (labelled.orderBy("_order", key, "_label").limit(max_labelled)
              .select("_label", *[c.alias(n) for n, c in ratios().items()]).toPandas())
    return cover(sample, sample["_label"].to_numpy() == 0, list(ratios())) if len(sample) else []


def verdict(rules: list[list[Test]]) -> Column:
    """True for documents to keep: the first rule that holds rejects, and without one the document stays."""
    features = ratios()
    out = None
    for rule in rules:
        holds = F.lit(True)
        for test in rule:
            x = features[test.feature]
            holds = holds & (x > test.limit if test.above else x <= test.limit)
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)
