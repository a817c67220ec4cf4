"""Document quality by ordinal regression on graded ratings.

A cumulative-link model gives every document one score, the sum of the weights
of the features that occur in it, and cuts the score at ordered thresholds:
P(grade <= k) = sigmoid(threshold_k - score).  All grades share the weights, so
a few thousand ratings suffice.  Features are hashed words, their first letters
(which inflected and compound forms share) and the shares of symbols, capitals
and immediate repeats; a word counts once however often it occurs.

Ratings are fitted on a bounded sample (``max_ratings``, least hash of the key
first) on the driver; every document is then scored where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

#: Hashed feature space; the last SHAPES numbers are shares of text shapes in tenths.
FEATURES = 1 << 18
SHAPES = 64
#: Features seen in fewer rated documents get no weight.
LEAST_DOCUMENTS = 4
#: Features that a greater share of the rated documents has get none either; they tell no grades apart.
MOST_SHARE = 0.3
WORDS_KEPT = 800_000
STEM_LETTERS = 4
LETTERS = re.compile(r"[^\W\d_]+")
GRADES = ("toxic", "poor", "good")


class Words:
    """Feature numbers of each word as written, remembered between documents."""

    def __init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, written: str) -> None:
        words = [word.lower() for word in LETTERS.findall(written)] or [written]
        parts = chain.from_iterable((word, f"^{word[:STEM_LETTERS]}") for word in words)
        self.known[written] = tuple(xxh32_intdigest(part) % (FEATURES - SHAPES) for part in parts)

    def features(self, text: str | None) -> np.ndarray:
        """Distinct feature numbers of a text; a null or empty text has only its (empty) shapes."""
        parts = (text or "").split()
        distinct = set(parts)
        try:
            numbers = set(chain.from_iterable(map(self.known.__getitem__, distinct)))
        except KeyError:
            if len(self.known) + len(distinct) > WORDS_KEPT:
                self.known.clear()
            for word in distinct.difference(self.known):
                self._learn(word)
            numbers = set(chain.from_iterable(map(self.known.__getitem__, distinct)))
        total = max(1, len(parts))
        symbols = sum(map((text or "").count, "|%$#&*!<>{}=~^")) / total
        capitals = sum(map(str.isupper, distinct)) / max(1, len(distinct))
        repeats = sum(map(str.__eq__, parts, parts[1:])) / total
        shares = [min(10, int(10 * s)) for s in (symbols, capitals, repeats)]
        numbers.update(FEATURES - SHAPES + 16 * i + s for i, s in enumerate(shares))
        return np.fromiter(numbers, dtype=np.int64, count=len(numbers))


@dataclass
class OrdinalModel:
    """Shared feature weights and ascending thresholds, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))


def fit_ordinal(
    features: list[np.ndarray], grades: np.ndarray, steps: int = 250, rate: float = 20.0, sparsity: float = 0.0005
) -> OrdinalModel:
    """Maximum-likelihood weights and thresholds under an L1 penalty, by proximal gradient steps with momentum.

    The penalty leaves weight only on features that many documents of a grade
    share, so chance words of the rated documents do not count.  Rare grades
    weigh more than their number.  Grades count from 0.
    """
    levels = int(grades.max()) if len(grades) else 0
    if levels == 0:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.zeros(1))
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate(features)
    documents = np.bincount(flat, minlength=FEATURES)[flat]
    common = (documents >= LEAST_DOCUMENTS) & (documents <= MOST_SHARE * len(grades))
    rows, (used, flat) = rows[common], np.unique(flat[common], return_inverse=True)
    share = np.bincount(grades, minlength=levels + 1) / len(grades)
    importance = 1 / np.sqrt(share[grades])
    importance /= importance.sum()
    weights, pull = np.zeros(len(used)), np.zeros(len(used))
    thresholds = np.arange(levels, dtype=np.float64) - levels / 2
    cut_pull, cut_spread = np.zeros(levels), np.zeros(levels)
    each, zero = np.arange(len(grades)), np.zeros((len(grades), 1))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights=weights[flat], minlength=len(grades))
        below = 1 / (1 + np.exp(-np.clip(thresholds - score[:, None], -60, 60)))
        upto = np.concatenate([zero, below, zero + 1], axis=1)
        slope = np.concatenate([zero, below * (1 - below), zero], axis=1)
        weight = importance / np.maximum(upto[each, grades + 1] - upto[each, grades], 1e-9)
        by_score = weight * (slope[each, grades + 1] - slope[each, grades])
        by_cut = np.array([(weight * slope[:, k + 1]) @ ((grades == k + 1) * 1.0 - (grades == k)) for k in range(levels)])
        pull += 0.1 * (np.bincount(flat, weights=by_score[rows], minlength=len(used)) - pull)
        weights -= rate * pull / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        cut_pull += 0.1 * (by_cut - cut_pull)
        cut_spread += 0.01 * (by_cut**2 - cut_spread)
        thresholds -= 0.05 * cut_pull / (1 - 0.9**step) / (np.sqrt(cut_spread / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    out = np.zeros(FEATURES, dtype=np.float32)
    out[used] = weights
    return OrdinalModel(out, thresholds)


def train_quality(documents: DataFrame, labels: DataFrame, max_ratings: int = 8_000) -> OrdinalModel:
    """The model of GRADES fitted on rated documents; ratings without any value are left out.

    A toxic document is graded lowest whatever its quality.  Without ratings
    every document gets the same middling score.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = (
        labels.select("doc_id", grade.alias("grade"))
        .where("grade is not null and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_ratings)
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            features = [words.features(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "features": features})

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(rated), "doc_id")
        .select("grade", "text")
        .mapInPandas(read, "grade int, features binary")
        .toPandas()
    )
    features = [np.frombuffer(f, dtype=np.int32).astype(np.int64) for f in rows["features"]]
    return fit_ordinal(features, rows["grade"].to_numpy(dtype=np.int64))


def with_quality(documents: DataFrame, model: OrdinalModel, text: str = "text", column: str = "rating") -> DataFrame:
    """The documents with a struct ``column``: ``expected_grade``, ``p_not_toxic`` and ``p_good``.

    Every row is kept; null and empty texts are scored by their shapes alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_not_toxic double, p_good double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, fitted = Words(), shared.value
        for batch in batches:
            score = np.array([fitted.weights[words.features(t)].sum() for t in batch], dtype=np.float64)
            tails = fitted.tails(score)
            yield pd.DataFrame(
                {"expected_grade": tails.sum(axis=1), "p_not_toxic": tails[:, 0], "p_good": tails[:, -1]}
            )

    return documents.withColumn(column, rate(F.col(text)))
