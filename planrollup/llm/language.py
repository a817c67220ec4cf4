"""Language identification by a small byte-level convolutional network.

Texts are cut into windows of a fixed number of UTF-8 bytes.  Filters several
bytes wide slide over each window, the strongest response of every filter is
kept (max pooling), and a softmax layer turns the responses into language
probabilities; a document's probabilities are the length-weighted mean over
all its windows.  The first layer reads one-hot bytes, so it is a table lookup
per byte and tap, and a whole batch of windows is computed at once.

The network is trained with numpy on windows of a bounded sample of labelled
documents (``per_language`` documents each, chosen by key hash).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.llm.ids import carried, restored

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOWS_AT_ONCE = 256
UNDETERMINED = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts (the last of each padded with zeros), the text each is of, and its bytes."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(int(c) * WINDOW, b"\0") for t, c in zip(texts, counts))
    of = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts)[counts > 0] - 1
    size = np.full(len(of), WINDOW, dtype=np.int64)
    size[last] -= np.array([-len(t) % WINDOW for t, c in zip(texts, counts) if c], dtype=np.int64)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), of, size


@dataclass
class ByteNetwork:
    """``taps``: for each width, a table (width, 256, filters); then a dense layer to the languages."""

    languages: list[str]
    taps: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def respond(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Pooled filter responses of each window, and where in the window each was strongest."""
        pooled, where = [], []
        for table in self.taps:
            width, span = len(table), WINDOW - len(table) + 1
            out = np.take(table[0], x[:, :span], axis=0)
            for tap in range(1, width):
                out += np.take(table[tap], x[:, tap : tap + span], axis=0)
            where.append(out.argmax(axis=1))
            pooled.append(np.take_along_axis(out, where[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(pooled, axis=1), 0), where

    def strongest(self, x: np.ndarray) -> np.ndarray:
        """As respond() without the places; what prediction needs."""
        pooled = []
        for table in self.taps:
            width, span = len(table), WINDOW - len(table) + 1
            out = np.take(table[0], x[:, :span], axis=0)
            for tap in range(1, width):
                out += np.take(table[tap], x[:, tap : tap + span], axis=0)
            pooled.append(out.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        score = pooled @ self.dense + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text; UNDETERMINED with 0 where a text has no letter."""
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        result = [(UNDETERMINED, 0.0)] * len(texts)
        if not lettered or not self.languages:
            return result
        x, of, size = windows([texts[i].encode() for i in lettered])
        total = np.zeros((len(lettered), len(self.languages)))
        for first in range(0, len(x), WINDOWS_AT_ONCE):
            part = slice(first, first + WINDOWS_AT_ONCE)
            chance = self.probabilities(self.strongest(x[part]))
            np.add.at(total, of[part], chance * size[part, None])
        total /= total.sum(axis=1, keepdims=True)
        for i, row in zip(lettered, total):
            best = int(row.argmax())
            result[i] = (self.languages[best], float(row[best]))
        return result


def train_network(
    texts: list[str], languages: list[str], steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 7
) -> ByteNetwork:
    """Fit the network on the windows of labelled texts, every language drawn equally often."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    taps = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    hidden = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        names, taps, random.normal(0, 0.1, (hidden, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    )
    if len(names) < 2:
        return net
    x, of, _ = windows([t.encode() for t in texts])
    label = np.array([names.index(n) for n in languages])[of]
    by_label = [np.flatnonzero(label == k) for k in range(len(names))]
    by_label = [rows for rows in by_label if len(rows)]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (*net.taps, net.dense, net.bias)]
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(rows, batch // len(by_label) + 1) for rows in by_label])
        xs, ys = x[chosen], label[chosen]
        pooled, where = net.respond(xs)
        error = net.probabilities(pooled)
        error[np.arange(len(ys)), ys] -= 1
        error /= len(ys)
        back = (error @ net.dense.T) * (pooled > 0)
        gradients = []
        for k, table in enumerate(net.taps):
            part, gradient = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(table)
            for tap in range(len(table)):
                seen = np.take_along_axis(xs, where[k] + tap, axis=1)
                np.add.at(gradient[tap], (seen, np.arange(FILTERS)[None, :]), part)
            gradients.append(gradient)
        gradients += [pooled.T @ error, error.sum(axis=0)]
        for value, gradient, (mean, spread) in zip((*net.taps, net.dense, net.bias), gradients, state):
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_sample(labelled: DataFrame, per_language: int = 300) -> pd.DataFrame:
    """About ``per_language`` documents (``text``, ``lang``) of every language, chosen by the hash of their key."""
    scale = 1 << 20
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    chance = F.broadcast(counts.withColumn("_share", F.lit(float(per_language * scale)) / F.col("_n")))
    return (
        labelled.join(chance, "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < F.col("_share"))
        .select("text", "lang")
        .toPandas()
    )


def with_language(documents: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)``, one row per document, from its whole text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.iloc[first : first + 512]
                found = pd.DataFrame(shared.value.predict(list(part["text"])), columns=["lang_pred", "score"])
                yield found.assign(doc=part["doc"].array)[["doc", "lang_pred", "score"]]

    texts = documents.select(carried(key), F.col(text).alias("text"))
    return restored(texts.mapInPandas(predict, "doc string, lang_pred string, score double"), documents, key)
