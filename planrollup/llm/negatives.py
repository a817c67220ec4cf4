"""Hard negatives: rows close to an anchor but under another label, for contrastive training.

Vectors are cut to whole numbers, so scores are exact integers.  Each vector also
has a chain of one-bit codes: it is rotated, the signs are kept as bits together
with the vector's alignment with them, and what the signs miss is rotated and
coded again.  Counting bits then estimates a score, and by Cauchy-Schwarz the true
score lies no further away than the two lengths that the codes left over allow.
Only rows whose interval reaches the asked scores are scored exactly, so no row
that belongs to the answer is lost.

Rows and anchors are packed into blocks of bounded size, and every block of
anchors is compared with every block of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.llm.storage import measured

SCALE = 256
#: One-bit codes per vector; each leaves about 0.6 of the length that the one before left.
CODES = 4
#: Bits to which an anchor's components are rounded for counting.
PLANES = 8
ROWS_AT_ONCE = 4096
ANCHORS_AT_ONCE = 1024
ROTATION_SEED = 11
#: Products of whole numbers up to this size can be added for 2**20 components in 64 bits.
LARGEST = 2**21


@lru_cache(maxsize=4)
def rotations(size: int) -> list[np.ndarray]:
    """One fixed random rotation for each code, computed once per worker."""
    source = np.random.default_rng(ROTATION_SEED)
    return [np.linalg.qr(source.standard_normal((size, size)))[0] for _ in range(CODES)]


@dataclass
class Codes:
    """Codes of many vectors: ``bits`` (code, vector, word), ``aligned`` (code, vector) and what is ``left`` of each length."""

    bits: np.ndarray
    aligned: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        rest = vectors.astype(np.float64)
        bits, aligned = [], []
        for turn in rotations(vectors.shape[1]):
            rest = rest @ turn
            up = rest >= 0
            bits.append(np.packbits(up, axis=1, bitorder="little").view("<u8"))
            along = np.abs(rest).mean(axis=1)
            aligned.append(along)
            rest = rest - np.where(up, along[:, None], -along[:, None])
        return cls(np.array(bits), np.array(aligned), np.linalg.norm(rest, axis=1))

    def estimates(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated score of each of the rows with the anchor, and how far the true score may be from it."""
        rest = anchor.astype(np.float64)
        length = np.linalg.norm(rest)
        score = np.zeros(len(rows))
        apart = self.left[rows] * length
        for turn, bits, aligned in zip(rotations(len(anchor)), self.bits[:, rows], self.aligned[:, rows]):
            rest = rest @ turn
            low = rest.min()
            step = max((rest.max() - low) / (2**PLANES - 1), 1e-300)
            steps = np.rint((rest - low) / step).astype(np.int64)
            missed = np.abs(rest - low - step * steps).sum()
            counted = low * np.bitwise_count(bits).sum(axis=1)
            for plane in range(PLANES):
                mask = np.packbits((steps >> plane) & 1 == 1, bitorder="little").view("<u8")
                counted = counted + step * 2**plane * np.bitwise_count(bits & mask).sum(axis=1)
            score += aligned * (2 * counted - (low + step * steps).sum())
            apart += aligned * missed
        return score, apart * (1 + 1e-9) + 1e-6 * (1 + length)


@dataclass
class Block:
    """Rows compared at once: ``vectors`` are whole numbers, padded with zeros to full words of bits."""

    number: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @classmethod
    def of(cls, row) -> Block:
        ids, left = np.frombuffer(row.ids, dtype="<i8"), np.frombuffer(row.left, dtype="<f8")
        bits = np.frombuffer(row.bits, dtype="<u8").reshape(CODES, len(ids), -1)
        codes = Codes(bits, np.frombuffer(row.aligned, dtype="<f8").reshape(CODES, -1), left)
        vectors = np.frombuffer(row.vectors, dtype="<i4").reshape(len(ids), -1)
        return cls(row.block, ids, np.frombuffer(row.labels, dtype="<i8"), vectors, codes)

    def fitted(self, vector: bytes) -> np.ndarray:
        """An anchor's vector in this block's length; components that one side lacks count as zero."""
        anchor = np.zeros(self.vectors.shape[1], dtype=np.int64)
        given = np.frombuffer(vector, dtype="<i4")[: len(anchor)]
        anchor[: len(given)] = given
        return anchor

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows].astype(np.int64) @ anchor

    def first(self, rows: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Places in ``rows`` of the highest scores, ties by smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:most]


def packed_rows(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Blocks of coded rows.  Rows with a null id, label, vector or component, or one that is not finite, are left out."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first : first + ROWS_AT_ONCE]
                sizes = part["vector"].str.len().to_numpy()
                whole = np.zeros((len(part), max(64, -(-sizes.max() // 64) * 64)), dtype=np.float64)
                whole[np.arange(whole.shape[1]) < sizes[:, None]] = np.concatenate(part["vector"].to_list())
                whole = np.floor(SCALE * whole)
                if np.abs(whole).max() > LARGEST:
                    raise ValueError(f"vector components must stay within {LARGEST // SCALE}")
                codes = Codes.of(whole)
                columns = [part["id"].to_numpy("<i8"), part["label"].to_numpy("<i8"), whole.astype("<i4")]
                columns += [codes.bits, codes.aligned, codes.left]
                yield pd.DataFrame(
                    [[c.tobytes() for c in columns]], columns=["ids", "labels", "vectors", "bits", "aligned", "left"]
                )

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    schema = "ids binary, labels binary, vectors binary, bits binary, aligned binary, left binary"
    return rows.mapInPandas(pack, schema).withColumn("block", F.monotonically_increasing_id())


def _anchors(blocks: DataFrame, every: int) -> DataFrame:
    """``(block, place, anchor_id, label, vector)``: rows whose id is divisible by ``every``."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels = np.frombuffer(row.ids, dtype="<i8"), np.frombuffer(row.labels, dtype="<i8")
                vectors = np.frombuffer(row.vectors, dtype="<i4").reshape(len(ids), -1)
                chosen = np.flatnonzero(ids % every == 0)
                yield pd.DataFrame(
                    {
                        "block": row.block,
                        "place": chosen,
                        "anchor_id": ids[chosen],
                        "label": labels[chosen],
                        "vector": [v.tobytes() for v in vectors[chosen]],
                    }
                )

    schema = "block long, place long, anchor_id long, label long, vector binary"
    return blocks.select("block", "ids", "labels", "vectors").mapInPandas(choose, schema)


def _compared(blocks: DataFrame, anchors: DataFrame, count: int, search, schema: str) -> DataFrame:
    """What ``search(block, anchor)`` yields for every block and anchor, anchors being sent in groups of bounded size."""
    groups = -(-count // ANCHORS_AT_ONCE) or 1
    group = F.pmod(F.xxhash64("block", "place"), F.lit(groups))
    gathered = anchors.groupBy(group.alias("group")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block.of(row)
                found = [line for anchor in row.anchors for line in search(block, anchor)]
                yield pd.DataFrame(found, columns=names)

    return blocks.crossJoin(gathered.select("anchors")).mapInPandas(compare, schema)


def _nearest_alike(most: int):
    """A search for the rows under the anchor's label that score highest."""

    def search(block: Block, anchor: dict) -> Iterator[tuple]:
        alike = block.labels == anchor["label"]
        if block.number == anchor["block"]:
            alike[anchor["place"]] = False
        rows = np.flatnonzero(alike)
        vector = block.fitted(anchor["vector"])
        score, apart = block.codes.estimates(vector, rows)
        if len(rows) > most:
            likely = np.argpartition(-score, most - 1)[:most]
            rows = rows[score + apart >= block.scores(vector, rows[likely]).min()]
        exact = block.scores(vector, rows)
        for i in block.first(rows, exact, most).tolist():
            yield anchor["block"], anchor["place"], int(block.ids[rows[i]]), int(exact[i])

    return search


def _nearest_others(most: int, least_percent: int, most_percent: int):
    """A search for the rows under other labels that score highest within the band below each positive's score."""

    def search(block: Block, anchor: dict) -> Iterator[tuple]:
        rows = np.flatnonzero(block.labels != anchor["label"])
        vector = block.fitted(anchor["vector"])
        score, apart = block.codes.estimates(vector, rows)
        for positive in anchor["positives"]:
            low, high = -(-least_percent * positive["score"] // 100), most_percent * positive["score"] // 100
            sure = np.flatnonzero((score + apart <= high) & (score - apart >= low))
            floor = low
            if len(sure) > most:
                likely = sure[np.argpartition(-score[sure], most - 1)[:most]]
                floor = block.scores(vector, rows[likely]).min()
            near = rows[(score + apart >= floor) & (score - apart <= high)]
            exact = block.scores(vector, near)
            inside = (exact >= low) & (exact <= high)
            near, exact = near[inside], exact[inside]
            for i in block.first(near, exact, most).tolist():
                yield anchor["block"], anchor["place"], positive["rank"], int(block.ids[near[i]]), int(exact[i])

    return search


def hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor and positive.

    Components x count as floor(SCALE * x), and a score is the inner product of
    two rows.  Anchors are the rows whose id is divisible by ``every``; their
    positives are the other rows of the same label with the highest scores.  The
    negatives are the highest-scoring rows of other labels whose score is
    ``least_percent`` to ``most_percent`` of the positive's; ties go to the
    smaller id.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part.  Repeated rows each take part.  Vectors of unequal length are
    compared as if the shorter ended in zeros.  An empty table has no negatives.
    """
    blocks = measured(packed_rows(vectors, key, vector, label), "coded-vectors")
    anchors = measured(_anchors(blocks, every), "anchors")
    count = anchors.count()
    same = ["block", "place"]
    alike = _compared(blocks, anchors, count, _nearest_alike(positives), "block long, place long, id long, score long")
    order = Window.partitionBy(same).orderBy(F.desc("score"), "id")
    best = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = best.groupBy(same).agg(F.collect_list(F.struct("rank", "id", "score")).alias("positives"))
    paired = measured(anchors.join(chosen, same), "positives")

    others = _compared(
        blocks,
        paired,
        count,
        _nearest_others(negatives, least_percent, most_percent),
        "block long, place long, positive long, id long, score long",
    )
    order = Window.partitionBy(*same, "positive").orderBy(F.desc("score"), "id")
    ranked = others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    known = paired.select(*same, "anchor_id", F.inline("positives").alias("positive", "positive_id", "positive_score"))
    return ranked.join(known, [*same, "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
