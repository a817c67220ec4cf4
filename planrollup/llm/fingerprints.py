"""Near-duplicate documents by SimHash fingerprints, joined on Golay codewords.

A document's 64-bit fingerprint has each bit set that more than half of its
shingle hashes have set.  Fingerprints at most three bits apart are linked, and
the links' connected components are the groups of near-duplicates.

Finding the links needs no all-pairs comparison.  A fingerprint is cut into
three segments of 21 or 22 bits.  When two fingerprints differ in at most three
bits, two of the three segments differ in at most one bit each.  The perfect
binary Golay code decodes every 23-bit word to the one codeword within three
bits; a segment of even parity takes just its codeword's index as a key, one of
odd parity those of all its one-bit neighbours.  Segments one bit apart have
different parity and thus always share a key.  Fingerprints that share keys in
two segments meet in a bucket, where their true distance is checked.

Only distinct fingerprints enter, so exact copies weigh nothing.  A bucket
gives a spanning forest of its links, not all pairs: each reached fingerprint is
compared only with those not reached yet, which few are in a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from planrollup.llm.components import least_reachable
from planrollup.llm.ids import carried, restored
from planrollup.llm.storage import kept

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASHES_AT_ONCE = 50_000
#: Low bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
#: Buckets up to this size are compared pair by pair, all of them at once.
SMALL_BUCKET = 8


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint of the lower-cased text's word shingles, repeats included; 0 without words."""
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = list(map(len, parts))
    starts = [0, *accumulate(n + 1 for n in lengths)]
    width = min(words, len(parts))
    spans = zip(starts, (s - 1 for s in starts[width:]))
    counts, total = np.zeros(64, dtype=np.int64), len(parts) - width + 1
    for _ in range(0, total, HASHES_AT_ONCE):
        hashes = b"".join([xxh64_digest(joined[a:b], seed) for a, b in islice(spans, HASHES_AT_ONCE)])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``(key, fingerprint)``, one row per document."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    texts = documents.select(carried(key), F.col(text).alias("text"))
    return restored(texts.mapInPandas(mark, "doc string, fingerprint long"), documents, key)


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the single bits, and the correctable error pattern of every remainder."""
    remainders = []
    for bit in range(23):
        word = 1 << bit
        for top in range(22, 10, -1):
            if word >> top & 1:
                word ^= GENERATOR << (top - 11)
        remainders.append(word)
    errors = np.zeros(2048, dtype=np.int64)
    for i in range(23):
        errors[remainders[i]] = 1 << i
        for j in range(i):
            errors[remainders[i] ^ remainders[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[remainders[i] ^ remainders[j] ^ remainders[k]] = 1 << i | 1 << j | 1 << k
    return np.array(remainders, dtype=np.int64), errors


def codeword_indexes(segment: np.ndarray, width: int) -> np.ndarray:
    """Keys of each segment, one row each, padded with -1; see the module's rule for parity."""
    single, errors = _golay()
    rest = np.zeros(len(segment), dtype=np.int64)
    for bit in range(width):
        rest ^= np.where(segment >> bit & 1, single[bit], 0)
    own = (segment ^ errors[rest]) >> 11
    around = [(segment ^ (1 << bit) ^ errors[rest ^ single[bit]]) >> 11 for bit in range(width)]
    keys = np.sort(np.stack([own, *around], axis=1), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    even = np.bitwise_count(segment) % 2 == 0
    keys[even] = -1
    keys[even, 0] = own[even]
    return keys


def bucket_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` for every pair of segments and every pair of their codeword indexes."""
    unsigned = values.astype(np.int64).view(np.uint64)
    keys = []
    for low, width in SEGMENTS:
        segment = (unsigned >> np.uint64(low)) & np.uint64((1 << width) - 1)
        keys.append(codeword_indexes(segment.astype(np.int64), width))
    rows, out = [], []
    for pair, (one, two) in enumerate(((0, 1), (0, 2), (1, 2))):
        left_row, left = np.nonzero(keys[one] >= 0)
        right_count = (keys[two] >= 0).sum(axis=1)
        right_row, right = np.nonzero(keys[two] >= 0)
        first = np.concatenate([[0], np.cumsum(right_count)])[:-1]
        many = right_count[left_row]
        row = np.repeat(left_row, many)
        step = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        at = first[row] + step
        low_key = keys[two][right_row[at], right[at]]
        high_key = np.repeat(keys[one][left_row, left], many)
        rows.append(row)
        out.append(pair << 24 | high_key << 12 | low_key)
    return np.concatenate(rows), np.concatenate(out)


def forest(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``bits`` of each other, directly or in steps; one fewer than each tree's nodes."""
    unreached = np.arange(len(values))
    left, right, waiting = [], [], []
    while len(unreached):
        if not waiting:
            waiting.append(int(unreached[0]))
            unreached = unreached[1:]
        node = waiting.pop()
        near = np.bitwise_count(values[unreached] ^ values[node]) <= bits
        if near.any():
            found = unreached[near]
            left.append(np.full(len(found), node))
            right.append(found)
            waiting.extend(found.tolist())
            unreached = unreached[~near]
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def links_in_buckets(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray, bits: int) -> pd.DataFrame:
    """Links ``(a, b)`` of nodes in whole buckets; keys come sorted."""
    values = values.view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    size_of = np.repeat(sizes, sizes)
    a, b = [], []
    for step in range(1, SMALL_BUCKET):
        same = (keys[step:] == keys[:-step]) & (size_of[step:] <= SMALL_BUCKET)
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= bits]
        a.append(nodes[at])
        b.append(nodes[at + step])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        one, two = forest(values[start : start + size], bits)
        a.append(nodes[start + one])
        b.append(nodes[start + two])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()


def near_links(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``distinct`` (``fingerprint``, ``node``) that join all near fingerprints."""
    if bits > 3:
        raise ValueError("three segments find fingerprints up to 3 bits apart")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, nodes = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            row, key = bucket_keys(values)
            yield pd.DataFrame({"key": key, "fingerprint": values[row], "node": nodes[row]})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield joined(pd.concat([*waiting, batch.iloc[:whole]]))
                waiting = []
            waiting.append(batch.iloc[whole:])
        if waiting:
            yield joined(pd.concat(waiting))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        columns = (rows[c].to_numpy() for c in ("key", "fingerprint", "node"))
        return links_in_buckets(*columns, bits)

    return (
        distinct.select("fingerprint", "node")
        .mapInPandas(spread, "key long, fingerprint long, node long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """``(key, fingerprint, component_id)``, one row per document.

    ``component_id`` is the smallest key reachable over fingerprints at most
    ``bits`` apart, the document's own included.  Null and blank texts have
    fingerprint 0 and are linked like any other.  A null key belongs to its
    fingerprint's group but never names it.
    """
    marked = kept(fingerprints(documents, key, text, words))
    distinct = kept(marked.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")))
    components = least_reachable(near_links(distinct.where("node is not null"), bits))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
