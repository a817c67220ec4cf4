"""Exact deduplication by an index of live text digests behind cuckoo filters.

Two texts are copies when they are equal after their ASCII white space is
deleted.  Each text is reduced to a SHA-256 digest, and copies are folded
through a cuckoo filter twice: within each partition where they are read, and
then in shards of a bounded number of digests.
The filter answers most first sights from a few 16-bit fingerprints; a
fingerprint that is present is verified against the full digest stored in the
same bucket.  Keys can be deleted again, and a filter that overflows is rebuilt
at twice the size from the stored digests.

Since partitions fold first, a digest that very many rows share reaches its
shard as a few rows per partition, and no task receives a whole group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.llm.storage import kept

WHITE_SPACE = b" \t\n\x0b\x0c\r"
DIGESTS_PER_SHARD = 200_000
SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """A set of byte-string keys: 16-bit fingerprints in two-choice buckets, full keys stored beside them.

    ``add`` returns the entry number of a key, new or known, ``find`` the
    number of a present key or -1, and ``remove`` forgets a key.
    """

    def __init__(self, buckets: int = 1024):
        self.keys: dict[int, bytes] = {}
        self.entries = 0
        self._lay_out(buckets)

    def _lay_out(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[int]] = [[] for _ in range(buckets)]

    @staticmethod
    def _print_of(key: bytes) -> int:
        return int.from_bytes(key[8:10], "little")

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = self._print_of(key)
        first = int.from_bytes(key[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 + 1)) & self.mask

    def find(self, key: bytes) -> int:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            if mark in self.prints[bucket]:
                for entry in self.content[bucket]:
                    if self.keys[entry] == key:
                        return entry
        return -1

    def add(self, key: bytes) -> int:
        entry = self.find(key)
        if entry < 0:
            entry = self.entries
            self.entries += 1
            self.keys[entry] = key
            if not self._place(entry):
                self._grow()
        return entry

    def remove(self, key: bytes) -> bool:
        entry = self.find(key)
        if entry < 0:
            return False
        for bucket in self._places(key)[1:]:
            if entry in self.content[bucket]:
                at = self.content[bucket].index(entry)
                del self.content[bucket][at], self.prints[bucket][at]
                break
        del self.keys[entry]
        return True

    def _place(self, entry: int) -> bool:
        mark, bucket, second = self._places(self.keys[entry])
        if len(self.prints[bucket]) >= SLOTS and len(self.prints[second]) < SLOTS:
            bucket = second
        for move in range(MAX_MOVES):
            self.prints[bucket].append(mark)
            self.content[bucket].append(entry)
            if len(self.prints[bucket]) <= SLOTS:
                return True
            evicted = move % SLOTS
            mark, entry = self.prints[bucket].pop(evicted), self.content[bucket].pop(evicted)
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        """Rebuild at twice the size from the stored keys, until all have a place."""
        buckets = 2 * (self.mask + 1)
        self._lay_out(buckets)
        while not all(map(self._place, self.keys)):
            buckets *= 2
            self._lay_out(buckets)


def text_digests(documents: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """``(key, row, n_chars, digest)``: code points of the original and SHA-256 of the text without white space.

    ``row`` is the named column of unique row numbers; without one, rows are
    numbered as they are read, so store the result before using it twice.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            hashes = [
                hashlib.sha256(v.as_buffer().to_pybytes().translate(None, WHITE_SPACE) if v.is_valid else b"").digest()
                for v in values.cast(pa.binary())
            ]
            chars = pc.fill_null(pc.cast(pc.utf8_length(values), pa.int64()), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), chars, pa.array(hashes, pa.binary())],
                names=["doc", "row", "n_chars", "digest"],
            )

    kind = documents.schema[key].dataType.simpleString()
    number = F.col(row) if row else F.monotonically_increasing_id()
    return (
        documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), number.alias("row"))
        .mapInArrow(digest, f"doc {kind}, row long, n_chars long, digest binary")
        .withColumnRenamed("doc", key)
    )


def _folded(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows ``(digest, keep_id, keep_row, n_chars, group_size)`` with copies folded through a cuckoo index.

    At ``most`` digests the index hands on what it holds and begins anew.
    """
    index, sizes, best = CuckooIndex(), [], []
    schema = None

    def groups() -> pa.RecordBatch:
        ids = [-number if known else None for _, known, number, _ in best]
        columns = [list(index.keys.values()), ids, [-row for *_, row in best], [chars for chars, *_ in best], sizes]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for digest, keep, row, chars, size in zip(*(column.to_pylist() for column in batch.columns)):
            rank = (chars, keep is not None, -(keep or 0), -row)
            entry = index.add(digest)
            if entry == len(best):
                best.append(rank)
                sizes.append(size)
            else:
                best[entry] = max(best[entry], rank)
                sizes[entry] += size
        if most and len(best) >= most:
            yield groups()
            index, sizes, best = CuckooIndex(), [], []
    if best:
        yield groups()


def fold_copies(digests: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(digest, keep_id, keep_row, group_size)``, one row per distinct digest.

    The row with the most code points stays, then the smallest key, then the
    smallest row number; a null key stays only where its group has no other.
    """
    rows = kept(digests)
    shards = max(1, -(-rows.count() // DIGESTS_PER_SHARD))
    columns = f"digest binary, keep_id {digests.schema[key].dataType.simpleString()}, keep_row long, n_chars long, group_size long"
    single = rows.select("digest", F.col(key).alias("keep_id"), F.col("row").alias("keep_row"), "n_chars", F.lit(1).cast("long").alias("group_size"))
    local = single.mapInArrow(lambda batches: _folded(batches, DIGESTS_PER_SHARD), columns)
    return local.repartition(shards, "digest").mapInArrow(_folded, columns).drop("n_chars")


def live_digests(changes: DataFrame) -> DataFrame:
    """The digests left after ``changes``: rows ``(digest, at, added)`` inserted or deleted in the order of ``at``.

    Adding a live digest and deleting an absent one change nothing.
    """
    shards = max(1, -(-changes.count() // DIGESTS_PER_SHARD))

    def replay(shard: pd.DataFrame) -> pd.DataFrame:
        index = CuckooIndex()
        for digest, added in shard.sort_values("at", kind="stable")[["digest", "added"]].itertuples(index=False):
            index.add(digest) if added else index.remove(digest)
        return pd.DataFrame({"digest": list(index.keys.values())}, dtype=object)

    return (
        changes.select("digest", "at", "added", F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("_shard"))
        .groupBy("_shard")
        .applyInPandas(replay, "digest binary")
    )


def copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)``, one row per document, dropped ones too.

    Exactly one row of each group is kept, also where keys are null or repeated.
    ``row`` names a column of unique row numbers, which then comes last in the result.
    Null texts count as empty and are copies of each other and of blank ones.
    An empty table gives no rows; other columns are ignored.
    """
    rows = kept(text_digests(documents, key, text, row))
    groups = fold_copies(rows, key)
    return rows.join(groups, "digest").select(
        key,
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([F.col("row").alias(row)] if row else []),
    )
