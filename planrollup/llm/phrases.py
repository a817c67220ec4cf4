"""Collocations: phrases whose words occur together far more often than apart.

The corpus is turned once into a stored relation of word occurrences, sorted by
place; a gap in the places parts the pieces between punctuation marks.  Phrases
grow word by word: the occurrences of the frequent phrases of one length are
merged with the words at the next place, the longer phrases are counted over the
whole corpus, and only occurrences of frequent ones are extended again.

Occurrences are stored per language in slabs, as whole arrays.  What is frequent
reaches them as a filter of bounded size that never misses a frequent phrase.
What it lets through by chance is counted like the rest and falls to the exact
threshold, so a filter that is too small for a huge corpus costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from planrollup.llm.storage import measured

LONGEST = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one that holds at least this many hundredths of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Bytes of text in one slab; a longer document has a slab of its own.
SLAB_BYTES = 2_000_000
#: Bits of the filter for each frequent phrase, and the most it may take (64 MB).
BITS_EACH = 16
MOST_BITS = 2**29
#: Counted phrases handed to Spark at once.
ROWS_AT_ONCE = 50_000
UNKNOWN = "und"

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def occurrences(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, and for each occurrence its word and place; neighbours in a piece have neighbouring places."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    kind = _KIND[data]
    inside = kind == _WORD
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return [], np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    ).dictionary_encode()
    breaks = np.cumsum(kind == _BREAK)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.concatenate([[0], np.diff(breaks) > 0]))
    return words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int32), place


def _relation(documents: DataFrame, text: str, lang: str) -> DataFrame:
    """``(lang, size, words, ids, word, place)``: sorted occurrences of one language; ``ids`` are hashes of language and word."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                waiting: list[bytes] = []
                size = 0
                for value in rows["text"]:
                    data = value.encode()
                    if waiting and size + len(data) > SLAB_BYTES:
                        yield slab(language, waiting, pack)
                        waiting, size = [], 0
                    waiting.append(data)
                    size += len(data)
                yield slab(language, waiting, pack)

    def slab(language: str, texts: list[bytes], pack) -> pd.DataFrame:
        words, word, place = occurrences(b"\n".join(texts))
        start = language.encode() + b"\0"
        ids = np.array([xxh64_intdigest(start + w) for w in words], dtype="<u8")
        return pd.DataFrame(
            [(language, len(word), words, ids.tobytes(), pack(word.astype("<i4").tobytes()), pack(np.diff(place, prepend=0).astype("<u1").tobytes()))],
            columns=["lang", "size", "words", "ids", "word", "place"],
        )

    named = documents.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    return named.where(F.col("text") != "").mapInPandas(
        split, "lang string, size long, words array<binary>, ids binary, word binary, place binary"
    )


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of each phrase with a word after it."""
    mixed = phrase * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


class PhraseFilter:
    """One bit per hash: every phrase put in is found again, others only by chance."""

    def __init__(self, bits: int):
        self.bits = np.uint64(bits - 1)
        self.cells = np.zeros(bits // 64, dtype=np.uint64)

    @classmethod
    def of(cls, frequent: DataFrame) -> PhraseFilter:
        """The filter of a stored table of phrases; executors build it, and its cells are bounded by MOST_BITS."""
        bits = min(MOST_BITS, 1 << max(10, (BITS_EACH * frequent.count()).bit_length()))
        found = cls(bits)

        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                phrase, *words = np.array(batch["ids"].tolist(), dtype="<i8").T.view("<u8")
                for word in words:
                    phrase = _extended(phrase, word)
                slot = phrase & found.bits
                yield pd.DataFrame(
                    {"cell": (slot >> np.uint64(6)).astype("<i8"), "bits": (np.uint64(1) << (slot & np.uint64(63))).view("<i8")}
                )

        filled = frequent.select("ids").mapInPandas(cells, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits"))
        rows = filled.toPandas()
        found.cells[rows["cell"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view("<u8")
        return found

    def has(self, phrase: np.ndarray) -> np.ndarray:
        slot = phrase & self.bits
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def grown(word: np.ndarray, place: np.ndarray, filters: list[PhraseFilter]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Occurrences of phrases one word longer than the longest filter's: their hashes, and their words by position.

    ``filters`` hold the frequent phrases of one word, of two, and so on.
    """
    frequent = filters[0].has(word)
    word, place = word[frequent], place[frequent]
    phrase, start, words = word, place, [word]
    for length in range(2, len(filters) + 2):
        following = np.searchsorted(place, start + length - 1)
        met = np.append(place, -1)[following] == start + length - 1
        start, following = start[met], following[met]
        words = [w[met] for w in words] + [word[following]]
        phrase = _extended(phrase[met], words[-1])
        if length <= len(filters):
            frequent = filters[length - 1].has(phrase)
            phrase, start, words = phrase[frequent], start[frequent], [w[frequent] for w in words]
    return phrase, words


def _frequent_words(relation: DataFrame, least: int) -> DataFrame:
    """``(lang, word, ids, a)``: words with at least so many occurrences."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.itertuples(index=False):
                a = np.bincount(np.frombuffer(unpack(row.word), dtype="<i4"), minlength=len(row.words))
                yield pd.DataFrame({"lang": row.lang, "word": row.words, "id": np.frombuffer(row.ids, dtype="<i8"), "a": a})

    counted = relation.mapInPandas(count, "lang string, word binary, id long, a long").groupBy("lang", "word", "id").agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= least).select("lang", F.col("word").cast("string").alias("word"), F.array("id").alias("ids"), "a")


def _frequent_phrases(relation: DataFrame, filters: list[PhraseFilter], least: int) -> DataFrame:
    """``(ids, a)``: phrases one word longer than the longest filter's, with at least so many occurrences."""
    shared = relation.sparkSession.sparkContext.broadcast(filters)
    names = [f"w{i}" for i in range(len(filters) + 1)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.itertuples(index=False):
                word = np.frombuffer(row.ids, dtype="<u8")[np.frombuffer(unpack(row.word), dtype="<i4")]
                place = np.cumsum(np.frombuffer(unpack(row.place), dtype="<u1"), dtype=np.int64)
                phrase, words = grown(word, place, shared.value)
                _, first, a = np.unique(phrase, return_index=True, return_counts=True)
                for at in range(0, len(first), ROWS_AT_ONCE):
                    part = slice(at, at + ROWS_AT_ONCE)
                    yield pd.DataFrame({name: w[first[part]].view("<i8") for name, w in zip(names, words)} | {"a": a[part]})

    schema = ", ".join(f"{name} long" for name in [*names, "a"])
    counted = relation.select("ids", "word", "place").mapInPandas(count, schema).groupBy(names).agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= least).select(F.array(names).alias("ids"), "a")


def _exact(value: Column) -> Column:
    """For products that may pass 64 bits."""
    return value.cast("decimal(28,0)")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``(ids, a, score, l, r)``: each phrase of two or more words, judged where its parts hold together least."""
    length = F.size("ids")
    cut = phrases.where(length > 1).select("ids", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    parts = cut.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, length - F.col("k")).alias("right"))
    left = phrases.select(F.col("ids").alias("left"), F.col("a").alias("l"))
    right = phrases.select(F.col("ids").alias("right"), F.col("a").alias("r"))
    score = F.expr(f"cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = parts.join(left, "left").join(right, "right").withColumn("score", score)
    return scored.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "cut.score", "cut.l", "cut.r")


def _absorbing(phrases: DataFrame) -> DataFrame:
    """``(ids, longer)``: for each phrase inside longer ones the count of the most frequent of these."""
    inside = F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), length ->"
        " transform(sequence(1, size(ids) - length + 1), first -> slice(ids, first, length))))"
    )
    return phrases.where(F.size("ids") > 2).select(F.explode(inside).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))


def collocations(
    documents: DataFrame, top: int, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase of 2 to ``longest`` words occurs ``a`` times, at least ``least``;
    ``n`` counts all words of its language.  It scores SCORE_SCALE * a / (l + r),
    rounded down, where l and r count its two parts at the cut that scores least.
    Phrases that mostly occur inside one longer phrase are left out.  Ties go to
    the more frequent phrase, then by UTF-8 bytes.

    Null texts count as empty, a null language as UNKNOWN, repeated rows count
    each time, and an empty table has no phrases.  Words are told apart by
    64-bit hashes.
    """
    relation = measured(_relation(documents, text, lang), "word-occurrences")
    words = measured(_frequent_words(relation, least), "frequent-words")
    levels, filters = [words.select("ids", "a")], []
    while len(levels) < longest:
        filters.append(PhraseFilter.of(levels[-1]))
        levels.append(measured(_frequent_phrases(relation, filters, least), "frequent-phrases"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionAll(level)

    own = _weakest_cuts(phrases).join(_absorbing(phrases), "ids", "left")
    own = own.where(F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * ABSORBED_PERCENT))
    spelt = (
        own.select("ids", F.posexplode("ids").alias("at", "id"))
        .join(words.select(F.col("ids")[0].alias("id"), "lang", "word"), "id")
        .groupBy("ids")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("ids", "lang", F.array_join("words.word", " ").alias("phrase"))
    )
    sizes = relation.groupBy("lang").agg(F.sum("size").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        own.join(spelt, "ids")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
