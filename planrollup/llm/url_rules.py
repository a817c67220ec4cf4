"""Allow and block rules for URLs, kept as Bloom filter cascades.

A rule names a host and a path prefix, and fits every URL of that host or a
subdomain whose path starts with the prefix.  The keys that could match a URL
are few: each suffix of its host with each path prefix of a length that some
rule has.  All such keys of the corpus are the universe of a cascade:

* the first filter holds the listed keys; universe keys that it lets through by
  mistake go into the second filter, listed keys that pass the second by
  mistake into the third, and so on until a level makes no mistake;
* a key is listed exactly if the first level that turns it away is an even one
  (or it passes all of an odd number of levels).

So every URL of the corpus is judged exactly, without a join, from a few bits
per listed key.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.llm.storage import kept

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Greatest size of one level, 4 MB; a longer list belongs in several cascades.
MAX_BITS = 1 << 25
MAX_LEVELS = 60


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words as text, and how many hashes read it."""

    words: str
    bits: int
    hashes: int
    salt: int

    def positions(self, key: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(key, F.lit(self.salt * 100 + i)), F.lit(self.bits)) for i in range(self.hashes)
        ]

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in self.positions(key):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            hit = hit & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return hit


def build_level(keys: DataFrame, count: int, share: float, salt: int) -> Level:
    """A filter of ``count`` keys (column ``key``) that lets about ``share`` of other keys through."""
    bits = 64 * max(1, math.ceil(count * -math.log(share) / math.log(2) ** 2 / 64))
    if bits > MAX_BITS:
        raise ValueError(f"{count} keys need {bits} bits; split the list, a level holds {MAX_BITS}")
    empty = Level("", bits, max(1, round(-math.log2(share))), salt)
    at = F.explode(F.array(*empty.positions(F.col("key")))).alias("at")
    rows = (
        keys.select(at)
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("value"))
        .collect()
    )
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["value"]
    return Level(",".join(map(str, words)), bits, empty.hashes, salt)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell listed keys from all other keys of the universe (both with a column ``key``)."""
    listed = kept(listed.select("key").where("key is not null").distinct())
    others = universe.select("key").where("key is not null").join(F.broadcast(listed), "key", "left_anti").distinct()
    inside, outside = listed, kept(others)
    sizes = inside.count(), outside.count()
    levels: list[Level] = []
    while sizes[0]:
        first_share = min(0.5, sizes[0] / max(1, sizes[1]) / math.sqrt(2))
        level = build_level(inside, sizes[0], 0.5 if levels else first_share, len(levels))
        levels.append(level)
        if len(levels) > MAX_LEVELS:
            raise RuntimeError("the cascade does not end; are keys listed that hash alike?")
        mistaken = kept(outside.where(level.passes(F.col("key"))))
        inside, outside, sizes = mistaken, inside, (mistaken.count(), sizes[0])
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Exact for keys of the universe the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].passes(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, SMALL), F.regexp_extract(text, pattern, 2)


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every ``host suffix + path prefix`` that a rule with one of those path lengths could have."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.filter(
        F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
        lambda p: p.isNotNull(),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def longest_listed(keys: Column, levels: list[Level], verdict: str) -> Column:
    """``(size, rule, verdict)`` of the longest of the keys that the cascade lists; null if it lists none."""
    listed = F.filter(keys, lambda k: is_listed(levels, k))
    return F.array_max(
        F.transform(
            listed, lambda k: F.struct(F.char_length(k).alias("size"), k.alias("rule"), F.lit(verdict).alias("verdict"))
        )
    )


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict)``, one row per page; the longest fitting rule decides.

    A URL that no rule fits is allowed, with a null rule; so are null URLs and
    texts that are no URL.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    parted = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    lengths = sorted({len(r.path) for r in rules}) or [1]
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    starts = parted.select("host", F.substring("path", 1, max(lengths)).alias("path")).distinct()
    universe = kept(starts.select(F.explode(keys).alias("key")).distinct())
    cascades = {
        verdict: build_cascade(
            spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string"), universe
        )
        for verdict in sorted({r.verdict for r in rules})
    }
    fitting = F.array(*[longest_listed(F.col("_keys"), levels, verdict) for verdict, levels in cascades.items()])
    best = F.array_max(fitting) if rules else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return (
        parted.withColumn("_keys", keys)
        .withColumn("_best", best)
        .select(
            key,
            "host",
            "path",
            F.col("_best.rule").alias("rule"),
            F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"),
        )
    )
