"""Removing passages that an earlier document already holds, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  The strings are found by sorting suffixes, but only
of text that can repeat:

1. Documents are packed into slabs of a few megabytes, stored compressed.
2. Every string of LENGTH bytes has an anchor, the substring of ANCHOR bytes with
   the least hash.  Equal strings have equal anchors, and neighbouring strings
   mostly share theirs, so one anchor stands for a run of them.  Anchors that
   occur in one document only cannot belong to a repeated string.
3. For the other anchors, the runs of text around them go to the bucket of the
   anchor.  Each bucket sorts its suffixes by difference cover and compares
   neighbours: those equal in LENGTH bytes form a group, and the group's
   smallest document keeps the string.
4. The strings to remove return to their slabs, where their union is cut out.

An anchor with very many runs, such as a line that differs by date and name in
each document, would fill one bucket.  Its runs are cut into their single
strings, and each string goes to the bucket of its own hash, where it still meets
all its equals.

A slab sends equal runs once, for its smallest document; its other documents lose
them at once.  A passage that a third of the corpus shares thus reaches its
bucket once per slab, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.llm.storage import kept
from planrollup.llm.suffixes import suffix_ranks

LENGTH = 50
ANCHOR = 20
SLAB_BYTES = 2_000_000
#: Corpus bytes for each bucket of anchors and of runs.
BYTES_PER_BUCKET = 8_000_000
#: Bytes of runs sorted at once inside a bucket.
SORTED_AT_ONCE = 400_000
#: Runs with one anchor, over all slabs, from which they are dealt string by string.
MANY_RUNS = 20_000
#: Stands for a null id: such a document comes after all others and is never a source.
LAST = np.iinfo(np.int64).max
RUN = np.dtype([("mark", "<u4"), ("doc", "<i8"), ("place", "<u4"), ("at", "<u4"), ("strings", "<u4")])
CUT = np.dtype([("place", "<u4"), ("at", "<u4"), ("strings", "<u4")])


def _slabs(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``(slab, ids, sizes, bytes)``: documents in ascending order of id, their UTF-8 bytes joined."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, total = [], 0
            for doc, value in zip(batch["doc"].array, batch["text"]):
                data = (value or "").encode()
                if rows and total + len(data) > SLAB_BYTES:
                    yield packed(rows)
                    rows, total = [], 0
                rows.append((LAST if pd.isna(doc) else int(doc), data))
                total += len(data)
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple[int, bytes]]) -> pd.DataFrame:
        rows.sort(key=lambda x: x[0])
        ids = np.array([i for i, _ in rows], dtype="<i8").tobytes()
        sizes = np.array([len(t) for _, t in rows], dtype="<i8").tobytes()
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(t for _, t in rows))
        return pd.DataFrame([(ids, sizes, data)], columns=["ids", "sizes", "bytes"])

    slabs = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInPandas(
        pack, "ids binary, sizes binary, bytes binary"
    )
    return slabs.withColumn("slab", F.monotonically_increasing_id())


class Slab:
    """An unpacked slab with the anchor of every string of LENGTH bytes."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes):
        self.ids = np.frombuffer(ids, dtype="<i8")
        self.sizes = np.frombuffer(sizes, dtype="<i8")
        self.data = zstandard.ZstdDecompressor().decompress(data)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self._find_runs()

    def _find_runs(self) -> None:
        """Runs of strings with one anchor: ``at``, ``strings`` (how many), ``mark`` (anchor hash), ``place`` (document)."""
        inside = np.maximum(self.sizes - LENGTH + 1, 0)
        if not inside.any():
            self.at = self.strings = self.place = np.zeros(0, dtype=np.int64)
            self.mark = np.zeros(0, dtype=np.uint64)
            return
        words = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        grams = len(self.data) - ANCHOR + 1
        least = np.zeros(grams, dtype=np.uint64)
        for step in [*range(0, ANCHOR - 8, 8), ANCHOR - 8]:
            least ^= words[step : step + grams]
            least *= np.uint64(0x9E3779B97F4A7C15)
            least ^= least >> np.uint64(32)
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        width, span = 1, LENGTH - ANCHOR + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - span + width], least[span - width :])
        fits = np.zeros(len(self.data) + 1, dtype=np.int8)
        np.add.at(fits, self.starts[:-1][inside > 0], 1)
        np.add.at(fits, (self.starts[:-1] + inside)[inside > 0], -1)
        fits = np.cumsum(fits, dtype=np.int8)[: len(least)] > 0
        new = np.concatenate([[True], (least[1:] != least[:-1]) | ~fits[:-1]])
        new[self.starts[:-1][inside > 0]] = True
        at = np.flatnonzero(new & fits)
        ends = np.flatnonzero(np.concatenate([(new | ~fits)[1:], [True]]) & fits)
        self.at, self.strings, self.mark = at, ends - at + 1, least[at]
        self.place = np.searchsorted(self.starts, at, side="right") - 1

    def bucket(self, buckets: int) -> np.ndarray:
        return (self.mark >> np.uint64(32)) % np.uint64(buckets)

    def short_mark(self) -> np.ndarray:
        return (self.mark & np.uint64(0xFFFFFFFF)).astype("<u4")


def string_marks(data: bytes, at: np.ndarray) -> np.ndarray:
    """64-bit hash of the LENGTH bytes that start at each place."""
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    mixed = np.zeros(len(at), dtype=np.uint64)
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        mixed = (mixed ^ words[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _anchors_elsewhere(slabs: DataFrame, buckets: int) -> DataFrame:
    """``(slab, bucket, marks, runs)``: the anchors of each slab that other slabs have too, and their runs in all slabs."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                slab = Slab(row.ids, row.sizes, row.bytes)
                bucket, mark = slab.bucket(buckets), slab.short_mark()
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = [p for p in np.split(order, cuts) if len(p)]
                counted = [np.unique(mark[p], return_counts=True) for p in parts]
                yield pd.DataFrame(
                    [(row.slab, int(bucket[p[0]]), m.tobytes(), n.astype("<u4").tobytes()) for p, (m, n) in zip(parts, counted)],
                    columns=["slab", "bucket", "marks", "runs"],
                )

    def common(rows: pd.DataFrame) -> pd.DataFrame:
        marks = [np.frombuffer(m, dtype="<u4") for m in rows["marks"]]
        every = np.concatenate(marks)
        order = np.argsort(every, kind="stable")
        every, runs = every[order], np.frombuffer(b"".join(rows["runs"]), dtype="<u4")[order]
        firsts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        several = np.diff(np.append(firsts, len(every))) > 1
        shared = every[firsts][several]
        total = np.minimum(np.add.reduceat(runs.astype(np.int64), firsts)[several], MANY_RUNS).astype("<u4")
        mine = [np.intersect1d(m, shared, assume_unique=True) for m in marks]
        return rows.assign(marks=[m.tobytes() for m in mine], runs=[total[np.searchsorted(shared, m)].tobytes() for m in mine])

    return (
        slabs.mapInPandas(send, "slab long, bucket int, marks binary, runs binary")
        .groupBy("bucket")
        .applyInPandas(common, "slab long, bucket int, marks binary, runs binary")
        .where(F.octet_length("marks") > 0)
    )


def _runs_to_compare(
    slab: Slab, shared: dict[int, tuple[np.ndarray, np.ndarray]], buckets: int
) -> tuple[dict, np.ndarray]:
    """Runs to send by bucket, and the strings that the slab's own documents already repeat.

    ``shared`` has for each bucket the anchors that other slabs have too, in ascending order, and their runs in all slabs.
    """
    bucket, mark = slab.bucket(buckets), slab.short_mark()
    order = np.lexsort((slab.place, slab.mark))
    same = slab.mark[order][1:] == slab.mark[order][:-1]
    local = same & (slab.place[order][1:] != slab.place[order][:-1])
    repeated = np.unique(slab.mark[order][1:][local])
    active = np.isin(slab.mark, repeated)
    crowded = np.zeros(len(mark), dtype=bool)
    for number, (marks, runs) in shared.items():
        mine = np.flatnonzero(bucket == number)
        active[mine[np.isin(mark[mine], marks)]] = True
        crowded[mine[np.isin(mark[mine], marks[runs >= MANY_RUNS])]] = True
    first: dict[bytes, int] = {}
    sent, cuts = [], []
    chosen = np.flatnonzero(active)
    runs = zip(chosen.tolist(), slab.at[chosen].tolist(), slab.strings[chosen].tolist(), slab.place[chosen].tolist())
    for run, at, strings, place in runs:
        doc = int(slab.ids[place])
        if first.setdefault(slab.data[at : at + strings + LENGTH - 1], doc) < doc:
            cuts.append((place, at - slab.starts[place], strings))
        else:
            sent.append(run)
    sent = np.array(sent, dtype=np.int64)
    split, sent = sent[crowded[sent]], sent[~crowded[sent]]
    at, strings, place, bucket, mark = slab.at[sent], slab.strings[sent], slab.place[sent], bucket[sent], mark[sent]
    if len(split):
        many = slab.strings[split]
        alone = np.repeat(slab.at[split] - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner = np.repeat(slab.place[split], many)
        left = []
        for i, (begin, mine) in enumerate(zip(alone.tolist(), owner.tolist())):
            doc = int(slab.ids[mine])
            if first.setdefault(slab.data[begin : begin + LENGTH], doc) < doc:
                cuts.append((mine, begin - slab.starts[mine], 1))
            else:
                left.append(i)
        alone, owner = alone[left], owner[left]
        marks = string_marks(slab.data, alone)
        at, place = np.concatenate([at, alone]), np.concatenate([place, owner])
        strings = np.concatenate([strings, np.ones(len(alone), dtype=np.int64)])
        bucket = np.concatenate([bucket, (marks >> np.uint64(32)) % np.uint64(buckets)])
        mark = np.concatenate([mark, (marks & np.uint64(0xFFFFFFFF)).astype("<u4")])
    out = {}
    for number in np.unique(bucket):
        mine = np.flatnonzero(bucket == number)
        rows = np.empty(len(mine), dtype=RUN)
        rows["mark"], rows["place"], rows["strings"] = mark[mine], place[mine], strings[mine]
        rows["doc"], rows["at"] = slab.ids[place[mine]], at[mine] - slab.starts[place[mine]]
        text = b"".join([slab.data[a : a + n + LENGTH - 1] for a, n in zip(at[mine].tolist(), strings[mine].tolist())])
        out[int(number)] = rows, text
    return out, np.array(cuts, dtype=CUT)


def first_holders(runs: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of each run, in order, its run and the smallest document among all runs that hold it."""
    text = b"\0".join(runs) + b"\0"
    strings = np.array([len(r) - LENGTH + 1 for r in runs], dtype=np.int64)
    begins = np.cumsum([0, *(len(r) + 1 for r in runs[:-1])])
    owner = np.repeat(np.arange(len(runs)), strings)
    firsts = np.cumsum(strings) - strings
    at = begins[owner] + np.arange(len(owner)) - firsts[owner]
    ranks = suffix_ranks(np.frombuffer(text, dtype=np.uint8).astype(np.int64) + 1, LENGTH)
    order = np.argsort(ranks[at], kind="stable")
    words = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    equal = np.ones(max(0, len(order) - 1), dtype=bool)
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        word = words[at[order] + step]
        equal &= word[1:] == word[:-1]
    group = np.cumsum(np.concatenate([[0], ~equal]))
    least = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(np.concatenate([[True], ~equal])))
    found = np.empty(len(order), dtype=np.int64)
    found[order] = least[group]
    return owner, found


def _repeated_runs(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each slab of a bucket the strings that a smaller document of another slab (or the same) holds."""
    headers = [np.frombuffer(h, dtype=RUN) for h in rows["runs"]]
    every = np.concatenate(headers)
    slab = np.repeat(np.arange(len(headers)), [len(h) for h in headers])
    unpack = zstandard.ZstdDecompressor()
    texts: list[bytes] = []
    for header, packed in zip(headers, rows["bytes"]):
        data, ends = unpack.decompress(packed), np.cumsum(header["strings"].astype(np.int64) + LENGTH - 1)
        texts.extend([data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())])
    order = np.argsort(every["mark"], kind="stable")
    cuts, of = [], []
    distinct: dict[bytes, int] = {}
    kinds: list[int] = []
    size, first = 0, 0
    marks = every["mark"][order]
    for at, i in enumerate(order.tolist()):
        if size > SORTED_AT_ONCE and marks[at] != marks[at - 1]:
            members = order[first:at]
            chosen, found = _cuts(every[members], np.array(kinds), list(distinct))
            of.append(slab[members[chosen]])
            cuts.append(found)
            distinct, kinds, size, first = {}, [], 0, at
        kind = distinct.setdefault(texts[i], len(distinct))
        if kind == len(distinct) - 1:
            size += len(texts[i])
        kinds.append(kind)
    members = order[first:]
    chosen, found = _cuts(every[members], np.array(kinds), list(distinct))
    of, cuts = np.concatenate([*of, slab[members[chosen]]]), np.concatenate([*cuts, found])
    for number in np.unique(of):
        yield int(rows["slab"].iloc[number]), cuts[of == number]


def _cuts(members: np.ndarray, kinds: np.ndarray, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Strings of the members (each the run of its kind) that a smaller document holds: member numbers and cuts."""
    least = np.full(len(runs), LAST)
    np.minimum.at(least, kinds, members["doc"])
    owner, holder = first_holders(runs, least)
    gone = holder < least[owner]
    edge = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
    starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
    ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]])))
    stretches = np.bincount(owner[starts], minlength=len(runs))
    begin = np.cumsum(stretches) - stretches
    offset = starts - np.searchsorted(owner, owner[starts])

    later = members["doc"] > least[kinds]
    whole = np.flatnonzero(later)
    part = np.flatnonzero(~later & (stretches[kinds] > 0))
    many = stretches[kinds[part]]
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    stretch = np.repeat(begin[kinds[part]], many) + step
    part = np.repeat(part, many)
    chosen = np.concatenate([whole, part])
    cuts = np.empty(len(chosen), dtype=CUT)
    cuts["place"] = members["place"][chosen]
    cuts["at"] = members["at"][chosen] + np.concatenate([np.zeros(len(whole), np.int64), offset[stretch]])
    cuts["strings"] = np.concatenate([members["strings"][whole], (ends - starts + 1)[stretch]])
    return chosen, cuts


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)``: what is left of each document, as UTF-8 bytes.

    ``n_spans`` counts maximal removed stretches.  Null texts count as empty,
    documents shorter than LENGTH stay whole, and an empty table stays empty.
    Rows with equal ids never remove each other's text; a row without id comes
    after all others.  Cuts may fall inside a multi-byte character.
    """
    slabs = kept(_slabs(documents, key, text))
    total = slabs.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = max(8, -(-3 * total // BYTES_PER_BUCKET))
    shared = _anchors_elsewhere(slabs, buckets).groupBy("slab").agg(F.collect_list(F.struct("bucket", "marks", "runs")).alias("shared"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for row in batch.itertuples(index=False):
                slab = Slab(row.ids, row.sizes, row.bytes)
                found = row.shared if row.shared is not None else []
                marks = {s["bucket"]: tuple(np.frombuffer(s[c], dtype="<u4") for c in ("marks", "runs")) for s in found}
                sent, cuts = _runs_to_compare(slab, marks, buckets)
                rows = [(row.slab, b, runs.tobytes(), pack.compress(data), b"") for b, (runs, data) in sent.items()]
                rows.append((row.slab, row.slab % buckets, b"", b"", cuts.tobytes()))
                yield pd.DataFrame(rows, columns=["slab", "bucket", "runs", "bytes", "cuts"])

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["cuts"].str.len() > 0]
        sent = rows[rows["runs"].str.len() > 0]
        found = [(slab, cuts.tobytes()) for slab, cuts in _repeated_runs(sent)] if len(sent) else []
        return pd.DataFrame([*zip(known["slab"], known["cuts"]), *found], columns=["slab", "cuts"])

    cuts = (
        slabs.join(shared, "slab", "left")
        .mapInPandas(compare, "slab long, bucket long, runs binary, bytes binary, cuts binary")
        .groupBy("bucket")
        .applyInPandas(resolve, "slab long, cuts binary")
        .groupBy("slab")
        .agg(F.collect_list("cuts").alias("cuts"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame(
                    list(_rest(row.ids, row.sizes, row.bytes, row.cuts)),
                    columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
                ).astype({"doc": "Int64"})

    return (
        slabs.join(cuts, "slab", "left")
        .mapInPandas(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("doc", key)
    )


def _rest(ids: bytes, sizes: bytes, packed: bytes, cuts: list[bytes] | None) -> Iterator[tuple]:
    """Each document of a slab without its cuts."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    sizes = np.frombuffer(sizes, dtype="<i8")
    starts = np.concatenate([[0], np.cumsum(sizes)])
    gone = np.zeros(len(data) + 1, dtype=np.int32)
    if cuts is not None:
        found = np.frombuffer(b"".join(cuts), dtype=CUT)
        begin = starts[found["place"]] + found["at"]
        np.add.at(gone, begin, 1)
        np.add.at(gone, begin + found["strings"] + LENGTH - 1, -1)
    gone = np.cumsum(gone)[:-1] > 0
    for place, doc in enumerate(np.frombuffer(ids, dtype="<i8").tolist()):
        part = slice(starts[place], starts[place + 1])
        mask = gone[part]
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum())
        yield None if doc == LAST else doc, len(mask), int(mask.sum()), spans, data[part][~mask].tobytes()

