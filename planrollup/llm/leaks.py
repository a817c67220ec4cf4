"""Benchmark items found inside documents, exactly or with a few edits.

Every item-sized window is a candidate that starts a word, or starts where a
substring shared with an item places the item's beginning; the latter finds items
in text without spaces between words.  A CGK random walk reads the window: at each step it writes the current byte and moves on or stays
by a random bit that depends on the step and the byte.  Windows a few edits
apart then agree on most steps, so edit distance becomes Hamming distance, and
repeated samples of a few steps each (bit-sampling LSH) find the items that a
window may hold.  Each find is verified by exact edit distance.

Windows that cannot reach the edit limit are skipped first: an item with at
most k edits still shares a known number of seed-long substrings with the
window (q-gram lemma), and those are looked up for all bytes at once.

Case and the kind and amount of white space do not count, in any script.  Items
come as a bounded query set: blocks of ``ITEMS_PER_BLOCK`` items are sent to the
documents one after the other, however many items there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEMS_PER_BLOCK = 20_000
#: Bytes of a seed; shorter items are found only as they are, as whole words.
SEED = 13
#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 16
WALKS, TABLES, SAMPLED_STEPS = 4, 16, 5
#: Keys of those WALKS * TABLES that a window and an item must share.
LEAST_KEYS = 2
#: Size of the table that rules most seeds out before they are looked up whole.
SEED_BITS = 22
HINT = np.uint64(64 - SEED_BITS)
BYTES_AT_ONCE = 4_000_000
SEEDS_AT_ONCE = 10_000

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("first_byte", T.LongType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("edits", T.IntegerType()),
        ]
    )
)


def plain(text: str) -> bytes:
    """UTF-8 bytes of the text without case, each run of white space (or zero characters) as one space, none at the ends."""
    return " ".join(text.replace("\0", " ").casefold().split()).encode()


def original_span(text: str, start: int, size: int) -> tuple[int, int]:
    """First byte and number of bytes, in the UTF-8 text, of the characters behind a part of its plain form."""

    def plain_bytes(characters: int) -> int:
        return len(plain(text[:characters]))

    lengths = range(len(text) + 1)
    first = bisect_right(lengths, start, key=plain_bytes) - 1
    last = bisect_left(lengths, start + size, key=plain_bytes)
    return len(text[:first].encode()), len(text[first:last].encode())


def edits_allowed(length: int) -> int:
    """Edits an item of so many bytes may have; few enough that one seed must stay whole."""
    return min(length // BYTES_PER_EDIT, (length - SEED) // SEED)


def seed_marks(data: bytes) -> np.ndarray:
    """64-bit hash of the seed that starts at each byte."""
    if len(data) < SEED:
        return np.zeros(0, dtype=np.uint64)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    mixed = words[: len(data) - SEED + 1] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= words[SEED - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x165667B19E3779F9)
    return mixed


def best_end(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of the pattern to any part of the text, and where the first such part ends."""
    masks: dict[int, int] = {}
    for i, byte in enumerate(pattern):
        masks[byte] = masks.get(byte, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, byte in enumerate(text, 1):
        match = masks.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class ItemIndex:
    """Seeds and sampled walks of benchmark items, by class of similar length."""

    def __init__(self, ids: list[int], texts: list[str], seed: int = 11):
        items = [(i, plain(t)) for i, t in zip(ids, texts) if t and i is not None]
        self.short: dict[bytes, list[int]] = {}
        for i, text in items:
            if 0 < len(text) < SEED:
                self.short.setdefault(text, []).append(i)
        self.short_search = Automaton() if self.short else None
        for text in self.short:
            self.short_search.add_word(f" {text.decode('latin-1')} ", text)
        if self.short:
            self.short_search.make_automaton()
        items = sorted((x for x in items if len(x[1]) >= SEED), key=lambda x: (len(x[1]), x))
        self.ids, self.items = [i for i, _ in items], [t for _, t in items]
        random = np.random.default_rng(seed)
        #: Of each class: least and greatest length, and the seeds that a window must share.
        self.classes: list[tuple[int, int, int]] = []
        members: list[list[int]] = []
        for number, text in enumerate(self.items):
            size = len(text)
            if not self.classes or size > self.classes[-1][0] * 1.25:
                self.classes.append((size, size, size))
                members.append([])
            need = size - SEED + 1 - SEED * edits_allowed(size)
            least, _, fewest = self.classes[-1]
            self.classes[-1] = (least, size, min(fewest, need))
            members[-1].append(number)
        self._index_seeds(np.repeat(np.arange(len(members)), [len(m) for m in members]))
        longest = self.classes[-1][0] if self.classes else 0
        #: The highest bit of (byte + 1) times these tells whether a walk moves on at a step.
        self.moves = random.integers(1, 1 << 63, (WALKS, 2 * longest), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.steps = [random.integers(0, 2 * least, (WALKS, TABLES, SAMPLED_STEPS)) for least, _, _ in self.classes]
        self.mix = random.integers(1, 1 << 62, (WALKS, TABLES, SAMPLED_STEPS), dtype=np.uint64) | np.uint64(1)
        self.tables = []
        for kind, numbers in enumerate(members):
            padded = b"".join(self.items[n] + bytes(2 * longest + 1) for n in numbers)
            starts = np.cumsum([0, *(len(self.items[n]) + 2 * longest + 1 for n in numbers[:-1])])
            keys = self.keys(kind, np.frombuffer(padded, dtype=np.uint8), starts)
            owner = np.repeat(numbers, keys.shape[1])
            order = np.argsort(keys.ravel(), kind="stable")
            self.tables.append((keys.ravel()[order], owner[order]))

    def _index_seeds(self, kinds: np.ndarray) -> None:
        """The distinct seeds, and the classes of items and offsets in them at which each occurs."""
        sizes = np.array([len(t) - SEED + 1 for t in self.items], dtype=np.int64)
        marks = np.concatenate([np.zeros(0, np.uint64), *map(seed_marks, self.items)])
        offsets = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
        kinds = np.repeat(kinds, sizes)
        order = np.lexsort((kinds, offsets, marks))
        rows = np.stack([marks[order].view(np.int64), offsets[order], kinds[order]])
        new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[: len(order)]
        self.offsets, self.kinds = rows[1:, new]
        self.seeds, firsts = np.unique(marks[order][new], return_index=True)
        #: Seed i has the entries ``firsts[i] : firsts[i + 1]`` of ``offsets`` and ``kinds``.
        self.firsts = np.append(firsts, len(self.offsets))
        self.hints = np.zeros(1 << SEED_BITS, dtype=bool)
        self.hints[self.seeds >> HINT] = True

    def keys(self, kind: int, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One key for each window start, walk and table, as rows of windows."""
        steps, at_last = self.steps[kind], len(data) - 1
        out = np.zeros((WALKS, TABLES, len(starts)), dtype=np.uint64)
        for walk in range(WALKS):
            place = starts.astype(np.int64)
            samples: dict[int, list[tuple[int, int]]] = {}
            for (table, sample), step in np.ndenumerate(steps[walk]):
                samples.setdefault(int(step), []).append((table, sample))
            for step in range(max(samples) + 1):
                byte = data[np.minimum(place, at_last)].astype(np.uint64)
                for table, sample in samples.get(step, ()):
                    out[walk, table] += (byte + np.uint64(1)) * self.mix[walk, table, sample]
                place += ((byte + np.uint64(1)) * self.moves[walk, step] >> np.uint64(63)).astype(np.int64)
            out[walk] += np.arange(1, TABLES + 1, dtype=np.uint64)[:, None] << np.uint64(50 + walk)
        return out.reshape(-1, len(starts)).T

    def placed_starts(self, at: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """For each class, where the seeds found at some bytes place the beginning of an item."""
        found: list[list[np.ndarray]] = [[] for _ in self.classes]
        for first in range(0, len(at), SEEDS_AT_ONCE):
            part = seeds[first : first + SEEDS_AT_ONCE]
            low, many = self.firsts[part], self.firsts[part + 1] - self.firsts[part]
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            begin, kinds = np.repeat(at[first : first + SEEDS_AT_ONCE], many) - self.offsets[entry], self.kinds[entry]
            for kind in np.unique(kinds):
                found[kind].append(np.unique(begin[(kinds == kind) & (begin >= 0)]))
        return [np.concatenate([np.zeros(0, np.int64), *x]) for x in found]

    def candidates(self, text: bytes) -> set[tuple[int, int]]:
        """``(item number, window start)`` pairs worth verifying; text is already plain."""
        marks = seed_marks(text)
        found = self.hints[marks >> HINT]
        hinted = np.flatnonzero(found)
        place = np.searchsorted(self.seeds, marks[hinted]) % len(self.seeds)
        own = self.seeds[place] == marks[hinted]
        found[hinted] = own
        if not found.any():
            return set()
        data = np.frombuffer(text, dtype=np.uint8)
        before = np.concatenate([[0], np.cumsum(found, dtype=np.int32)])
        words = np.concatenate([[True], data[:-1] == 32]) & (data != 32)
        placed = self.placed_starts(hinted[own], place[own])
        word_starts = np.flatnonzero(words)
        seen: dict[tuple[int, int], int] = {}
        for kind, (_, longest, need) in enumerate(self.classes):
            others = np.unique(placed[kind])
            starts = np.concatenate([word_starts, others[~words[others] & (data[others] != 32)]])
            reach = longest + edits_allowed(longest) - SEED + 1
            last = len(before) - 1
            shared = before[np.minimum(starts + reach, last)] - before[np.minimum(starts, last)]
            at = starts[shared >= need]
            table, owner = self.tables[kind]
            for first in range(0, len(at), 20_000):
                part = at[first : first + 20_000]
                keys = self.keys(kind, data, part)
                low = np.searchsorted(table, keys, side="left")
                high = np.searchsorted(table, keys, side="right")
                for window, key in zip(*np.nonzero(high > low)):
                    for i in range(low[window, key], high[window, key]):
                        pair = int(owner[i]), int(part[window])
                        seen[pair] = seen.get(pair, 0) + 1
        return {pair for pair, keys in seen.items() if keys >= LEAST_KEYS}

    def leaks(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text its items with place and edits: of every item the closest occurrence, then the first."""
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        bodies = [plain(t or "") for t in texts]
        if self.short:
            for found, text, body in zip(out, texts, bodies):
                found.extend(self.short_leaks(text, body))
        if not self.items:
            return out
        gap = b" " * SEED
        first = 0
        while first < len(bodies):
            last, size = first, 0
            while last < len(bodies) and (size == 0 or size + len(bodies[last]) < BYTES_AT_ONCE):
                size += len(bodies[last]) + SEED
                last += 1
            begins = np.cumsum([0, *(len(t) + SEED for t in bodies[first:last])])
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for item, window in sorted(self.candidates(gap.join(bodies[first:last]))):
                doc = int(np.searchsorted(begins, window, side="right")) - 1
                match = self.verify(item, bodies[first + doc], window - int(begins[doc]), best.get((doc, item)))
                if match:
                    best[doc, item] = match
            for (doc, item), (edits, start, size) in sorted(best.items()):
                out[first + doc].append((self.ids[item], *original_span(texts[first + doc], start, size), edits))
            first = last
        return out

    def short_leaks(self, text: str | None, body: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Items shorter than a seed that stand in the text as whole words, each where it occurs first."""
        seen: dict[bytes, int] = {}
        for end, item in self.short_search.iter(f" {body.decode('latin-1')} "):
            seen.setdefault(item, end - len(item) - 1)
        for item, start in seen.items():
            for number in self.short[item]:
                yield number, *original_span(text, start, len(item)), 0

    def verify(self, item: int, text: bytes, window: int, known: tuple | None) -> tuple[int, int, int] | None:
        """``(edits, start, size)`` of the item near a window if within the limit and better than the known one."""
        pattern = self.items[item]
        limit = edits_allowed(len(pattern))
        if known and known[0] == 0:
            return None
        exact = -1 if known else text.find(pattern)
        if exact >= 0:
            return 0, exact, len(pattern)
        low = max(0, window - 2 * limit)
        region = text[low : window + len(pattern) + 2 * limit]
        edits, end = best_end(pattern, region)
        if edits > limit or (known and edits >= known[0]):
            return None
        _, size = best_end(pattern[::-1], region[:end][::-1])
        return edits, low + end - size, size


def leak_search(shared: Broadcast):
    """Column function that lists the leaks of a text, from a broadcast ItemIndex."""

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            named = [[dict(zip(LEAKS.elementType.names, x)) for x in y] for y in shared.value.leaks(list(batch))]
            yield pd.Series(named, dtype=object)

    return search


def leaks_of(documents: DataFrame, items: DataFrame, text: str = "text") -> Column:
    """Array column of the ``items`` (``item_id``, ``text``) that each document's text holds.

    Null and empty texts hold none; null and empty items and items without id
    match nothing.  Repeated items are each reported.
    """
    context = documents.sparkSession.sparkContext
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("_block"))
    found = []
    for block in range(blocks):
        rows = numbered.where(F.col("_block") == block).orderBy("item_id", "text").toPandas()
        index = ItemIndex([None if pd.isna(i) else int(i) for i in rows["item_id"]], list(rows["text"]))
        found.append(leak_search(context.broadcast(index))(F.col(text)))
    return found[0] if blocks == 1 else F.flatten(F.array(*found))
