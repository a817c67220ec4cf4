"""Packing documents into token sequences of a fixed context length.

Pieces are dealt evenly to shards of a bounded size, and each shard is packed
by linear grouping:

1. the large pieces, sorted by length, form groups of equal cardinality, and
   every length is rounded up to its group's longest;
2. with so few sizes left, sequences are planned as configurations (how many
   pieces of each size), each the fullest one that holds the longest size
   still waiting, repeated as often as the supply allows;
3. the actual pieces take the places planned for their group;
4. the small pieces fill what is left, longest first, each into the sequence
   with the least sufficient room.

Only ids and lengths travel between tasks, never tokens.  A shard leaves at
most a few sequences part-filled, so the waste does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.llm.encoding import vocabulary_path, word_encoder
from planrollup.llm.ids import carried, restored
from planrollup.llm.storage import kept

PIECES_PER_SHARD = 16_384
#: Groups that the large pieces of a shard are rounded to.
GROUPS = 1024
#: Pieces up to this share of a sequence count as small.
SMALL_SHARE = 1 / 4


def token_pieces(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    context: int = 2048,
    end_token: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """``(key, piece, start, length, ids)``: each document's ids and end token, cut only beyond the context.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text
    gives one piece with the end token alone; rows with equal keys stay apart.
    """
    path = vocabulary_path(vocabulary)
    end = np.array([end_token], dtype="<u4").tobytes()
    step = 4 * context

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for batch in batches:
            encoded = zip(batch["doc"], encoder.encode_all(batch["text"]))
            while part := list(islice(encoded, 256)):
                rows = []
                for doc, ids in part:
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        cut = ids[at : at + step]
                        rows.append((doc, piece, at // 4, len(cut) // 4, cut))
                yield pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids"])

    texts = documents.select(carried(key), F.col(text).alias("text"))
    return restored(texts.mapInPandas(encode, "doc string, piece int, start long, length long, ids binary"), documents, key)


def _fullest(room: int, sizes: np.ndarray, counts: np.ndarray) -> list[int]:
    """Indexes of the sizes (with repeats, within counts) whose sum comes closest to the room."""
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    last = np.full(room + 1, -1, dtype=np.int64)
    for i in np.flatnonzero((counts > 0) & (sizes <= room)):
        size = int(sizes[i])
        front = reached
        for _ in range(min(int(counts[i]), room // size)):
            moved = np.zeros(room + 1, dtype=bool)
            moved[size:] = front[: room + 1 - size]
            front = moved & ~reached
            if not front.any():
                break
            last[front] = i
            reached = reached | front
        if reached[room]:
            break
    at = int(np.flatnonzero(reached)[-1])
    chosen = []
    while at:
        chosen.append(int(last[at]))
        at -= int(sizes[chosen[-1]])
    return chosen


def pack_lengths(lengths: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; every length is between 1 and the context."""
    n = len(lengths)
    sequence, offset = np.full(n, -1, dtype=np.int64), np.zeros(n, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[lengths[order] > context * SMALL_SHARE]
    small = order[len(large) :]
    groups = [g for g in np.array_split(large, min(GROUPS, len(large))) if len(g)] if len(large) else []
    sizes = np.array([lengths[g[0]] for g in groups], dtype=np.int64)
    counts = np.array([len(g) for g in groups], dtype=np.int64)
    taken = np.zeros(len(groups), dtype=np.int64)
    used = 0
    for longest in range(len(groups)):
        while counts[longest]:
            counts[longest] -= 1
            configuration = [longest, *_fullest(context - int(sizes[longest]), sizes, counts)]
            counts[longest] += 1
            kinds, times = np.unique(configuration, return_counts=True)
            repeats = int((counts[kinds] // times).min())
            numbers = np.arange(used, used + repeats)
            place = np.zeros(repeats, dtype=np.int64)
            for kind, many in zip(kinds, times):
                for _ in range(many):
                    pieces = groups[kind][taken[kind] : taken[kind] + repeats]
                    sequence[pieces], offset[pieces] = numbers, place
                    place = place + lengths[pieces]
                    taken[kind] += repeats
            counts[kinds] -= times * repeats
            used += repeats
    filled = np.bincount(sequence[large], weights=lengths[large], minlength=used).astype(np.int64).tolist()
    with_room: list[list[int]] = [[] for _ in range(context + 1)]
    open_rooms = 0
    for number, full in enumerate(filled):
        with_room[context - full].append(number)
        open_rooms |= 1 << (context - full)
    for piece in small.tolist():
        length = int(lengths[piece])
        enough = open_rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, number = context, len(filled)
            filled.append(0)
        sequence[piece], offset[piece] = number, filled[number]
        filled[number] += length
        with_room[room - length].append(number)
        open_rooms |= 1 << (room - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, context: int = 2048, key: str = "doc_id") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their place in sequences of at most ``context`` tokens.

    Needs an integer column ``length`` between 1 and the context; every other
    column is carried along, so keep tokens out.  An empty table stays empty.
    """
    rows = kept(pieces)
    shards = max(1, -(-rows.count() // PIECES_PER_SHARD))
    whole = rows.withColumn(key, F.col(key).cast("string"))  # pandas would round large ids beside a null one
    out = [f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema]

    def pack(key: tuple[int], shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(shard["length"].to_numpy(dtype=np.int64), context)
        return shard.drop(columns="_shard").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    packed = (
        whole.withColumn("_shard", F.monotonically_increasing_id() % shards)
        .groupBy("_shard")
        .applyInPandas(pack, ", ".join([*out, "sequence_id long", "offset long"]))
    )
    return packed.withColumn(key, F.col(key).cast(rows.schema[key].dataType))
