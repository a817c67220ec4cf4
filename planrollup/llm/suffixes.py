"""Suffix sorting by difference cover, to a bounded depth, on numpy arrays.

Suffixes at positions 1 and 2 modulo 3 are the sample.  Their triples of symbols
are sorted and named; while names repeat and the depth is not reached, the
sequence of names is sorted in the same way, which looks three times as deep.
The remaining suffixes are ordered by their first symbol and the sampled suffix
after it, and merged with the sample: any two suffixes both reach a sampled one
after at most two symbols.
"""

from __future__ import annotations

import numpy as np


class Sorted:
    """Keys in ascending order, and where each stood."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _placed(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(values), dtype=np.int64)
        out[self.order] = values
        return out

    def ranks(self) -> np.ndarray:
        """For each key how many of the keys are smaller."""
        first = np.concatenate([[True], self.keys[1:] != self.keys[:-1]])
        return self._placed(np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))[: len(self.keys)])

    def smaller_in(self, other: Sorted) -> np.ndarray:
        """For each key how many of the other keys are smaller; looked up in order, which keeps to the processor's cache."""
        return self._placed(np.searchsorted(other.keys, self.keys))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return Sorted(keys).ranks()


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """A rank for every position of ``text`` that sorts its suffixes by their first ``depth`` symbols.

    Symbols are positive integers.  Suffixes that agree in the first ``depth``
    symbols get neighbouring ranks in any order.
    """
    size = len(text)
    if size < 3:
        return np.array([1, 0] if size == 2 and text[0] >= text[1] else [0, 1])[:size]
    text = np.concatenate([text, np.zeros(3, dtype=np.int64)])
    pairs = text[:-1] * (int(text.max()) + 1) + text[1:]
    if int(text.max()) >= 1 << 15:
        pairs = _ranks(pairs)
    ones, twos = np.arange(1, size, 3), np.arange(2, size, 3)
    sample = np.concatenate([ones, twos])
    base = size + 4
    names = _ranks(pairs[sample] * (int(text.max()) + 1) + text[sample + 2]) + 1
    if depth > 3 and np.bincount(names).max() > 1:
        chain = np.concatenate([names[: len(ones)], [1], names[len(ones) :] + 1])
        chain[: len(ones)] += 1
        deeper = suffix_ranks(chain, -(-depth // 3) + 1)
        names = _ranks(np.concatenate([deeper[: len(ones)], deeper[len(ones) + 1 :]])) + 1
    sampled = np.zeros(size + 3, dtype=np.int64)
    sampled[sample] = names

    rest = np.arange(0, size, 3)
    near, far = text[:size] * base + sampled[1 : size + 1], pairs[:size] * base + sampled[2 : size + 2]
    rest_near, rest_far = Sorted(near[rest]), Sorted(far[rest])
    ones_near, twos_far = Sorted(near[ones]), Sorted(far[twos])
    ranks = np.empty(size, dtype=np.int64)
    ranks[rest] = rest_near.ranks() + rest_near.smaller_in(ones_near) + rest_far.smaller_in(twos_far)
    ranks[ones] = sampled[ones] - 1 + ones_near.smaller_in(rest_near)
    ranks[twos] = sampled[twos] - 1 + twos_far.smaller_in(rest_far)
    return ranks
