"""Find the periodic runs of a word sequence by looking up its blocks in their own neighbourhood.

A run of period q that is at least four periods long holds a whole block of 2**k words, aligned to
2**k, with q between half the block and the block, and the block stands again q words further on (or
back). So every aligned block is looked up in the windows beside it: all places of its words are an
interval of the suffix array, and a wavelet tree over the array gives the nearest one after and before the
block. Neighbouring blocks at the same distance form a progression, which gives a candidate period;
comparing words at its two ends gives the run. Blocks without a second place are never looked up.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts and selects by value in any interval of an array of numbers below ``2**bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in ``[low, high)`` are smaller than ``bound``."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            up = (bound >> bit) & 1 == 1
            left, right = zeros[low], zeros[high]
            found += np.where(up, right - left, 0)
            low = np.where(up, zeros[-1] + low - left, left)
            high = np.where(up, zeros[-1] + high - right, right)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value of rank ``k`` (from 0) in ``[low, high)``."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            up = k >= right - left
            value |= up.astype(np.int64) << bit
            k = np.where(up, k - (right - left), k)
            low = np.where(up, zeros[-1] + low - left, left)
            high = np.where(up, zeros[-1] + high - right, right)
        return value


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal neighbours begins, and its size."""
    heads = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)[:len(key)]
    return heads, np.diff(np.append(heads, len(key)))


def repeated_blocks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of all places whose two words stand elsewhere, too, and the aligned blocks in it.

    ``words`` are numbers below their count. Blocks are rows of start, first and last place (exclusive)
    in the array, and size. Only groups of equal prefixes are sorted further, by prefixes twice as long.
    """
    n = len(words)
    places = np.flatnonzero(np.bincount(words, minlength=n)[words] > 1)
    after = np.where(places + 1 < n, words[np.minimum(places + 1, n - 1)] + 1, 0)
    key = words[places] << 32 | after
    order = np.argsort(key, kind="stable")
    suffixes, key = places[order], key[order]
    sizes = _groups(key)[1]
    size = np.repeat(sizes, sizes)
    suffixes, size = suffixes[size > 1], size[size > 1]
    rank = len(suffixes) + np.arange(n + 1)  # places outside the array have no equal
    slots = np.arange(len(suffixes))
    sizes = sizes[sizes > 1]
    rank[suffixes] = np.repeat(np.cumsum(sizes) - sizes, sizes)
    blocks, block = [], 2
    while len(slots):
        places = suffixes[slots]
        first = rank[places]
        aligned = places % block == 0
        blocks.append(np.stack([places, first, first + size, np.full(len(places), block)])[:, aligned])
        key = first << 32 | rank[np.minimum(places + block, n)]
        order = np.argsort(key, kind="stable")
        places, key = places[order], key[order]
        suffixes[slots] = places
        heads, sizes = _groups(key)
        rank[places] = np.repeat(slots[heads], sizes)
        size = np.repeat(sizes, sizes)
        slots, size, block = slots[size > 1], size[size > 1], 2 * block
    return suffixes, np.concatenate([np.empty((4, 0), dtype=np.int64), *blocks], axis=1)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, width: int, step: int) -> np.ndarray:
    """How many places from ``at`` on, in direction ``step``, hold the word that stands ``period`` later."""
    total, going = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    while len(going):
        here = (at[going] + step * total[going])[:, None] + step * np.arange(width)
        there = here + period[going, None]
        last = len(words) - 1
        same = (here >= 0) & (there <= last) & (words[np.clip(here, 0, last)] == words[np.minimum(there, last)])
        length = np.where(same.all(axis=1), width, same.argmin(axis=1))
        total[going] += length
        going = going[length == width]
    return total


def periodic_runs(words: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """All runs as rows of start, length and smallest period, sorted by start and period.

    A run is a stretch that no neighbouring word extends, at least ``min_length`` words and
    ``min_exponent`` (4 or more) periods long. Equal numbers in ``words``, all below their count, are equal words.
    """
    suffixes, (start, low, high, block) = repeated_blocks(words)
    tree = WaveletTree(suffixes, len(words).bit_length())
    below = tree.count_below(low, high, start)
    more = below + 1 < high - low
    following = tree.smallest(low[more], high[more], below[more] + 1)
    less = (below > 0) & (block > 8)  # a run with smaller blocks always has one that is followed
    before = tree.smallest(low[less], high[less], below[less] - 1)
    begin = np.concatenate([start[more], before])
    period = np.concatenate([following - start[more], start[less] - before])
    size = np.concatenate([block[more], block[less]])
    found = (period <= size) & ((2 * period > size) | (size == 2))
    begin, period, size = begin[found], period[found], size[found]
    runs = [np.empty((0, 3), dtype=np.int64)]
    for width in np.unique(size):
        rows = np.flatnonzero(size == width)
        rows = rows[np.lexsort((begin[rows], period[rows]))]
        at, q = begin[rows], period[rows]
        apart = np.append(True, (q[1:] != q[:-1]) | (at[1:] > at[:-1] + width))  # not of one progression
        heads = np.flatnonzero(apart)
        first, last, q = at[heads], at[np.append(heads[1:], len(at)) - 1] + width, q[heads]
        first = first - _reach(words, first - 1, q, width, -1)
        last = last + _reach(words, last, q, width, 1) + q
        runs.append(np.stack([first, last - first, q], axis=1))
    runs = np.concatenate(runs)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_exponent * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]
