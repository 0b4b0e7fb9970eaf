"""A run-length suffix index over byte strings that repeat each other.

The Burrows-Wheeler transform of repetitive text has few runs. Only at the first row of each run are
the text position, its neighbour in suffix order and their common length kept. Every other position
follows from the last kept position before it: neighbour and position move on together while
their common length shrinks by one. Streaming through the text in this way gives each position's
longest match with its neighbour, and chains of long matches connect all copies of a string.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 255  # never occurs in UTF-8


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling from eight bytes.

    A suffix ends at its first separator, and equal ones stand in order of position, so the number of
    rounds depends on the longest string between separators only.
    """
    size, step = len(data), 8
    padded = np.append(data, np.full(8, SEPARATOR, dtype=np.uint8)).astype(np.uint64)
    packed, ended = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
    for j in range(8):
        packed = (packed << np.uint64(8)) | np.where(ended, np.uint64(0), padded[j:j + size])
        ended |= padded[j:j + size] == SEPARATOR
    order = np.argsort(packed, kind="stable")
    alone = ended[order]
    while True:
        ordered = packed[order]
        ranks = np.empty(size, dtype=np.uint64)
        ranks[order] = np.cumsum(np.append(True, (ordered[1:] != ordered[:-1]) | alone[1:]))
        if ranks[order[-1]] == size or step >= size:
            return order
        packed = ranks << np.uint64(32)
        packed[:-step] |= ranks[step:]
        step *= 2
        order = np.argsort(packed)
        alone = np.zeros(size, dtype=bool)


def common_lengths(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``limit``."""
    padded = np.append(data, np.full(limit, SEPARATOR, dtype=np.uint8))
    length = np.zeros(len(a), dtype=np.int64)
    going = np.arange(len(a))
    for j in range(limit):
        going = going[padded[a[going] + j] == padded[b[going] + j]]
        if not len(going):
            break
        length[going] += 1
    return length


def later_copies(data: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each position also start at a position of smaller key."""
    if len(data) < size:
        return np.zeros(len(data), dtype=bool)
    order = suffix_array(data)
    before = data[order - 1]  # the transform; row 0 of the text wraps around
    # Separators differ from each other, so every row after one is a run of its own.
    heads = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (before[1:] == SEPARATOR)))
    heads = np.union1d(heads, np.flatnonzero(order == 0))
    heads = np.union1d(heads, np.minimum(np.flatnonzero(order == 0) + 1, len(order) - 1))
    at, neighbour = order[heads], order[heads - 1]
    # A match is only followed while it is long, but it can reach over many positions.
    reach = np.argsort(at)
    at, neighbour = at[reach], neighbour[reach]
    gap = np.diff(np.append(at, len(data)))
    common = common_lengths(data, at, neighbour, int(min(gap.max() + size, len(data))))
    common[at == order[0]] = 0  # the first suffix has no neighbour before it

    step = np.arange(len(data)) - np.repeat(at, gap)
    match = np.repeat(common, gap) - step
    follow = np.where(match >= size, np.repeat(neighbour, gap) + step, np.arange(len(data)))
    while True:  # shortcut the chains to their first member
        further = follow[follow]
        if np.array_equal(further, follow):
            break
        follow = further
    least = keys.copy()
    np.minimum.at(least, follow, keys)
    return keys > least[follow]
