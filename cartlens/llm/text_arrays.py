"""Words, n-grams and hashes of many texts at once, as NumPy arrays.

Spark hands Python tasks Arrow batches of texts. The functions here join a block
of texts into one byte array and find word bounds, word hashes and word shingles
with a few array operations, so no Python code runs per word.

Hashes are 64-bit: a table value per byte, summed with the powers of an odd
multiplier (so any slice's hash follows from two prefix sums), then mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 16  # texts are processed in blocks of about this size; a longer text makes its own block
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Lower-cases A-Z and leaves every other byte alone.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII byte but digits and letters, for word matching that ignores punctuation.
MARKS = np.ones(256, dtype=bool)
MARKS[128:] = MARKS[48:58] = MARKS[65:91] = MARKS[97:123] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(base, 1 << max(18, (n - 1).bit_length()))[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hashes`` gets the hash of any slice of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    if len(data):
        np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every pair of bounds."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def blocks(texts: Iterable[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of UTF-8 texts (null: empty) with the row number of the first."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(raw) > limit:
            yield first, block
            first, size, block = i, 0, []
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield first, block


def block_words(block: list[bytes], between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and where each text's words begin in them (one more bound than texts).

    Words are the runs without bytes of the table ``between``, with A-Z in lower case.
    """
    data = FOLD[np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)]
    inside = ~between[data]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = change[::2], change[1::2]
    limits = np.cumsum([0, *(len(raw) + 1 for raw in block)])
    return slice_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, limits)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and where each text's runs begin.

    A text with fewer words gives its whole sequence once; a text without words gives nothing.
    """
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    padded = np.append(words, np.zeros(n, dtype=np.uint64))
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(n):
        total = total * np.uint64(_MULTIPLIER) + np.where(at + j < last, padded[j:j + len(words)], np.uint64(j + 1))
    keep = (at + n <= last) | (at == np.repeat(bounds[:-1], counts))
    made = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    return mix(total)[keep], np.cumsum(np.concatenate([[0], made]))


def text_shingles(texts: list[str | None], n: int, between: np.ndarray = WHITE) -> Iterator[np.ndarray]:
    """The hashes of each text's word shingles, in text order, repeats included."""
    for _, block in blocks(texts):
        hashes, bounds = shingles(*block_words(block, between), n)
        yield from np.split(hashes, bounds[1:-1])
