"""64-bit hashes of the words of a text, computed for all its bytes at once.

Words are runs of bytes other than ASCII white space, with A to Z in lower case.
A word's hash is the polynomial of its bytes' random codes in an odd base modulo
2^64, taken as a difference of running sums and mixed at the end. Equal words get
equal hashes in every process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in order; empty for null or blank text."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode(), np.uint8)
    edge = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    size = -(-(len(data) + 1) // _BLOCK) * _BLOCK  # few distinct sizes, so powers are reused
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def combined(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash per position from the words at the given offsets after it (the first offset is 0)."""
    count = len(words) - offsets[-1]
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k, offset in enumerate(offsets):
        total = total * np.uint64(_BASE) + words[offset:offset + count] + np.uint64(k)
    return mix(total)


def as_long(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)
