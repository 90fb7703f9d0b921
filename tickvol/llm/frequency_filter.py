"""Log-frequency Bloom filter: approximate counts of n-grams in a few bits each.

A count is rounded down to a level on a scale that grows by a quarter per step, and the
n-gram is inserted once for each level up to its own. A reader probes level after level until
one is missing; the last one found gives the count. Counts are never too small by more than
their step, and a wrong extra level is as unlikely as a false positive of the filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BITS_PER_ENTRY = 9
HASHES = 5
_GROWTH = 1.25
_STEP = 1 << 15  # keys that are looked up at once


def _scale() -> np.ndarray:
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, int(steps[-1] * _GROWTH)))
    return np.array(steps, np.int64)


LEVELS = _scale()
#: Count that stands for each level; 0 for an n-gram that isn't there.
VALUES = np.concatenate(([0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _masks() -> np.ndarray:
    """``HASHES`` bits of a 64-bit word for each value of 16 bits of a hash."""
    h = mixed(np.arange(1, (1 << 16) + 1, dtype=np.uint64))
    out = np.zeros(1 << 16, np.uint64)
    for i in range(HASHES):
        out |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return out


MASKS = _masks()


def _places(keys: np.ndarray, level: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit keys at a level, the word among under 2**32 ``words`` and its bits."""
    h = mixed(keys.astype(np.uint64) | np.uint64(level << 32))
    at = (h >> np.uint64(32)) * words >> np.uint64(32)
    return at.astype(np.int64), MASKS[h & np.uint64(0xFFFF)]


def build(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter over distinct 32-bit keys with their counts, as 64-bit words. All bits of an entry
    lie in one word, so that a probe reads memory once."""
    levels = np.searchsorted(LEVELS, counts, "right")
    words = np.zeros(max(1, -(-int(levels.sum()) * BITS_PER_ENTRY // 64)), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _places(keys[levels >= level], level, np.uint64(len(words)))
        np.bitwise_or.at(words, at, bits)
    return words


def lookup(words: np.ndarray, sizes: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Approximate counts of 32-bit keys in several filters that lie one after another in
    ``words``, with ``sizes`` in words; ``owner`` is the number of each key's filter."""
    starts, found = np.cumsum(sizes) - sizes, np.zeros(len(keys), np.uint8)
    for i in range(0, len(keys), _STEP):
        part, own = keys[i : i + _STEP], owner[i : i + _STEP]
        first, size, rows = starts[own], sizes.astype(np.uint64)[own], np.arange(i, i + len(part))
        for level in range(1, len(VALUES)):
            at, bits = _places(part, level, size)
            hit = np.flatnonzero(words[first + at] & bits == bits)
            if not len(hit):
                break
            rows, part, first, size = rows[hit], part[hit], first[hit], size[hit]
            found[rows] = level
    return VALUES[found]


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 32-bit keys with counts, compressed: differences by byte plane."""
    steps = np.diff(keys, prepend=np.uint32(0)).astype("<u4")
    planes = np.concatenate((steps, counts.astype("<u4"))).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(numbers[:size], dtype=np.uint32), numbers[size:].astype(np.int64)
