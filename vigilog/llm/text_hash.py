"""Hashes of words, word shingles and byte ranges of many texts at once, as array operations."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False

_powers = {}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    if len(_powers.get(int(base), ())) < count:
        table = np.full(max(count, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[int(base)] = np.cumprod(table, dtype=np.uint64)
    return _powers[int(base)][:count]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHashes:
    """Hashes of any byte ranges of one buffer; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _BYTE)[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at ASCII white space) and where each text's words begin."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]
    joined = edge[inside[edge] & inside[edge + 1]]  # a text's last word and the next text's first touch
    begins[joined] = stops[joined] = True
    starts = np.flatnonzero(begins)
    return RangeHashes(data, lower=True).of(starts, np.flatnonzero(stops)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles of ``size`` words, sorted, as 64-bit numbers; and where each set begins.

    A text with fewer words has its whole word sequence as one shingle, a text without words has none.
    """
    hashes, bounds = words(data, offsets)
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    factors = _power(np.uint64(0xA24BAED4963EE407), size + 1)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total += padded[k:k + len(hashes)] * factors[k + 1]
    owner = np.repeat(np.arange(len(count)), count)
    fits = np.arange(len(hashes)) + size <= bounds[1:][owner] if len(owner) else np.zeros(0, bool)
    few = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        few += np.where(k < count[short], padded[bounds[short] + k] * factors[k + 1], np.uint64(0))
    text = np.concatenate((owner[fits], short))
    keys = mixed(np.concatenate((total[fits], few)))
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    if len(keys):
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])))
        text, keys = text[new], keys[new]
    return keys, np.searchsorted(text, np.arange(len(count) + 1))
