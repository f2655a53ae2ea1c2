"""Hashed word shingles of whole texts, computed over runs of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from larder.llm.arrow import text_runs

_random = np.random.default_rng(20_240_101)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(BASE, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(BASE, -k, 1 << 64))])
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (run of bytes without white space), and the words before each text."""
    solid = ~IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    up, down = POWERS.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(solid, BYTE_VALUES[data], np.uint64(0)) * up[:-1])])
    ends = np.append(starts[1:], len(data))  # white space after a word adds nothing
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int = 5, run_bytes: int = 1 << 19) -> Iterator[np.ndarray]:
    """For each text its set of distinct shingles of ``words`` words as sorted 64-bit hashes.

    A-Z count as a-z; words are separated by ASCII white space. A text with fewer words has
    one shingle, all of its words; one without words, or NULL, has none.
    """
    for _, _, data, offsets in text_runs(column, run_bytes):
        hashes, before = word_hashes(data, offsets)
        n = max(0, len(hashes) - words + 1)
        sums = np.zeros(n, np.uint64)
        for k in range(words):
            sums += hashes[k:k + n] * PLACES[k]
        sums = mixed(sums)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= words:
                found = np.sort(sums[a:b - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])] if len(found) > 1 else found
            elif b > a:
                yield mixed((hashes[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
