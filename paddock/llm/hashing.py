"""Vectorised hashes of words and word windows, the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

#: Odd 64-bit multipliers that spread bits well.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
SPREAD_MORE = np.uint64(0xD6E8FEB86659FD93)
#: Words remembered per Python worker; the memory is emptied when full.
REMEMBERED = 300_000


def mix_bits(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Scramble 64-bit values; different salts give independent results."""
    x = (values ^ np.asarray(salt).astype(np.uint64) * SPREAD_MORE) * SPREAD
    x ^= x >> np.uint64(32)
    x *= SPREAD_MORE
    x ^= x >> np.uint64(29)
    return x


def as_unit(values: np.ndarray) -> np.ndarray:
    """64-bit values as numbers from 0 to 1, exclusive."""
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


class WordHashes(dict):
    """Remembers the 64-bit hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        known = self[word] = xxhash.xxh3_64_intdigest(word)
        return known

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by joining runs of 1, 2, 4, ... words."""
    joined = lambda left, right: mix_bits(left * SPREAD_MORE + right)
    if len(words) < length:
        return words[:0]
    out, done, block, size = None, 0, words, 1
    while length - done:
        if length & size:
            if out is None:
                out = block
            else:
                n = min(len(out), len(block) - done)
                out = joined(out[:n], block[done:done + n])
            done += size
        if length - done:
            block = joined(block[:-size], block[size:])
        size *= 2
    return out[:len(words) - length + 1]


def slices(rows: list, weigh, limit: int) -> Iterator[list]:
    """Consecutive rows whose weights add up to about ``limit``, at least one row at a time."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += weigh(row)
        if total >= limit:
            yield part
            part, total = [], 0
    if part:
        yield part
