"""Words, lines and word windows of many texts at once, as 64-bit hashes in numpy.

Texts arrive as Arrow columns. A block holds half a megabyte of them end to
end, so one vectorised pass serves thousands of short texts and a long text
costs no more per byte. Two different words share a hash with probability of
about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import AnyStr

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

# White space between words: tab, line feed, vertical tab, form feed, return, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


class TextBlock:
    """The UTF-8 bytes of several texts end to end; nulls count as empty texts."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.size = len(texts)
        self._sums: np.ndarray | None = None

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[self.bounds])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of marked bytes, never across texts: starts, ends, and the text of each."""
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
        full = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[full] = False
        after[full[1:] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span of bytes; equal bytes give equal hashes."""
        room = 1 << max(int(len(self.data)).bit_length(), 16)
        powers, inverse = _powers(room)
        if self._sums is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word, in order."""
        starts, ends, owner = self.spans(~SPACE[self.data])
        return self.hashes(starts, ends), owner


def windows(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``width`` words inside one text, and its first word's position."""
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for shift in range(width):
        total = mix(total + words[shift:shift + count]) + np.uint64(shift + 1)
    at = np.flatnonzero(owner[:count] == owner[width - 1:width - 1 + count])
    return mix(total[at]), at


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most about ``limit`` text bytes; a longer text stands alone."""
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def pieces(text: AnyStr, gap: re.Pattern[AnyStr], size: int = 1 << 20) -> Iterator[AnyStr]:
    """A text of any length in parts of about ``size``, each but the last ending in a match of ``gap``."""
    start = 0
    while start < len(text):
        found = gap.search(text, start + size)
        stop = found.end() if found else len(text)
        yield text[start:stop]
        start = stop
