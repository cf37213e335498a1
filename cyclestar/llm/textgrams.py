"""Word and word n-gram hashes of whole Arrow text columns, without a Python loop over words.

A word is a maximal run of bytes other than space and tab to carriage return, so
UTF-8 letters stay whole. Each word gets a 64-bit polynomial hash of its bytes,
read from prefix sums over the column's own buffer; n-grams combine word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, *range(0x09, 0x0E))
#: For words of letters and digits only: every other ASCII character parts them.
NOT_ALPHANUMERIC = tuple(code for code in range(128) if not chr(code).isalnum())
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """The words of consecutive rows: ``hashes[first[r]:first[r + 1]]`` are row ``r``'s."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so equal results mean equal values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x1234567))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its row offsets; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer row."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


def words(texts: pa.Array, lower: bool = False, gaps: tuple[int, ...] = SPACES) -> Words:
    """Find and hash every word between ``gaps``; ``lower`` folds A-Z to a-z first."""
    raw, offsets = text_buffer(texts)
    if not len(raw):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    space = np.zeros(256, bool)
    space[list(gaps)] = True
    inside = ~space[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[raw] * power[:len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, offsets).astype(np.int64), start, end)


def ngrams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the word each starts at."""
    count = len(found.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = found.hashes[:count].copy()
    for i in range(1, size):
        total *= _STEP
        total += found.hashes[i:count + i]
    last = np.repeat(found.first[1:], np.diff(found.first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= last)
    return mix(total[at]), at
