"""Shingle sets of texts and their fast similarity sketches, for whole Arrow columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cyclestar.llm.textgrams import mix, ngrams, words

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_SHIFT = np.uint64(52)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingle hashes, sorted within each row: ``items[first[r]:first[r + 1]]``."""

    items: np.ndarray
    first: np.ndarray


def shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Distinct ``size``-word shingles of each row, A-Z folded to a-z.

    A text with fewer words has its whole word sequence as one shingle; a text without
    words, or null, has an empty set.
    """
    found = words(texts, lower=True)
    hashes, at = ngrams(found, size)
    counts = np.diff(found.first)
    owner = np.searchsorted(found.first, at, "right") - 1
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            whole[more] = mix(whole[more] + found.hashes[found.first[short[more]] + i])
        hashes, owner = np.append(hashes, whole), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return ShingleSets(hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1)))


def set_digests(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set: equal sets have equal pairs."""
    out = []
    for salt in (0x51ED270B, 0xA24BAED4):
        sums = np.zeros(len(sets.items) + 1, np.uint64)
        np.cumsum(mix(sets.items ^ np.uint64(salt)), out=sums[1:])
        out.append(sums[sets.first[1:]] - sums[sets.first[:-1]])
    return out[0], out[1]


def similarity_sketches(sets: ShingleSets, width: int) -> np.ndarray:
    """A ``width``-value sketch per row; two rows agree in each value with chance Jaccard.

    In each round every item of a set falls into one hashed bin with a hashed value, and a
    bin keeps its least (round, value). The first ``width`` rounds choose bins at random, the
    next ``width`` place all items in bin 0, 1, 2 and so on, so every bin of a nonempty set
    fills. A set leaves as soon as its bins are full, after few rounds if it is large. Rows
    with empty sets keep the largest value everywhere.
    """
    rows = len(sets.first) - 1
    sketch = np.full((rows, width), _EMPTY)
    counts = np.diff(sets.first)
    owner = np.repeat(np.arange(rows), counts)
    items, open_rows = sets.items, counts > 0
    for turn in range(2 * width):
        if not len(items):
            break
        hashed = mix(items + np.uint64(turn * 0x632BE59B + 1))
        if turn < width:
            bins = ((hashed & np.uint64(0xFFFFF)) * np.uint64(width) >> np.uint64(20)).astype(np.int64)
        else:
            bins = turn - width
        value = (np.uint64(turn) << _ROUND_SHIFT) | (hashed >> np.uint64(12))
        np.minimum.at(sketch.reshape(-1), owner * width + bins, value)
        open_rows = (sketch == _EMPTY).any(axis=1)
        stay = open_rows[owner]
        items, owner = items[stay], owner[stay]
    return sketch


def band_keys(sketch: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of ``rows_per_band`` neighbouring sketch values."""
    bands = sketch.shape[1] // rows_per_band
    parts = sketch[:, :bands * rows_per_band].reshape(len(sketch), bands, rows_per_band)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), bands)).copy()
    for i in range(rows_per_band):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys
