"""Pack tokenized documents into fixed windows with little padding.

Documents are packed where they are read, in groups of a few thousand windows, so no text or
tokens cross the network and memory stays bounded. A group wastes at most about one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar.llm.gathering import release_memory
from cyclestar.llm.tokens import WordEncoder, encoded_documents, tokenizer_json

WINDOW_TOKENS = 2048
GROUP_TOKENS = 1 << 22
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._open[node] += by
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        if capacity:
            self._windows[capacity].append(window)
            self._change(capacity, 1)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least ``size``: (window, capacity)."""
        node = size + self._leaves
        while not self._open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._change(capacity, -1)
        return self._windows[capacity].pop(), capacity


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's window and offset in it, longest pieces placed first, and the window count."""
    window, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free, used = OpenWindows(capacity), 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = free.tightest(size) if size < capacity else None
        if found is None:
            found, used = (used, capacity), used + 1
        window[piece], offset[piece] = found[0], capacity - found[1]
        free.add(found[0], found[1] - size)
    return window, offset, used


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW_TOKENS) -> DataFrame:
    """Every document's tokens in pieces, each placed in one window (see ``PIECES``).

    ``docs`` has doc_id and text; other columns are ignored. A null text is empty, and each
    document ends with ``end_id``. A document longer than a window is first cut into full
    windows; what is left is packed best-fit decreasing. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence, and ``ids`` holds
    little-endian unsigned 32-bit integers. Sequences hold no gaps; a reader pads their ends.
    """
    definition = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        group, held = [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            sizes = np.array([len(ids) // 4 for _, ids in group])
            counts = -(-sizes // window)
            doc = np.repeat(np.arange(len(group)), counts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
            length = np.minimum(sizes[doc] - start, window)
            place, offset, used = best_fit_decreasing(length, window)
            order = np.lexsort((offset, place))
            for at in range(0, len(order), 2000):
                rows = order[at:at + 2000]
                ids = [group[d][1][4 * a:4 * (a + n)] for d, a, n in
                       zip(doc[rows].tolist(), start[rows].tolist(), length[rows].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[d][0] for d in doc[rows]], pa.int64()), pa.array(start[rows]),
                     pa.array(length[rows]), pa.array(sizes[doc[rows]]), pa.array(sequence + place[rows]),
                     pa.array(offset[rows]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += used
        for doc_id, ids in encoded_documents(batches, WordEncoder(definition)):
            group.append((doc_id, ids + end))
            held += len(group[-1][1])
            if held >= 4 * GROUP_TOKENS:
                yield from placed()
                group, held = [], 0
        if group:
            yield from placed()
        group = []
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
