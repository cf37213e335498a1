"""Remove passages that an earlier document already has, found from fixed-block anchors.

A repeat is at least ``window`` words long, so it always holds a whole block of
``(window + 1) // 2`` words of the earlier document, counted from that document's start.

1. Index the non-overlapping blocks of every document and probe them with every rolling
   block. Only hashes travel, packed by range; a block met twice becomes an anchor.
2. Windows around anchors are extended: their hashes find the first document with the same
   window, and neighbouring hits grow into maximal repeats.
3. Each document's repeats meet its text again, which drops the words they cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.llm.gathering import broadcast_if_small
from cyclestar.llm.textgrams import Words, chunks, mix, ngrams, words

WINDOW_WORDS = 13
#: The anchors' bitmap has 2**ANCHOR_BITS bits (32 MB) whatever the input's size. Anchors that
#: share a bit only send more windows to the exact step.
ANCHOR_BITS = 28
#: Text whose block hashes meet in one range, and the most bits that number the ranges.
RANGE_BYTES = 16 << 20
MAX_RANGE_BITS = 16


def _range_bits(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_RANGE_BITS, math.ceil(math.log2(max(2, size / RANGE_BYTES))))


def _ranges(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, list[bytes]]:
    """Hashes sorted into 2**bits ranges; each keeps the 32 bits after those that number it."""
    order = np.argsort(hashes >> np.uint64(64 - bits), kind="stable")
    cuts = np.searchsorted((hashes >> np.uint64(64 - bits))[order], np.arange((1 << bits) + 1))
    tails = (hashes[order] >> np.uint64(32 - bits)).astype(np.uint32)
    return cuts, [tails[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def anchor_bitmap(docs: DataFrame, block: int) -> np.ndarray:
    """Packed bits of the blocks that occur at a block boundary of one document and once more.

    Each range of hashes owns one slice of the bitmap, so the slices only need to be put in
    order on the driver: 32 MB at any input size.
    """
    bits = _range_bits(docs)
    slice_bits = ANCHOR_BITS - bits

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"], 4 << 20):
                found = words(batch["text"].slice(start, stop - start))
                hashes, at = ngrams(found, block)
                fixed = (at - found.first[found.rows[at]]) % block == 0
                _, indexed = _ranges(hashes[fixed], bits)
                _, rolling = _ranges(hashes[~fixed], bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << bits)), pa.array(indexed, pa.binary()),
                     pa.array(rolling, pa.binary())], ["part", "indexed", "rolling"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def anchors(part: int, indexed: list[bytes], rolling: list[bytes]) -> pa.RecordBatch:
            blocks = np.sort(np.frombuffer(b"".join(indexed), np.uint32))
            distinct, counts = np.unique(blocks, return_counts=True)
            probes = np.frombuffer(b"".join(rolling), np.uint32)
            met = counts > 1
            if len(distinct):
                place = np.minimum(np.searchsorted(distinct, probes), len(distinct) - 1)
                met[place[distinct[place] == probes]] = True
            flags = np.zeros(1 << slice_bits, bool)
            flags[distinct[met] >> np.uint32(32 - slice_bits)] = True
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([np.packbits(flags).tobytes()], pa.binary())],
                ["part", "bits"])
        now, indexed, rolling = None, [], []
        for batch in batches:
            for part, one, two in zip(*(batch[name].to_pylist() for name in ("part", "indexed", "rolling"))):
                if part != now:
                    if now is not None:
                        yield anchors(now, indexed, rolling)
                    now, indexed, rolling = part, [], []
                indexed.append(one)
                rolling.append(two)
        if now is not None:
            yield anchors(now, indexed, rolling)

    slices = (docs.select("text").mapInArrow(probe, "part long, indexed binary, rolling binary")
                  .repartition("part").sortWithinPartitions("part")
                  .mapInArrow(match, "part long, bits binary"))
    bitmap = np.zeros((1 << bits, (1 << slice_bits) // 8), np.uint8)
    for row in slices.toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _anchored(found: Words, bitmap: np.ndarray, window: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start words of the windows that hold an anchor."""
    hashes, at = ngrams(found, block)
    bit = (hashes >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
    hit = np.zeros(len(found.hashes) + 1, np.int64)
    hit[at + 1] = bitmap[bit >> 3] >> (7 - (bit & 7)) & 1
    hits = np.cumsum(hit)
    hashes, at = ngrams(found, window)
    held = hits[at + window - block + 1] > hits[at]
    return hashes[held], at[held]


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, spans): the word ranges of each document that a smaller doc_id also has.

    ``spans`` holds (start, end) word numbers as 32-bit integers, merged and in order.
    """
    block = (window + 1) // 2
    bitmap = docs.sparkSession.sparkContext.broadcast(anchor_bitmap(docs, block))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per window whose first document must be found over all documents.

        Of equal windows within the batch only the smallest doc_id's is asked for. The others
        are repeats already; they travel as whole runs under a key of their own.
        """
        for batch in batches:
            for start, stop in chunks(batch["text"], 4 << 20):
                ids = batch["doc_id"].slice(start, stop - start).to_numpy()
                found = words(batch["text"].slice(start, stop - start))
                hashes, at = _anchored(found, bitmap.value, window, block)
                row = found.rows[at]
                order = np.lexsort((ids[row], hashes))
                group = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
                first = np.repeat(ids[row][order][group], np.diff(np.append(group, len(order)))) \
                    if len(order) else np.empty(0, np.int64)
                known = np.zeros(len(order), bool)
                known[order] = ids[row][order] > first
                runs, doc = at[known], row[known]
                opens = np.flatnonzero(np.append(True, (np.diff(runs) > 1) | (np.diff(doc) > 0))) \
                    if len(runs) else np.empty(0, np.int64)
                lengths = np.diff(np.append(opens, len(runs)))
                at, row, key = at[~known], row[~known], hashes[~known]
                runs, doc = runs[opens], doc[opens]
                own_key = mix(ids[doc].astype(np.uint64) * np.uint64(0x9E3779B1) + runs.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(key, own_key).view(np.int64)),
                     pa.array(np.append(ids[row], ids[doc])),
                     pa.array(np.append(at - found.first[row], runs - found.first[doc]).astype(np.int32)),
                     pa.array(np.append(np.zeros(len(at)), lengths).astype(np.int32))],
                    ["key", "doc_id", "start", "known"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, spans = None, []

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now], pa.int64()), pa.array([np.array(spans, np.int32).tobytes()], pa.binary())],
                ["doc_id", "spans"])
        for batch in batches:
            for doc_id, start, end in zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "end"))):
                if doc_id != now:
                    if spans:
                        yield done()
                    now, spans = doc_id, [[start, end]]
                elif start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
        if spans:
            yield done()

    asked = docs.where("doc_id is not null").mapInArrow(ask, "key long, doc_id long, start int, known int")
    end = F.col("start") + F.greatest("known", F.lit(1)) + (window - 1)
    return (asked.withColumn("first", F.min("doc_id").over(Window.partitionBy("key")))
                 .where("known > 0 or doc_id > first").select("doc_id", "start", end.alias("end"))
                 .repartition("doc_id").sortWithinPartitions("doc_id", "start")
                 .mapInArrow(merge, "doc_id long, spans binary"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without words that repeat a smaller doc_id.

    ``docs`` has doc_id (unique) and text; other columns are ignored. A word goes if any run of
    ``window`` words that covers it also occurs in a document with a smaller doc_id, judged on
    the input texts. The words kept are joined by one space. A null text has no words, and a
    row without doc_id is kept whole. Runs Spark jobs immediately.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                found = (text.as_py() or "").encode().split()
                kept, last = [], 0
                for start, end in np.frombuffer(spans.as_py() or b"", np.int32).reshape(-1, 2).tolist():
                    kept += found[last:start]
                    last = end
                kept += found[last:]
                counts.append(len(found))
                removed.append(len(found) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = materialize(repeated_spans(docs, window))
    return docs.join(broadcast_if_small(spans, "spans"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
