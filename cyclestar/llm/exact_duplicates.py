"""Exact duplicates against a history of documents, looked up by minimal perfect hashing.

The history's distinct text digests are cut into buckets. Each bucket has a minimal perfect
hash function, whose slots hold the full digest, the document that stays and the number of
copies. A document hashes to one slot and is a repeat only if the slot's digest is its own,
byte for byte. Documents that the history lacks are grouped among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.llm.textgrams import mix

#: Distinct digests per bucket on average, and lookups that one task makes in a bucket.
BUCKET_DIGESTS = 100_000
TASK_LOOKUPS = 1_000_000
DIGEST_BYTES = 32
_LEVEL_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1`` without storing them.

    Each level has a bit per remaining key. Keys alone in their bit stay there; the others go
    on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self._levels = levels
        self._before = [np.cumsum(level) - level for level in levels]
        sizes = [int(level.sum()) for level in levels]
        self._base = np.concatenate(([0], np.cumsum(sizes))).tolist()

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _LEVEL_STEP & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Keys must be distinct 64-bit values."""
        levels = []
        while len(keys):
            size = len(keys)
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or any number, for keys it was not built on."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self._levels):
            at = self._place(keys[left], level, len(bits))
            here = bits[at]
            out[left[here]] = self._base[level] + self._before[level][at[here]]
            left = left[~here]
        return out

    def pack(self) -> tuple[bytes, bytes]:
        """Level sizes and bits, for ``unpack``."""
        sizes = np.array([len(level) for level in self._levels], np.int64)
        return sizes.tobytes(), b"".join(np.packbits(level).tobytes() for level in self._levels)

    @classmethod
    def unpack(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        raw, levels, at = np.frombuffer(bits, np.uint8), [], 0
        for size in np.frombuffer(sizes, np.int64).tolist():
            levels.append(np.unpackbits(raw[at:at + (size + 7) // 8], count=size).astype(bool))
            at += (size + 7) // 8
        return cls(levels)


def _keys(digests: np.ndarray) -> np.ndarray:
    """64-bit keys of digests given as rows of four 64-bit words."""
    return mix(digests[:, 0] ^ mix(digests[:, 1]))


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a text in UTF-8, as 32 bytes; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256))


def digest_index(history: DataFrame) -> DataFrame:
    """One row per bucket of the distinct digests in ``history`` (doc_id, digest)."""
    slots = materialize(history.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count(F.lit(1)).alias("copies")))
    buckets = max(1, slots.count() // BUCKET_DIGESTS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bucket(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks()
            digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 4)
            hashed = PerfectHash.build(_keys(digests))
            order = np.argsort(hashed.lookup(_keys(digests)))
            keep = rows["keep_id"].combine_chunks().take(pa.array(order))
            copies = rows["copies"].to_numpy()[order]
            sizes, bits = hashed.pack()
            blob = lambda value: pa.array([value], pa.binary())
            return pa.RecordBatch.from_arrays(
                [rows["bucket"].combine_chunks()[:1], pa.array([copies.sum()]), blob(sizes), blob(bits),
                 blob(digests[order].tobytes()), pa.array([keep.to_pylist()], pa.list_(pa.int64())),
                 blob(copies.tobytes())],
                ["bucket", "documents", "sizes", "bits", "digests", "keep_ids", "copies"])
        yield from (bucket(parts) for parts in _runs(batches, "bucket"))

    return materialize(
        slots.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(build, "bucket long, documents long, sizes binary, bits binary, digests binary, "
                                "keep_ids array<long>, copies binary")
             .withColumn("buckets", F.lit(buckets)))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[pa.RecordBatch]]:
    """Slices of sorted batches that share one key."""
    now, parts = None, []
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            if parts and values[start] != now:
                yield parts
                parts = []
            now = values[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield parts


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) of ``docs`` (doc_id, digest); null where the index lacks it.

    A bucket's lookups are dealt over as many tasks as they need, each with a copy of the
    bucket, and stream past it, so a digest that a third of all rows share is no bottleneck.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = None
        for batch in batches:
            place = batch["bits"].is_valid().to_numpy(zero_copy_only=False)
            cuts = [*np.flatnonzero(place).tolist(), len(place)]
            for start, stop in zip([0, *cuts] if cuts[0] else cuts, cuts if cuts[0] else cuts[1:]):
                rows = batch.slice(start, stop - start)
                if place[start]:
                    row = rows.slice(0, 1).to_pylist()[0]
                    hashed = PerfectHash.unpack(row["sizes"], row["bits"])
                    digests = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
                    keep_ids = pa.array(row["keep_ids"], pa.int64())
                    copies = np.frombuffer(row["copies"], np.int64)
                    rows = rows.slice(1)
                if not len(rows):
                    continue
                own = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 4)
                slot = hashed.lookup(_keys(own))
                member = (slot >= 0) & (digests[slot] == own).all(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["digest"], keep_ids.take(pa.array(slot, mask=~member)),
                     pa.array(copies[slot], mask=~member)], ["doc_id", "digest", "keep_id", "group_size"])

    if not index.take(1):
        return docs.select("doc_id", "digest", F.lit(None).cast("long").alias("keep_id"),
                           F.lit(None).cast("long").alias("group_size"))
    buckets = index.select("buckets").first()[0]
    shares = F.ceil(F.col("documents") / TASK_LOOKUPS)
    asked = (docs.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
                 .join(index.select("bucket", shares.alias("shares")), "bucket", "left")
                 .withColumn("share", F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1))))
                 .select("bucket", "share", "doc_id", "digest"))
    copied = index.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop(
        "documents", "buckets")
    return (asked.unionByName(copied, allowMissingColumns=True)
                 .repartition("bucket", "share")
                 .sortWithinPartitions("bucket", "share", F.col("bits").isNull())
                 .mapInArrow(search, "doc_id long, digest binary, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) of every row of ``docs``.

    ``docs`` and ``history`` have doc_id and text; other columns are ignored. Texts are equal
    when their bytes are; a null text is empty. Without ``history``, the documents are judged
    among themselves. A text in the history belongs to its largest doc_id there; other texts to
    their largest doc_id in ``docs``. Only that document is kept. Copies without doc_id are
    kept only if no copy has one. Runs Spark jobs immediately.
    """
    own = docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
    if history is None:
        past = own = materialize(own)
    else:
        past = history.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
    found = materialize(look_up(own, digest_index(past)))
    new = found.where("group_size is null").select("doc_id", "digest")
    groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (found.where("group_size is not null")
                 .unionByName(new.join(groups, "digest"))
                 .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
