"""Token ids of a corpus in wavelet-matrix shards that answer queries while compressed.

Each file holds one shard: whole documents in ascending doc_id order, their token ids as
one bit-plane per id bit, and running counts of ones. Reading a token, counting a token and
finding its occurrences touch one bit per plane; nothing needs the other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar.llm.gathering import broadcast_if_small
from cyclestar.llm.tokens import encoded_documents, encoder, tokenizer_json

#: Tokens at which a shard is closed; it ends with the document that reaches them.
SHARD_TOKENS = 1 << 21
_COUNT_BYTES = 64
SHARD_SCHEMA = ("first_doc long, number long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """A sequence of ids below ``2**len(planes)``, one packed bit-plane per bit, highest first.

    Below each plane the sequence continues with all zeros of the plane first, then all ones.
    ``counts`` holds each plane's ones before every 512th bit.
    """

    def __init__(self, length: int, planes: list[bytes], counts: list[bytes]):
        self.length = length
        self._planes = [np.frombuffer(plane, np.uint8) for plane in planes]
        self._counts = [np.frombuffer(count, np.uint32) for count in counts]
        self._zeros = [length - self._ones(level, length) for level in range(len(planes))]

    @staticmethod
    def build(values: np.ndarray, bits: int) -> tuple[list[bytes], list[bytes]]:
        """The planes and counts of a sequence."""
        planes, counts = [], []
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            ones = (values & values.dtype.type(1 << (bits - 1 - level))) != 0
            plane = np.packbits(ones)
            blocks = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _COUNT_BYTES),
                                     dtype=np.uint32) if len(plane) else np.empty(0, np.uint32)
            planes.append(plane.tobytes())
            counts.append(np.append(np.uint32(0), np.cumsum(blocks, dtype=np.uint32)).tobytes())
            values = np.concatenate((np.compress(~ones, values), np.compress(ones, values)))
        return planes, counts

    def _ones(self, level: int, stop: int) -> int:
        """Ones of a plane before bit ``stop``."""
        byte = stop >> 3
        block = byte // _COUNT_BYTES
        plane = self._planes[level]
        total = int(self._counts[level][block])
        total += int(np.bitwise_count(plane[block * _COUNT_BYTES:byte]).sum())
        return total + (int(plane[byte] >> (8 - (stop & 7))).bit_count() if stop & 7 else 0)

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Where a plane's ``nth`` (from 0) one or zero is."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones(level, middle)
            low, high = (middle, high) if (ones if bit else middle - ones) <= nth else (low, middle)
        return low

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level, plane in enumerate(self._planes):
            bit = int(plane[position >> 3]) >> (7 - (position & 7)) & 1
            ones = self._ones(level, position)
            position = self._zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self._planes)):
            first, last = self._ones(level, start), self._ones(level, stop)
            if value >> (len(self._planes) - 1 - level) & 1:
                start, stop = self._zeros[level] + first, self._zeros[level] + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        if value >> len(self._planes):
            return 0
        start, stop = self._range(value, start, self.length if stop is None else stop)
        return stop - start

    def find(self, value: int, nth: int) -> int:
        """The position of the id's ``nth`` occurrence, from 0."""
        if not 0 <= nth < self.count(value):
            raise IndexError(nth)
        position = self._range(value, 0, self.length)[0] + nth
        for level in reversed(range(len(self._planes))):
            bit = value >> (len(self._planes) - 1 - level) & 1
            position = self._select(level, bit, position - bit * self._zeros[level])
        return position

    def values(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self._planes) <= 16 else np.uint32
        below = np.zeros(self.length, kind)
        for shift, level in enumerate(reversed(range(len(self._planes)))):
            ones = np.unpackbits(self._planes[level], count=self.length).view(bool)
            values = np.empty(self.length, kind)
            values[~ones] = below[:self._zeros[level]]
            values[ones] = below[self._zeros[level]:] | kind(1 << shift)
            below = values
        return below.astype(np.uint32)


def shard_of(row) -> WaveletMatrix:
    """The wavelet matrix in one row of a shard file."""
    return WaveletMatrix(row["n_tokens"], list(row["planes"]), list(row["counts"]))


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize every document and write the shards under ``path``, one file each.

    ``docs`` has doc_id and text; a null text is empty, and every document ends with
    ``end_id``. Documents are laid out in ascending doc_id order, those without one first.
    """
    definition = tokenizer_json(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        bits = max(encode.vocabulary - 1, end_id).bit_length()
        end = end_id.to_bytes(4, "little")
        number, size, doc_ids, parts = 0, 0, [], []

        def close() -> pa.RecordBatch:
            planes, counts = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"), bits)
            lengths = [len(part) // 4 for part in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array([doc_ids[0]], pa.int64()), pa.array([number]), pa.array([size // 4]),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([planes], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.binary()))],
                ["first_doc", "number", "n_tokens", "doc_ids", "lengths", "planes", "counts"])
        for doc_id, ids in encoded_documents(batches, encode):
            doc_ids.append(doc_id)
            parts.append(ids + end)
            size += len(parts[-1])
            if size >= 4 * SHARD_TOKENS:
                yield close()
                number, size, doc_ids, parts = number + 1, 0, [], []
        if parts:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
         .sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA)
         .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's token ids and how many ids precede them in all files.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = shard_of(row).values().astype("<u4").tobytes()
                doc_ids, ends = pa.array(row["doc_ids"], pa.int64()), np.cumsum(row["lengths"])
                starts = np.append(0, ends[:-1])
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[part], pa.array(row["shard_start"] + starts[part]),
                         pa.array([raw[4 * a:4 * b] for a, b in zip(starts[part], ends[part])], pa.binary())],
                        ["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per shard, so a window over all of them stays small.
    before = Window.orderBy("first_doc", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select(F.col("first_doc").alias("shard_doc"), F.col("number").alias("shard_number"),
                            F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    placed = shards.join(broadcast_if_small(offsets), F.col("first_doc").eqNullSafe(F.col("shard_doc"))
                         & (F.col("number") == F.col("shard_number")))
    return (placed.select("n_tokens", "doc_ids", "lengths", "planes", "counts", "shard_start")
                  .mapInArrow(unfold, "doc_id long, start long, ids binary"))


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(first_doc, number, occurrences, first_position): a token's count and first place per shard."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = shard_of(row)
                count = matrix.count(token)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["first_doc"]], pa.int64()), pa.array([row["number"]]), pa.array([count]),
                     pa.array([matrix.find(token, 0) if count else None], pa.int64())],
                    ["first_doc", "number", "occurrences", "first_position"])

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(
        look, "first_doc long, number long, occurrences long, first_position long")
