"""Counts over a whole corpus in vectors of fixed size, and broadcasts behind a size check."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestar.config import materialize

#: Bytes of column data that a broadcast side may have.
BROADCAST_BYTES = 32 << 20
_PART = 1 << 15


def broadcast_if_small(side: DataFrame, *variable: str) -> DataFrame:
    """Mark a join side for broadcast if its measured size is within ``BROADCAST_BYTES``.

    Counts 8 bytes a column and the bytes of the ``variable`` columns. A larger side is
    returned as it is, for Spark to join by shuffle. ``side`` should be cheap to read twice.
    """
    sizes = [F.coalesce(F.octet_length(name), F.lit(0)) for name in variable]
    row = sum(sizes, F.lit(8 * len(side.columns)).cast("long"))
    size = side.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side


def release_memory() -> None:
    """Give the memory that this worker has freed back to the system, for the tasks of later jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def number_rows(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with ``name``: each row's place in the given order over the whole table, from 0.

    Rows are dealt by ranges of the order and numbered within each range; only the ranges' row
    counts are added up in one place. Rows that tie have neighbouring numbers.
    """
    dealt = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_range").agg(F.count("*").alias("_rows"))
                   .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    return (dealt.join(F.broadcast(starts), "_range")
                 .select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name)))


def count_vectors(rows: DataFrame, size: int,
                  tally: Callable[[pa.RecordBatch], Iterator[tuple[str, np.ndarray]]]) -> dict[str, np.ndarray]:
    """Total counts per name over all rows; ``tally`` yields a batch's names with the slots to count.

    Each task adds up its own vectors first. Their parts are then added across the cluster, so
    the driver receives one vector of ``size`` counts per name, however many rows there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, slots in tally(batch):
                if name not in totals:
                    totals[name] = np.zeros(size, np.int64)
                totals[name] += np.bincount(slots, minlength=size)
        for name, total in totals.items():
            for part in range(0, size, _PART):
                counts = total[part:part + _PART]
                if counts.any():
                    yield _row(name, part, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None
        for batch in batches:
            for name, part, raw in zip(*(batch[column].to_pylist() for column in ("name", "part", "counts"))):
                counts = np.frombuffer(raw, np.int64)
                if (name, part) == now:
                    total = total + counts
                    continue
                if now:
                    yield _row(*now, total)
                now, total = (name, part), counts
        if now:
            yield _row(*now, total)

    schema = "name string, part long, counts binary"
    summed = (rows.mapInArrow(count, schema).repartition("name", "part")
                  .sortWithinPartitions("name", "part").mapInArrow(add, schema))
    out: dict[str, np.ndarray] = {}
    for row in summed.toLocalIterator():
        counts = np.frombuffer(row.counts, np.int64)
        out.setdefault(row.name, np.zeros(size, np.int64))[row.part:row.part + len(counts)] = counts
    return dict(sorted(out.items()))


def _row(name: str, part: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), pa.array([part], pa.int64()), pa.array([counts.tobytes()], pa.binary())],
        ["name", "part", "counts"])
