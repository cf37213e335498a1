"""Projection, type conformance and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns by name to ``schema``; missing nullable columns become null.

    Casting a double to an integer truncates toward zero.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_types(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Recast the named columns in place."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def preview(df: DataFrame, n: int = 3, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order (nulls first), a repeatable sample of a table.

    ``order`` defaults to every column; Spark plans this as a top-k, so each
    task keeps only ``n`` rows and the data is never fully sorted.
    """
    order = list(order) if order else list(df.columns)
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order + rest]).limit(n)


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000,
                spread: bool = False) -> DataFrame:
    """Each row repeated ``count_column`` times (rows with a count below 1 are dropped).

    A count is expanded in chunks of at most ``chunk`` copies, so no task
    ever holds more than one chunk's array, however large the count; the
    copies are streamed out. With ``spread`` the chunk rows are shuffled
    before they are expanded, so one row with a huge count becomes many
    tasks' work; that costs one shuffle of the rows before expansion, worth
    it when the output is much larger than the input.
    """
    n = F.col(count_column).cast("bigint")
    last_chunk = F.floor((n - F.lit(1)) / F.lit(chunk)).cast("bigint")
    pieces = (df.where(n >= 1)
                .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk))))
    if spread:
        pieces = pieces.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("__chunk") * F.lit(chunk))
    return (pieces.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
                  .drop("__chunk", "__copy"))
