"""Cleaning and checking operators: null handling, deduplication, key and length checks.

All are plain DataFrame-to-DataFrame functions. Null tests are written as an
AND of ``IS NOT NULL`` (plus ``NOT isnan`` for floats) rather than
``na.drop``, because Spark pushes those predicates into the Parquet scan and
cannot push ``atleastnnonnulls``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.FloatType, T.DoubleType)


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    """``None`` or an empty list both mean every column."""
    if not columns:
        return list(df.columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; frame has {df.columns}")
    return list(columns)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATS)


def complete(df: DataFrame, columns: Sequence[str] | None = None,
             nan_is_null: bool = True) -> Column:
    """A predicate true when none of ``columns`` is null (nor NaN, for floats)."""
    tests = []
    for c in _columns(df, columns):
        tests.append(F.col(c).isNotNull())
        if nan_is_null and _is_float(df, c):
            tests.append(~F.isnan(F.col(c)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def null_rows(df: DataFrame) -> DataFrame:
    """Rows with a null in any column; NaN and empty strings are not null."""
    return df.where(~complete(df, None, nan_is_null=False))


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with null or NaN in any of ``columns`` (all when empty); repeats stay."""
    return df.where(complete(df, columns))


def drop_nulls_except(df: DataFrame, optional: Iterable[str]) -> DataFrame:
    """Remove incomplete rows, allowing nulls only in the ``optional`` columns."""
    optional = list(optional)
    missing = [c for c in optional if c not in df.columns]
    if missing:
        raise ValueError(f"optional columns {missing} are not in {df.columns}")
    rest = [c for c in df.columns if c not in optional]
    return df.where(complete(df, rest)) if rest else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each set of identical rows (nulls compare equal)."""
    return df.distinct()


def silver(df: DataFrame, optional: Iterable[str] = ()) -> DataFrame:
    """The silver rule: drop incomplete rows, then exact repeats."""
    return distinct_rows(drop_nulls_except(df, optional))


def order_keys(df: DataFrame, columns: Sequence[str], nulls_last: bool = True) -> list[Column]:
    """Ascending sort expressions; strings compare by code point, false before true."""
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()
            for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``: one shuffle on the key, one sort.

    ``order`` should cover every non-key column so the choice is repeatable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__cyclestar_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def distinct_by_key(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key (null is one key), the first by every other column ascending.

    Ordering is nulls last; an empty or missing key list means all columns,
    which is the same as :func:`distinct_rows`.
    """
    keys = _columns(df, keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return first_per_key(df, keys, order_keys(df, rest))


def key_violations(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Primary-key violations: key values held by two or more rows, and a null key.

    Returns the key columns and ``n_rows``. Aggregates map-side before the
    shuffle, so a hot key costs one partial count per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counts.where((F.col("n_rows") > 1) | any_null)


def length_violations(df: DataFrame, limits: Mapping[str, int], table_name: str,
                      key_column: str | None = None) -> DataFrame:
    """Strings longer than their limit, counting code points after trailing spaces go.

    One row per offending row and column: table_name, key_value, column_name, length.
    """
    key_column = key_column or df.columns[0]
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.char_length(F.rtrim(F.col(c))).alias("length"),
                 F.lit(n).alias("limit"))
        for c, n in limits.items()
    ])
    return (df.select(F.col(key_column).cast("string").alias("key_value"),
                      F.explode(per_column).alias("v"))
              .where(F.col("v.length") > F.col("v.limit"))
              .select(F.lit(table_name).alias("table_name"), "key_value",
                      F.col("v.column_name").alias("column_name"),
                      F.col("v.length").cast("int").alias("length")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, NaNs, empty strings and distinct non-null values.

    The rows of each distinct value are counted column by column, with map-side combining, so a
    hot value costs one counter per partition and a task never holds more than one column's
    values. All other figures follow from those counts. Floats are counted by their text, so every
    NaN is one value.
    """
    found = []
    for field in df.schema.fields:
        is_float, is_text = isinstance(field.dataType, _FLOATS), isinstance(field.dataType, T.StringType)
        value = F.col(f"`{field.name}`")
        counts = (df.select((value.cast("string") if is_float else value).alias("v"))
                    .groupBy("v").agg(F.count(F.lit(1)).alias("n")))

        def rows_where(test: Column, alias: str) -> Column:
            return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("bigint").alias(alias)
        found.append(counts.agg(
            rows_where(F.lit(True), "rows"), rows_where(F.col("v").isNull(), "null_count"),
            rows_where(F.col("v") == "NaN" if is_float else F.lit(False), "nan_count"),
            rows_where(F.col("v") == "" if is_text else F.lit(False), "empty_count"),
            F.count("v").alias("distinct_count"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionAll, found)
