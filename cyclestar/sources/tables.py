"""Reading the source tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy; filters and column selections made later reach the
    Parquet reader (pushed filters, pruned read schema).
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
