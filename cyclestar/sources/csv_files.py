"""Reading landing CSV files from storage.

Two entry points:

* :func:`read_csv` is Spark's CSV reader bound to a declared schema: the
  header line is skipped, columns bind by position, and unparseable fields
  become null (the rest of the row is kept).
* :func:`read_lines` turns files into ``(file, line_no, line)`` rows, the
  shape every landing-line reader in :mod:`cyclestar.sources.landing` takes,
  so the stricter and more forgiving parsers there apply to real files.

Line numbers are computed without gathering a file into one task: each split
of a file (``_metadata.file_block_start``) is counted, splits are ordered by
their byte offset within the file, and a line's number is the count of lines
in earlier splits plus its position within its own split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar.spec import TableSpec


STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def literal_path(path: str) -> str:
    """A folder's path without trailing slash, in which no character acts as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path.rstrip("/"))


def read_csv(spark: SparkSession, path: str, table: TableSpec, header: bool = True) -> DataFrame:
    """Typed rows of comma-separated files under ``path`` with the table's declared schema."""
    return (spark.read.schema(table.schema)
                 .option("header", header).option("sep", ",").option("mode", "PERMISSIVE")
                 .option("quote", '"').option("escape", '"').option("enforceSchema", True)
                 .csv(path))


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every physical line of the text files under ``path``: file, line_no (from 1), line.

    ``file`` is the path relative to ``root`` when given (for example
    ``landing/trips/trips_000001.csv``), else the full path. A file outside
    ``root`` is an error. A trailing
    carriage return stays in the line, as in the file.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
                .select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("pos"),
                        F.col("value").alias("line")))
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("pos").alias("first_pos"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per file split, so this window holds a file's split list, never its lines.
    offsets = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, ["path", "block"]).select(
        "path", (F.col("before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line")
    name = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    if root is not None:
        # Compared without scheme and host, which a caller's root may leave out.
        place = F.regexp_replace(name, STORE, "")
        prefix = re.sub(STORE, "", root).rstrip("/") + "/"
        name = F.when(place.startswith(prefix), F.substring(place, len(prefix) + 1, 1 << 30)).otherwise(
            F.raise_error(F.concat(name, F.lit(f" is not under {root}"))))
    return numbered.select(name.alias("file"), "line_no", "line")
