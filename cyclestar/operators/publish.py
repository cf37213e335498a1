"""Writing tables: path tables, catalog tables, declared tables and JDBC targets.

Parquet has no transaction log, so a plain overwrite that fails part-way
leaves a table empty. Overwrites here are staged: the new rows are written to
a fresh folder or table first, checked, and only then swapped in. Schema
changes are checked before anything is written.

File-system work goes through Hadoop's ``FileSystem`` API, so the same code
runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar.spec import TableSpec


class SchemaChangeError(ValueError):
    """A write would change the type of a stored column."""


class TableExistsError(RuntimeError):
    """A create-only write found an existing table."""


# ---------------------------------------------------------------- file system helpers

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path pattern."""
    fs, p = _fs_path(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    return bool(matching_paths(spark, pattern))


def _rename_folder(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current call."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# ---------------------------------------------------------------- path tables

def write_path_create(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create a path table; raise if the path already holds anything."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise TableExistsError(f"{path} already exists")
    df.write.format(fmt).mode("errorifexists").save(path)


def merged_schema(stored: T.StructType, new: T.StructType) -> T.StructType:
    """Stored columns first, then new ones; a changed type is an error."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    for f in new.fields:
        if f.name in stored_types and stored_types[f.name] != f.dataType:
            raise SchemaChangeError(
                f"column {f.name!r} would change from {stored_types[f.name].simpleString()} "
                f"to {f.dataType.simpleString()}")
    extra = [T.StructField(f.name, f.dataType, True) for f in new.fields
             if f.name not in stored_types]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in stored.fields] + extra)


def _fill(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def write_path_replace(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace everything at ``path`` by new rows as one set of files.

    The rows go to a staging folder beside the path; only after that write succeeds is the old
    folder moved aside, the staging folder moved in, and the old folder removed.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging, retired = f"{path}.__staging-{token}", f"{path}.__retired-{token}"
    try:
        df.write.format(fmt).mode("errorifexists").partitionBy(*partition_by).save(staging)
    except Exception:
        delete_own_folder(spark, staging)
        raise
    had_old = path_exists(spark, path)
    if had_old:
        _rename_folder(spark, path, retired)
    try:
        _rename_folder(spark, staging, path)
    except Exception:
        if had_old:
            _rename_folder(spark, retired, path)
        raise
    if had_old:
        delete_own_folder(spark, retired)


def write_path_evolve(df: DataFrame, path: str, fmt: str = "parquet") -> T.StructType:
    """Replace a path table's rows, merging schemas; the old table survives a failure.

    Columns the stored table has but the new rows lack are kept as nulls and
    new columns are appended after the stored ones; see :func:`write_path_replace`
    for the swap. Returns the schema written.
    """
    spark = df.sparkSession
    schema = df.schema
    if path_exists(spark, path):
        schema = merged_schema(spark.read.format(fmt).load(path).schema, df.schema)
    write_path_replace(_fill(df, schema), path, fmt)
    return schema


# ---------------------------------------------------------------- catalog tables

def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def reset_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a database with all its tables and create it empty. Destructive by design."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    ensure_namespace(spark, name, location)


def _qualified(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_table(spark: SparkSession, name: str, table: TableSpec, fmt: str = "parquet") -> None:
    """Create an empty typed table unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(name)} ({table.ddl()}) USING {fmt}")


def recreate_table(spark: SparkSession, name: str, table: TableSpec, fmt: str = "parquet") -> None:
    """Drop a table if present and create it again, empty, with its declared columns."""
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(name)}")
    ensure_table(spark, name, table, fmt)


def write_table_create(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create a catalog table from rows; raise if the name exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)


def check_schema(df: DataFrame, table: TableSpec) -> None:
    """Raise unless the frame has exactly the declared column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in table.schema.fields]
    if got != want:
        raise SchemaChangeError(f"{table.name}: columns {got} differ from declared {want}")


def write_table_overwrite(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows; a failed write leaves the old table in place.

    The rows are written as a new staging table first. The old table is renamed
    aside, the staging table takes its name, and only then is the old one
    dropped; if the staging table cannot be renamed, the old one gets its name back.
    """
    spark = df.sparkSession
    staging = f"{name}__staging_{uuid.uuid4().hex[:10]}"
    try:
        df.write.format(fmt).mode("errorifexists").saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(staging)}")
        raise
    old = f"{name}__old_{uuid.uuid4().hex[:10]}" if spark.catalog.tableExists(name) else None
    if old:
        _rename_table(spark, name, old)
    try:
        _rename_table(spark, staging, name)
    except Exception:
        if old:
            _rename_table(spark, old, name)
        raise
    if old:
        spark.sql(f"DROP TABLE {_qualified(old)}")


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {_qualified(table)} RENAME TO {_qualified(new_name)}")


def publish_tables(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                   namespace: str, fmt: str = "parquet") -> None:
    """Overwrite a set of tables after checking every schema against its declaration.

    All schemas are checked before the first write, so a wrong frame stops
    the run with no table changed. Each table is then replaced on its own;
    no transaction spans them.
    """
    for name, df in tables.items():
        check_schema(df, specs[name])
    for name, df in tables.items():
        write_table_overwrite(df, f"{namespace}.{name}", fmt)


# ---------------------------------------------------------------- relational targets

def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
               max_connections: int = 8) -> None:
    """Bulk-load rows into a relational table over at most ``max_connections``.

    Rows should be validated before this call: Spark commits each partition
    on its own connection, so a failing partition leaves the others written.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(max_connections))
    df.coalesce(max_connections).write.jdbc(url, table, mode=mode, properties=props)
