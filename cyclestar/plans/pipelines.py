"""The warehouse pipelines: landing to bronze, bronze to silver, gold, strict loads.

Every location is an argument (a :class:`Layout`); nothing reads a global
path. Each stage writes through the staged writers in
:mod:`cyclestar.operators.publish`, so a failed stage leaves its tables as
they were, and every stage can be re-run: bronze and gold overwrite, silver
overwrites (rather than failing on its second run).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.config import materialize, use_utc
from cyclestar.operators import publish, quality
from cyclestar.operators.shape import conform
from cyclestar.plans import bikeshare, calendar
from cyclestar.sources import csv_files, landing

ENTITIES = ("riders", "payments", "stations", "trips")


@dataclass(frozen=True)
class Layout:
    """Where a warehouse keeps its layers.

    ``root`` holds the bronze path tables and the namespaces' folders;
    ``silver`` and ``gold`` name the catalog namespaces.
    """

    root: str
    silver: str = "silver"
    gold: str = "gold"
    fmt: str = "parquet"

    def bronze_path(self, entity: str) -> str:
        return f"{self.root.rstrip('/')}/bronze/{entity}"

    def namespace_location(self, namespace: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}.db"

    def table(self, namespace: str, name: str) -> str:
        return f"{namespace}.{name}"


def resolve_as_of(as_of: str | _dt.date | None) -> _dt.date:
    """The run date, resolved once per run so every table sees the same day."""
    return _dt.date.today() if as_of is None else _dt.date.fromisoformat(str(as_of))


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


# ---------------------------------------------------------------- landing to bronze

def ingest_landing_to_bronze(landing_lines: DataFrame, layout: Layout, header: bool = True) -> DataFrame:
    """Parse every entity's landing files and overwrite its bronze path table.

    ``header`` tells whether line 1 of each file is a header.
    Returns one row per entity: entity, bronze_rows, rows_with_null (NaN is
    not null), counted from the tables as written.
    """
    spark = landing_lines.sparkSession
    use_utc(spark)
    stats = []
    for entity in ENTITIES:
        rows = landing.read_entity(landing_lines, entity, header=header).select(*spec.SOURCES[entity].columns)
        path = layout.bronze_path(entity)
        publish.write_path_evolve(rows, path, layout.fmt)
        stored = spark.read.format(layout.fmt).load(path)
        any_null = ~quality.complete(stored, nan_is_null=False)
        stats.append(stored.agg(F.count(F.lit(1)).alias("bronze_rows"),
                                F.count_if(any_null).alias("rows_with_null"))
                           .select(F.lit(entity).alias("entity"), "bronze_rows", "rows_with_null"))
    return reduce(DataFrame.unionAll, stats)


def ingest_csv_folder(spark: SparkSession, root: str, layout: Layout, header: bool = True) -> DataFrame:
    """Land the files ``landing/<entity>/*.csv`` below ``root`` as the four bronze tables.

    Returns file (its path below ``root``), entity, bronze_rows and rows_with_null for each file
    with data. If there is no landing file, it raises FileNotFoundError and bronze stays as it was.
    """
    use_utc(spark)
    lines = _lines_of_folder(spark, root)
    ingest_landing_to_bronze(lines, layout, header)
    return reduce(DataFrame.unionAll, [_counts_by_file(lines, entity, header) for entity in ENTITIES])


def _lines_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all landing files below ``root``; it is an error if there are none."""
    pattern = f"{csv_files.literal_path(root)}/{landing.LANDING_PREFIX}*/*.csv"
    if publish.any_path(spark, pattern):
        lines = materialize(csv_files.read_lines(spark, pattern, root=root)
                            .where(landing.entity_of("file").isin(*ENTITIES)))
        if not lines.isEmpty():
            return lines
    raise FileNotFoundError(f"no landing files in {root}")


def _counts_by_file(lines: DataFrame, entity: str, header: bool) -> DataFrame:
    rows = landing.read_entity(lines, entity, header=header)
    any_null = ~quality.complete(rows, spec.SOURCES[entity].columns, nan_is_null=False)
    return (rows.groupBy("file")
                .agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(any_null).alias("rows_with_null"))
                .select("file", F.lit(entity).alias("entity"), "bronze_rows", "rows_with_null"))


def read_bronze(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {e: spark.read.format(layout.fmt).load(layout.bronze_path(e)) for e in ENTITIES}


# ---------------------------------------------------------------- bronze to silver

def clean_bronze_to_silver(bronze: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Apply the silver rule to each bronze table and overwrite the silver tables.

    Returns table_name, bronze_rows, silver_rows per table.
    """
    spark = next(iter(bronze.values())).sparkSession
    publish.ensure_namespace(spark, layout.silver, layout.namespace_location(layout.silver))
    stats = []
    for name, df in bronze.items():
        target = layout.table(layout.silver, name)
        publish.write_table_overwrite(bikeshare.silver_table(df, name), target, layout.fmt)
        tagged = (df.select(F.lit(1).alias("b"), F.lit(0).alias("s"))
                    .unionAll(spark.table(target).select(F.lit(0), F.lit(1))))
        stats.append(tagged.agg(F.sum("b").cast("bigint").alias("bronze_rows"),
                                F.sum("s").cast("bigint").alias("silver_rows"))
                     .select(F.lit(name).alias("table_name"), "bronze_rows", "silver_rows"))
    return reduce(DataFrame.unionAll, stats)


def read_silver(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {e: spark.table(layout.table(layout.silver, e)) for e in ENTITIES}


# ---------------------------------------------------------------- gold

def declare_gold(spark: SparkSession, layout: Layout) -> list[str]:
    """Create the gold namespace and its six declared tables; safe to repeat."""
    publish.ensure_namespace(spark, layout.gold, layout.namespace_location(layout.gold))
    names = []
    for name, table in spec.GOLD.items():
        publish.ensure_table(spark, layout.table(layout.gold, name), table, layout.fmt)
        names.append(name)
    return names


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table and column of a namespace, as the catalog has them, with the table's row count."""
    found = []
    for table in spark.catalog.listTables(namespace):
        rows = spark.table(f"{namespace}.{table.name}")
        columns = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(rows.schema.fields)]
        described = spark.createDataFrame(columns, "position int, column_name string, data_type string")
        found.append(described.select(F.lit(table.name).alias("table_name"), "*").crossJoin(
            rows.agg(F.count(F.lit(1)).alias("row_count"))))
    return reduce(DataFrame.unionAll, found)


#: Declared columns that the source data cannot fill; they stay null.
OPTIONAL_GOLD = {"fact_payments": {"trip_id"}}


def build_gold(silver: Mapping[str, DataFrame], holidays: DataFrame,
               as_of: str | _dt.date | None, fiscal_start: int = 1) -> dict[str, DataFrame]:
    """The six gold frames, conformed to their declared schemas.

    ``dim_dates`` spans the earliest to the latest silver payment date or trip
    start date, so every payment's date key has a calendar row. The span is
    computed inside the plan; nothing is collected.
    """
    run_date = resolve_as_of(as_of)
    trips, riders = silver["trips"], silver["riders"]
    payments, stations = silver["payments"], silver["stations"]
    dates = payments.select(F.col("date").alias("d")).unionAll(
        trips.select(F.to_date("start_at").alias("d")))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = calendar.day_span(payments.sparkSession, bounds)
    frames = {
        "dim_dates": calendar.calendar(days, run_date, fiscal_start, holidays),
        "dim_users": bikeshare.dim_users(riders),
        "dim_trips": bikeshare.dim_trips(trips),
        "dim_stations": bikeshare.dim_stations(stations),
        "fact_payments": bikeshare.fact_payments_trip_grain(payments, trips),
        "fact_trips": bikeshare.fact_trips(trips, riders, run_date),
    }
    for name, df in frames.items():
        missing = set(spec.GOLD[name].schema.names) - set(df.columns) - OPTIONAL_GOLD.get(name, set())
        if missing:
            raise publish.SchemaChangeError(f"{name}: no column {', '.join(sorted(missing))}")
    return {name: conform(df, spec.GOLD[name].schema) for name, df in frames.items()}


def publish_gold(silver: Mapping[str, DataFrame], holidays: DataFrame, layout: Layout,
                 as_of: str | _dt.date | None = None, fiscal_start: int = 1) -> DataFrame:
    """Build and overwrite the gold tables; returns table_name, row_count."""
    spark = next(iter(silver.values())).sparkSession
    use_utc(spark)
    frames = build_gold(silver, holidays, as_of, fiscal_start)
    declare_gold(spark, layout)
    publish.publish_tables(frames, spec.GOLD, layout.gold, layout.fmt)
    return reduce(DataFrame.unionAll, [
        _count_row(spark.table(layout.table(layout.gold, n)), table_name=n) for n in frames])


def refresh_warehouse(landing_lines: DataFrame, holidays: DataFrame, layout: Layout,
                      as_of: str | _dt.date | None = None) -> DataFrame:
    """Landing to bronze, bronze to silver, gold declaration and gold publishing, in order.

    A failing stage raises and the later stages do not run, so their tables
    keep their previous contents. Returns layer, table_name, row_count.
    """
    spark = landing_lines.sparkSession
    run_date = resolve_as_of(as_of)
    bronze_stats = ingest_landing_to_bronze(landing_lines, layout)
    bronze_counts = bronze_stats.select(F.lit("bronze").alias("layer"),
                                        F.col("entity").alias("table_name"),
                                        F.col("bronze_rows").alias("row_count"))
    silver_stats = clean_bronze_to_silver(read_bronze(spark, layout), layout)
    silver_counts = silver_stats.select(F.lit("silver").alias("layer"), "table_name",
                                        F.col("silver_rows").alias("row_count"))
    declare_gold(spark, layout)
    gold_counts = publish_gold(read_silver(spark, layout), holidays, layout, run_date).select(
        F.lit("gold").alias("layer"), "table_name", "row_count")
    return bronze_counts.unionAll(silver_counts).unionAll(gold_counts)


# ---------------------------------------------------------------- strict load

STRICT_REASONS = ("field_count", "bad_value", "null_key", "duplicate_key", "too_long")


class StrictLoadError(ValueError):
    """Landing lines break the constrained-table rules; nothing was published."""

    def __init__(self, violations: DataFrame):
        super().__init__("landing files break the strict load rules; no table was changed")
        self.violations = violations


def strict_violations(landing_lines: DataFrame, header: bool = True) -> DataFrame:
    """Every (line, reason) that breaks the constrained-table rules, all four entities.

    Reasons: field_count, bad_value, null_key (empty first field),
    duplicate_key (a first field shared with another line of the entity; all
    such lines), too_long (a string over its declared length, trailing spaces
    ignored). Duplicates are found by counting keys (combined map-side) and
    joining the counts back, so a hot key is never gathered into one task.
    """
    parts = []
    for entity in ENTITIES:
        sp = spec.SOURCES[entity]
        lines = landing.field_count_and_value_checks(
            landing.strict_fields(landing_lines, entity, header=header), entity, spec.strict_table(sp))
        key = F.get(F.col("fields"), 0)
        lines = lines.withColumn("key", key)
        dup_keys = (lines.where(F.col("key") != "").groupBy("key")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key"))
        lines = lines.join(dup_keys.withColumn("dup", F.lit(True)), "key", "left")
        too_long = [F.char_length(F.rtrim(F.get(F.col("fields"), sp.columns.index(c)))) > n
                    for c, n in sp.max_lengths.items()]
        long_any = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in too_long],
                          F.lit(False))
        flags = F.array(
            F.when(~F.col("count_ok"), F.lit("field_count")),
            F.when(~F.col("values_ok"), F.lit("bad_value")),
            F.when(F.col("key") == "", F.lit("null_key")),
            F.when(F.col("dup"), F.lit("duplicate_key")),
            F.when(long_any, F.lit("too_long")))
        parts.append(lines.select("entity", "file", "line_no",
                                  F.explode(F.array_compact(flags)).alias("reason")))
    return reduce(DataFrame.unionAll, parts)


def strict_load(landing_lines: DataFrame, namespace: str, location: str | None = None,
                fmt: str = "parquet", header: bool = True) -> dict[str, str]:
    """Publish tables rider, payment, station and trip only if no line breaks a rule.

    All four entities are staged and checked before anything is written; on
    any violation :class:`StrictLoadError` is raised and every target stays as
    it was. Values are stored as they were written: amounts keep all their decimals.
    Returns the published table names.
    """
    spark = landing_lines.sparkSession
    use_utc(spark)
    violations = strict_violations(landing_lines, header)
    if violations.limit(1).count() > 0:
        raise StrictLoadError(violations)
    staged = {e: landing.strict_typed_rows(landing_lines, e, header=header, table=spec.strict_table(spec.SOURCES[e]))
                        .select(*spec.SOURCES[e].columns) for e in ENTITIES}
    publish.ensure_namespace(spark, namespace, location)
    names = {}
    for entity, df in staged.items():
        name = f"{namespace}.{spec.STRICT_TABLE_NAMES[entity]}"
        publish.write_table_overwrite(df, name, fmt)
        names[entity] = name
    return names


def strict_load_folder(spark: SparkSession, root: str, namespace: str, location: str | None = None,
                       header: bool = True) -> dict[str, str]:
    """:func:`strict_load` of the files ``landing/<entity>/*.csv`` below ``root``."""
    return strict_load(_lines_of_folder(spark, root), namespace, location, header=header)
