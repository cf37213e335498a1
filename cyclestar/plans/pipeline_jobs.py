"""Runnable pipeline and table-writing jobs over a data folder.

Each job writes into a fresh location under the session's shared checkpoint
folder (and fresh catalog namespaces), runs the stage, and returns what it
reads back, so a run never disturbs another run's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.config import DEFAULT_AS_OF, fresh_location, fresh_name
from cyclestar.operators import publish
from cyclestar.plans import pipelines
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.landing_jobs import read_csv_sql
from cyclestar.plans.sql_common import (SILVER_PAYMENTS, SILVER_RIDERS, SILVER_STATIONS,
                                        SILVER_TRIPS)


def fresh_layout(spark: SparkSession, label: str) -> pipelines.Layout:
    return pipelines.Layout(root=fresh_location(spark, label), silver=fresh_name("silver"),
                            gold=fresh_name("gold"))


# ---------------------------------------------------------------- table writers

def write_path_create_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a path table from stations; a second create must fail and change nothing."""
    stations = Inputs(spark, data_dir).raw("stations")
    path = fresh_location(spark, "write_path_create")
    publish.write_path_create(stations, path)
    try:
        publish.write_path_create(stations.limit(1), path)
    except publish.TableExistsError:
        pass
    else:
        raise AssertionError("a second create at the same path must fail")
    return spark.read.parquet(path)


def write_path_evolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite (station_id, name) with (station_id, latitude, longitude), merging schemas."""
    stations = Inputs(spark, data_dir).raw("stations")
    path = fresh_location(spark, "write_path_evolve")
    publish.write_path_evolve(stations.select("station_id", "name"), path)
    publish.write_path_evolve(stations.select("station_id", "latitude", "longitude"), path)
    try:
        publish.write_path_evolve(stations.select("station_id",
                                                  F.col("name").alias("latitude")), path)
    except publish.SchemaChangeError:
        pass
    else:
        raise AssertionError("a changed column type must be rejected")
    return spark.read.parquet(path)


def write_table_create_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from riders in a fresh namespace; a second create fails."""
    riders = Inputs(spark, data_dir).raw("riders")
    namespace = fresh_name("tables")
    publish.ensure_namespace(spark, namespace, fresh_location(spark, namespace))
    name = f"{namespace}.riders"
    publish.write_table_create(riders, name)
    try:
        publish.write_table_create(riders.limit(1), name)
    except publish.TableExistsError:
        pass
    else:
        raise AssertionError("a second create under the same name must fail")
    return spark.table(name)


def recreate_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a table `station` with stations, recreate it empty, and describe it."""
    stations = Inputs(spark, data_dir).raw("stations")
    namespace = fresh_name("relational")
    publish.ensure_namespace(spark, namespace, fresh_location(spark, namespace))
    name = f"{namespace}.station"
    publish.write_table_create(stations, name)
    publish.recreate_table(spark, name, spec.STATIONS)
    described = [(i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(spark.table(name).schema.fields)]
    columns = spark.createDataFrame(described, "position int, column_name string, data_type string")
    return columns.withColumn("row_count", F.expr(f"(SELECT count(*) FROM {name})"))


RECREATE_TABLE_SQL = """SELECT * FROM (VALUES (1, 'station_id', 'string', 0::BIGINT),
  (2, 'name', 'string', 0::BIGINT), (3, 'latitude', 'float', 0::BIGINT),
  (4, 'longitude', 'float', 0::BIGINT)) t(position, column_name, data_type, row_count)"""

WRITE_PATH_CREATE_SQL = "SELECT * FROM stations"
WRITE_TABLE_CREATE_ONLY_SQL = "SELECT * FROM riders"
WRITE_PATH_EVOLVE_SQL = "SELECT station_id, NULL::VARCHAR AS name, latitude, longitude FROM stations"


# ---------------------------------------------------------------- pipelines

def ingest_landing_to_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all landing files as four bronze path tables; returns per-entity counts."""
    lines = Inputs(spark, data_dir).raw("landing_lines")
    return pipelines.ingest_landing_to_bronze(lines, fresh_layout(spark, "ingest"))


def _any_null(entity: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in spec.SOURCES[entity].columns)


INGEST_LANDING_TO_BRONZE_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*) AS bronze_rows, count(*) FILTER (WHERE {_any_null(e)}) "
    f"AS rows_with_null FROM ({read_csv_sql(e)})" for e in pipelines.ENTITIES)


def clean_bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four source tables (as bronze) into silver tables; returns counts."""
    src = Inputs(spark, data_dir)
    bronze = {e: src.raw(e) for e in pipelines.ENTITIES}
    return pipelines.clean_bronze_to_silver(bronze, fresh_layout(spark, "clean"))


CLEAN_BRONZE_TO_SILVER_SQL = f"""WITH {SILVER_RIDERS}, {SILVER_PAYMENTS}, {SILVER_STATIONS},
{SILVER_TRIPS}
SELECT 'riders' AS table_name, (SELECT count(*) FROM riders) AS bronze_rows,
       (SELECT count(*) FROM silver_riders) AS silver_rows
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM silver_payments)
UNION ALL SELECT 'stations', (SELECT count(*) FROM stations), (SELECT count(*) FROM silver_stations)
UNION ALL SELECT 'trips', (SELECT count(*) FROM trips), (SELECT count(*) FROM silver_trips)"""


def publish_gold_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean the source tables to silver, then build and publish gold; returns counts."""
    src = Inputs(spark, data_dir)
    layout = fresh_layout(spark, "gold")
    pipelines.clean_bronze_to_silver({e: src.raw(e) for e in pipelines.ENTITIES}, layout)
    silver = pipelines.read_silver(spark, layout)
    return pipelines.publish_gold(silver, src.raw("holidays"), layout, as_of)


PUBLISH_GOLD_SQL = f"""WITH {SILVER_RIDERS}, {SILVER_PAYMENTS}, {SILVER_STATIONS}, {SILVER_TRIPS},
per_rider AS (SELECT rider_id, count(*) n FROM silver_trips GROUP BY 1),
d AS (SELECT date AS d FROM silver_payments UNION ALL SELECT CAST(start_at AS DATE) FROM silver_trips)
SELECT 'dim_dates' AS table_name, (SELECT max(d) - min(d) + 1 FROM d) AS row_count
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM silver_riders)
UNION ALL SELECT 'dim_trips', (SELECT count(*) FROM silver_trips)
UNION ALL SELECT 'dim_stations', (SELECT count(*) FROM silver_stations)
UNION ALL SELECT 'fact_payments', (SELECT sum(greatest(coalesce(n, 0), 1)) FROM silver_payments p
                                   LEFT JOIN per_rider r ON r.rider_id = p.rider_id)
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM silver_trips t JOIN silver_riders r
                                ON r.rider_id = t.rider_id)"""


def refresh_warehouse_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landing to gold in one call; returns layer, table and row count."""
    src = Inputs(spark, data_dir)
    return pipelines.refresh_warehouse(src.raw("landing_lines"), src.raw("holidays"),
                                       fresh_layout(spark, "warehouse"), as_of)


def strict_load_all_or_nothing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly load the landing files; returns the violations (empty when published)."""
    lines = Inputs(spark, data_dir).raw("landing_lines")
    namespace = fresh_name("strict")
    try:
        pipelines.strict_load(lines, namespace, fresh_location(spark, namespace))
    except pipelines.StrictLoadError as err:
        return err.violations
    return pipelines.strict_violations(lines)



def _strict_valid_sql(x: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return f"regexp_full_match({x}, '[0-9]+')"
    if isinstance(data_type, T.DateType):
        return (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND TRY_CAST({x} AS DATE) IS NOT NULL)")
    if isinstance(data_type, T.TimestampNTZType):
        return (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:"
                f"[0-9]{{2}}(\\.[0-9]+)?') AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL)")
    if isinstance(data_type, T.BooleanType):
        return f"lower({x}) IN ('true', 'false', 't', 'f', 'yes', 'no', '1', '0')"
    if isinstance(data_type, T.DecimalType):
        return f"regexp_full_match(replace({x}, '$', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
    if isinstance(data_type, T.FloatType):
        return (f"(regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"OR lower({x}) = 'nan')")
    return "true"


def _strict_entity_sql(entity: str) -> str:
    sp = spec.SOURCES[entity]
    n = len(sp.columns)
    values = " AND ".join(
        f"(a[{i + 1}] IS NULL OR a[{i + 1}] = '' OR coalesce({_strict_valid_sql(f'a[{i + 1}]', f.dataType)}, false))"
        for i, f in enumerate(sp.schema.fields))
    longs = " OR ".join(f"coalesce(length(rtrim(a[{sp.columns.index(c) + 1}], ' ')) > {m}, false)"
                        for c, m in sp.max_lengths.items()) or "false"
    return f"""SELECT '{entity}' AS entity, file, line_no, r AS reason FROM (
  SELECT file, line_no, unnest([
    CASE WHEN len(a) <> {n} THEN 'field_count' END,
    CASE WHEN NOT ({values}) THEN 'bad_value' END,
    CASE WHEN a[1] = '' THEN 'null_key' END,
    CASE WHEN a[1] <> '' AND count(*) OVER (PARTITION BY a[1]) > 1 THEN 'duplicate_key' END,
    CASE WHEN {longs} THEN 'too_long' END]) AS r
  FROM (SELECT file, line_no, string_split(line, ',') AS a FROM landing_lines
        WHERE starts_with(file, 'landing/{entity}/') AND line_no <> 1)) WHERE r IS NOT NULL"""


STRICT_LOAD_ALL_OR_NOTHING_SQL = " UNION ALL ".join(
    _strict_entity_sql(e) for e in pipelines.ENTITIES)


def _refresh_sql() -> str:
    """Reference SQL for the full refresh: parsed landing lines, then silver, then gold counts."""
    ctes = []
    for e in pipelines.ENTITIES:
        cols = ", ".join(spec.SOURCES[e].columns)
        ctes.append(f"bronze_{e} AS (SELECT {cols} FROM ({read_csv_sql(e)}))")
    complete = {
        "riders": "rider_id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL AND address IS NOT NULL "
                  "AND birthday IS NOT NULL AND account_start_date IS NOT NULL AND is_member IS NOT NULL",
        "payments": "payment_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND rider_id IS NOT NULL",
        "stations": "station_id IS NOT NULL AND name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
                    "AND lower(CAST(latitude AS VARCHAR)) <> 'nan' AND lower(CAST(longitude AS VARCHAR)) <> 'nan'",
        "trips": " AND ".join(f"{c} IS NOT NULL" for c in spec.TRIPS.columns),
    }
    for e in pipelines.ENTITIES:
        ctes.append(f"silver_{e} AS (SELECT DISTINCT * FROM bronze_{e} WHERE {complete[e]})")
    ctes.append("per_rider AS (SELECT rider_id, count(*) n FROM silver_trips GROUP BY 1)")
    ctes.append("d AS (SELECT date AS d FROM silver_payments "
                "UNION ALL SELECT CAST(start_at AS DATE) FROM silver_trips)")
    rows = [f"SELECT 'bronze' AS layer, '{e}' AS table_name, (SELECT count(*) FROM bronze_{e}) AS row_count"
            for e in pipelines.ENTITIES]
    rows += [f"SELECT 'silver', '{e}', (SELECT count(*) FROM silver_{e})" for e in pipelines.ENTITIES]
    rows += [
        "SELECT 'gold', 'dim_dates', (SELECT max(d) - min(d) + 1 FROM d)",
        "SELECT 'gold', 'dim_users', (SELECT count(*) FROM silver_riders)",
        "SELECT 'gold', 'dim_trips', (SELECT count(*) FROM silver_trips)",
        "SELECT 'gold', 'dim_stations', (SELECT count(*) FROM silver_stations)",
        "SELECT 'gold', 'fact_payments', (SELECT sum(greatest(coalesce(n, 0), 1)) FROM silver_payments p "
        "LEFT JOIN per_rider r ON r.rider_id = p.rider_id)",
        "SELECT 'gold', 'fact_trips', (SELECT count(*) FROM silver_trips t JOIN silver_riders r "
        "ON r.rider_id = t.rider_id)",
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(rows)


REFRESH_WAREHOUSE_SQL = _refresh_sql()
