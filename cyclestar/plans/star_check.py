"""Check that the rows of a star schema find exactly one row in the dimensions they point to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import DEFAULT_AS_OF
from cyclestar.plans import pipelines
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.pipeline_jobs import fresh_layout
from cyclestar.plans.sql_common import SILVER_PAYMENTS, SILVER_RIDERS, SILVER_STATIONS, SILVER_TRIPS

#: (source table, its column, dimension, the dimension's key)
LINKS = [
    ("fact_trips", "trip_id", "dim_trips", "trip_id"),
    ("fact_trips", "user_id", "dim_users", "user_id"),
    ("fact_payments", "user_id", "dim_users", "user_id"),
    ("fact_payments", "date_key", "dim_dates", "date_key"),
    ("dim_trips", "start_station_id", "dim_stations", "station_id"),
    ("dim_trips", "end_station_id", "dim_stations", "station_id"),
]


def check_links(tables: Mapping[str, DataFrame], links: list[tuple[str, str, str, str]] = LINKS) -> DataFrame:
    """One row per link: source rows, those without a target, those with several, and the join's size.

    Every table is read once. Its keys are counted per link, and both sides' counts of a key are
    added up in one row, so the join's size is known without joining, however often a key occurs.
    A null key has no target.
    """
    sides: dict[str, list] = {name: [] for name in tables}
    for number, (source, column, target, key) in enumerate(links):
        for table, name, is_source in ((source, column, True), (target, key, False)):
            sides[table].append(F.struct(F.lit(number).alias("link"), F.lit(is_source).alias("is_source"),
                                         F.col(name).cast("string").alias("key")))
    keys = reduce(DataFrame.unionAll, [
        tables[name].select(F.explode(F.array(*columns)).alias("side")).select("side.*")
        for name, columns in sides.items() if columns])
    counts = keys.groupBy("link", "key").agg(F.count_if("is_source").alias("rows"),
                                             F.count_if(~F.col("is_source") & F.col("key").isNotNull()).alias("targets"))
    rows = F.col("rows")
    found = counts.groupBy("link").agg(
        F.sum("rows").alias("n_rows"), F.sum(F.when(F.col("targets") == 0, rows)).alias("n_missing"),
        F.sum(F.when(F.col("targets") > 1, rows)).alias("n_ambiguous"), F.sum(rows * F.col("targets")).alias("joined_rows"))
    names = tables[links[0][0]].sparkSession.createDataFrame(
        [(number, *link[:3]) for number, link in enumerate(links)],
        "link int, source_table string, column_name string, target_table string")
    return names.join(found, "link", "left").select("source_table", "column_name", "target_table", *[
        F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_rows", "n_missing", "n_ambiguous", "joined_rows")])


def check_star_schema_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean the source tables, publish the gold tables from them and check their links."""
    src = Inputs(spark, data_dir)
    layout = fresh_layout(spark, "star-check")
    pipelines.clean_bronze_to_silver({entity: src.raw(entity) for entity in pipelines.ENTITIES}, layout)
    pipelines.publish_gold(pipelines.read_silver(spark, layout), src.raw("holidays"), layout, as_of)
    names = {name for source, _, target, _ in LINKS for name in (source, target)}
    return check_links({name: spark.table(layout.table(layout.gold, name)) for name in sorted(names)})


def _link_sql(source: str, column: str, target: str, key: str) -> str:
    return f"""SELECT '{source}' AS source_table, '{column}' AS column_name, '{target}' AS target_table,
  CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(s.n) FILTER (WHERE t.n IS NULL), 0) AS BIGINT) AS n_missing,
  CAST(coalesce(sum(s.n) FILTER (WHERE t.n > 1), 0) AS BIGINT) AS n_ambiguous,
  CAST(coalesce(sum(s.n * t.n), 0) AS BIGINT) AS joined_rows
FROM (SELECT {column} AS k, count(*) AS n FROM {source} GROUP BY 1) s
LEFT JOIN (SELECT {key} AS k, count(*) AS n FROM {target} GROUP BY 1) t ON s.k = t.k"""


CHECK_STAR_SCHEMA_SQL = f"""WITH {SILVER_RIDERS}, {SILVER_PAYMENTS}, {SILVER_STATIONS}, {SILVER_TRIPS},
dim_trips AS (SELECT * FROM silver_trips), dim_stations AS (SELECT * FROM silver_stations),
dim_users AS (SELECT rider_id AS user_id FROM silver_riders),
fact_trips AS (SELECT t.trip_id, u.user_id FROM silver_trips t JOIN dim_users u ON t.rider_id = u.user_id),
fact_payments AS (SELECT p.rider_id AS user_id, CAST(strftime(p.date, '%Y%m%d') AS INT) AS date_key
                  FROM silver_payments p LEFT JOIN silver_trips t ON t.rider_id = p.rider_id),
d AS (SELECT date AS d FROM silver_payments UNION ALL SELECT CAST(start_at AS DATE) FROM silver_trips),
dim_dates AS (SELECT CAST(strftime(lo + CAST(i AS INT), '%Y%m%d') AS INT) AS date_key
              FROM (SELECT min(d) AS lo, max(d) AS hi FROM d), unnest(range(0, hi - lo + 1)) AS r(i))
""" + " UNION ALL ".join(_link_sql(*link) for link in LINKS)
