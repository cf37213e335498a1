"""What became of every landing line: loaded into the warehouse, or left out and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.landing_jobs import read_csv_sql
from cyclestar.plans.sql_common import is_nan
from cyclestar.sources import landing as lines


def _bad_columns(entity: str) -> Column:
    """The names of the null and NaN columns that the silver tables do not allow."""
    source = spec.SOURCES[entity]
    missing = [F.when(F.col(field.name).isNull() | (F.isnan(field.name) if isinstance(field.dataType, T.FloatType)
                                                     else F.lit(False)), field.name)
               for field in source.schema.fields if field.name not in source.optional]
    return F.array_compact(F.array(*missing))


def trace_landed_lines(landing: DataFrame) -> DataFrame:
    """(file, line_no, entity, outcome, bad_columns) of every line in ``landing``.

    ``outcome`` is the first that applies: header, blank, incomplete (see ``bad_columns``), repeat
    of an earlier line's row, no_rider (a trip whose rider was not loaded), or loaded. Of equal
    rows the earliest line is found by a grouped minimum, so rows repeated often stay cheap.
    Lines of files in any other folder are read by no table and count as blank.
    """
    parsed = {entity: lines.read_entity(landing, entity).withColumn("bad_columns", _bad_columns(entity))
              for entity in lines.ENTITIES}
    first = {entity: rows.where(F.size("bad_columns") == 0).groupBy(*spec.SOURCES[entity].columns)
                         .agg(F.min(F.struct("file", "line_no")).alias("at"))
             for entity, rows in parsed.items()}
    riders = first["riders"].select("rider_id", F.lit("loaded").alias("result")).distinct()
    first["trips"] = first["trips"].join(riders, "rider_id", "left").fillna("no_rider", ["result"])
    results = reduce(DataFrame.unionAll, (
        rows.select("at.file", "at.line_no", "result" if entity == "trips" else F.lit("loaded").alias("result"))
        for entity, rows in first.items()))
    bad = reduce(DataFrame.unionAll, (rows.select("file", "line_no", "bad_columns") for rows in parsed.values()))
    outcome = (F.when(F.col("line_no") == 1, "header").when(F.col("bad_columns").isNull(), "blank")
                .when(F.size("bad_columns") > 0, "incomplete").otherwise(F.coalesce("result", F.lit("repeat"))))
    return (landing.select("file", "line_no").join(bad, ["file", "line_no"], "left")
                   .join(results, ["file", "line_no"], "left")
                   .select("file", "line_no", lines.entity_of().alias("entity"), outcome.alias("outcome"),
                           F.coalesce("bad_columns", F.array().cast("array<string>")).alias("bad_columns")))


def trace_landed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_landed_lines(Inputs(spark, data_dir).raw("landing_lines"))


def _entity_sql(entity: str) -> str:
    source = spec.SOURCES[entity]
    bad = ", ".join(f"CASE WHEN {field.name} IS NULL OR "
                    f"{is_nan(field.name) if isinstance(field.dataType, T.FloatType) else 'false'} "
                    f"THEN '{field.name}' END" for field in source.schema.fields if field.name not in source.optional)
    return f"""{entity}_read AS ({read_csv_sql(entity)}),
{entity}_rows AS (SELECT *, list_filter([{bad}], lambda x: x IS NOT NULL) AS bad,
    row_number() OVER (PARTITION BY {', '.join(source.columns)} ORDER BY file, line_no) AS copy FROM {entity}_read)"""


TRACE_LANDED_LINES_SQL = f"""WITH {", ".join(_entity_sql(entity) for entity in lines.ENTITIES)},
known AS (SELECT rider_id FROM riders_rows WHERE len(bad) = 0),
r AS ({" UNION ALL ".join(
    f"SELECT file, line_no, bad, copy, "
    f"{'rider_id NOT IN (SELECT rider_id FROM known)' if entity == 'trips' else 'false'} AS lost FROM {entity}_rows"
    for entity in lines.ENTITIES)})
SELECT l.file, l.line_no, split_part(l.file, '/', -2) AS entity,
       CASE WHEN l.line_no = 1 THEN 'header' WHEN bad IS NULL THEN 'blank' WHEN len(bad) > 0 THEN 'incomplete'
            WHEN copy > 1 THEN 'repeat' WHEN lost THEN 'no_rider' ELSE 'loaded' END AS outcome,
       coalesce(bad, []) AS bad_columns
FROM landing_lines l LEFT JOIN r ON l.file = r.file AND l.line_no = r.line_no"""
