"""Jobs that read the landing CSV lines: typed readers, field parsers, strict reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.functions.columns import parse_date, parse_money
from cyclestar.plans.inputs import Inputs
from cyclestar.sources import landing


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).raw("landing_lines")


def read_riders_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_entity(_landing(spark, data_dir), "riders")


def read_payments_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_entity(_landing(spark, data_dir), "payments")


def read_stations_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_entity(_landing(spark, data_dir), "stations")


def read_trips_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_entity(_landing(spark, data_dir), "trips")


def parse_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount text (third field) and its value as DECIMAL(10,2)."""
    text = landing.fields(_landing(spark, data_dir), "payments")
    return text.select("file", "line_no", F.col("amount").alias("amount_text"),
                       parse_money("amount").alias("amount"))


def parse_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider birthday text (fifth field) and its date under pattern yyyy-MM-dd."""
    text = landing.fields(_landing(spark, data_dir), "riders")
    return text.select("file", "line_no", F.col("birthday").alias("birthday_text"),
                       parse_date("birthday").alias("birthday"))


def read_payments_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows of a strict payments read, or the failing lines if any line breaks a rule."""
    try:
        return landing.read_strict(_landing(spark, data_dir), "payments")
    except landing.StrictReadError as error:
        return error.violations


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _unquote(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END")


def _fields_sql(entity: str) -> str:
    n = len(spec.SOURCES[entity].columns)
    cols = ", ".join(f"nullif({_unquote(f'a[{i + 1}]')}, '') AS {c}"
                     for i, c in enumerate(spec.SOURCES[entity].columns))
    return f"""l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
           WHERE starts_with(file, 'landing/{entity}/') AND line_no <> 1),
s AS (SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS a
      FROM l WHERE line <> ''),
f AS (SELECT file, line_no, {cols} FROM s)""" if n else ""


def _typed_sql(name: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"
    if isinstance(data_type, T.DateType):
        return (f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({name} AS DATE) END")
    if isinstance(data_type, T.DecimalType):
        return (f"CASE WHEN regexp_full_match({name}, '[+-]?(0*[0-9]{{1,8}}(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})') "
                f"THEN TRY_CAST({name} AS DECIMAL(10,2)) END")
    if isinstance(data_type, T.FloatType):
        return (f"CASE WHEN {name} = 'NaN' THEN CAST('NaN' AS FLOAT) "
                f"WHEN regexp_full_match({name}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({name} AS FLOAT) END")
    if isinstance(data_type, T.BooleanType):
        return (f"CASE WHEN lower({name}) = 'true' THEN true "
                f"WHEN lower({name}) = 'false' THEN false END")
    if isinstance(data_type, T.TimestampNTZType):
        return (f"CASE WHEN regexp_full_match({name}, "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?') "
                f"THEN TRY_CAST(replace({name}, 'T', ' ') AS TIMESTAMP) END")
    return name


def read_csv_sql(entity: str) -> str:
    """Reference SQL of the typed reader for one entity."""
    cols = ", ".join(f"{_typed_sql(f.name, f.dataType)} AS {f.name}"
                     for f in spec.SOURCES[entity].schema.fields)
    return f"WITH {_fields_sql(entity)}\nSELECT file, line_no, {cols} FROM f"


READ_RIDERS_CSV_SQL = read_csv_sql("riders")
READ_PAYMENTS_CSV_SQL = read_csv_sql("payments")
READ_STATIONS_CSV_SQL = read_csv_sql("stations")
READ_TRIPS_CSV_SQL = read_csv_sql("trips")

PARSE_MONEY_SQL = f"""WITH {_fields_sql("payments")}
SELECT file, line_no, amount AS amount_text,
  {_typed_sql("replace(replace(amount, '$', ''), ',', '')", T.DecimalType(10, 2))} AS amount FROM f"""

PARSE_DATE_SQL = f"""WITH {_fields_sql("riders")}
SELECT file, line_no, birthday AS birthday_text, {_typed_sql("birthday", T.DateType())} AS birthday
FROM f"""

READ_PAYMENTS_STRICT_SQL = r"""WITH l AS (
  SELECT file, line_no, string_split(line, ',') AS a FROM landing_lines
  WHERE starts_with(file, 'landing/payments/') AND line_no <> 1),
c AS (SELECT file, line_no, len(a) = 4 AS count_ok,
        (a[1] = '' OR regexp_full_match(a[1], '[0-9]+'))
        AND (a[2] = '' OR (regexp_full_match(a[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND TRY_CAST(a[2] AS DATE) IS NOT NULL))
        AND (a[3] = '' OR regexp_full_match(replace(a[3], '$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        AND (coalesce(a[4], '') = '' OR regexp_full_match(a[4], '[0-9]+')) AS values_ok
      FROM l)
SELECT file, line_no, CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_value' END AS reason
FROM c WHERE NOT count_ok OR NOT values_ok"""
