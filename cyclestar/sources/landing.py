"""Reading landing CSV files held as lines: typed (permissive) and strict readers.

Landing files arrive as rows of ``(file, line_no, line)``. Files live under
``<prefix><entity>/``; line 1 of each file is its header, unless ``header`` is
false and every line is data. Both readers are
pure column expressions over those rows, so they scale with the number of
lines and never bring a file to the driver.

* :func:`read_entity` parses like a CSV reader: commas outside double quotes
  split fields, quotes are removed and a doubled quote reads as one; a field
  that is not a valid value of its column's type becomes null.
* :func:`strict_read_violations` applies the rules of a constrained relational
  table: a line splits on every comma, quotes are ordinary characters, and
  every field must be a valid value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.functions import columns as C

LANDING_PREFIX = "landing/"
ENTITIES = ("riders", "payments", "stations", "trips")

_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "", "emptyValue": ""}

# Strict text forms of the constrained tables' types.
STRICT_DIGITS = r"^[0-9]+\z"
STRICT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
STRICT_BOOLEANS = ("true", "false", "t", "f", "yes", "no", "1", "0")
STRICT_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
STRICT_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(?i)nan\z"


def entity_of(file: Column | str = "file") -> Column:
    """The entity of a landing file: the name of the folder holding it."""
    f = F.col(file) if isinstance(file, str) else file
    return F.element_at(F.split(f, "/"), -2)


def entity_lines(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True) -> DataFrame:
    """Data lines of one entity's files: header lines skipped, raw text kept.

    The file-prefix filter is pushed into the Parquet scan.
    """
    if entity not in spec.SOURCES:
        raise ValueError(f"unknown entity {entity!r}")
    lines = landing.where(F.col("file").startswith(f"{prefix}{entity}/"))
    return lines.where(F.col("line_no") != 1) if header else lines


def data_lines(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True) -> DataFrame:
    """Entity lines with a trailing carriage return removed and empty lines dropped."""
    lines = entity_lines(landing, entity, prefix, header).withColumn(
        "line", F.regexp_replace("line", "\r$", ""))
    return lines.where(F.col("line") != "")


def split_quoted(line: Column | str, n: int) -> Column:
    """The first ``n`` CSV fields of a line as a struct ``f0 .. f{n-1}`` of strings.

    Missing fields are null, extra fields are dropped, and an empty field
    (quoted or not) is null. Parsing runs in the JVM (``from_csv``).
    """
    schema = ", ".join(f"f{i} string" for i in range(n))
    return F.from_csv(F.col(line) if isinstance(line, str) else line, schema, _CSV_OPTIONS)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return C.parse_integer(text)
    if isinstance(data_type, T.DateType):
        return C.parse_date(text)
    if isinstance(data_type, T.DecimalType):
        return C.plain_money(text)
    if isinstance(data_type, T.FloatType):
        return C.parse_float(text)
    if isinstance(data_type, T.BooleanType):
        return C.parse_boolean(text)
    if isinstance(data_type, T.TimestampNTZType):
        return C.parse_timestamp_ntz(text)
    return text


def fields(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True) -> DataFrame:
    """``file``, ``line_no`` and the entity's fields as unquoted text (empty is null)."""
    sp = spec.SOURCES[entity]
    n = len(sp.columns)
    parsed = data_lines(landing, entity, prefix, header).select(
        "file", "line_no", split_quoted("line", n).alias("__f"))
    return parsed.select("file", "line_no", *[
        F.nullif(F.col(f"__f.f{i}"), F.lit("")).alias(c) for i, c in enumerate(sp.columns)])


def read_entity(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True) -> DataFrame:
    """One typed row per data line of an entity's files, with ``file`` and ``line_no``.

    Columns bind by position to the entity's declared schema; invalid values
    become null and the rest of the row is kept.
    """
    sp = spec.SOURCES[entity]
    text = fields(landing, entity, prefix, header)
    return text.select("file", "line_no", *[
        _typed(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name)
        for f in sp.schema.fields])


# ---------------------------------------------------------------- strict rules

def _strict_valid(text: Column, data_type: T.DataType) -> Column:
    """True when a non-empty field is a valid value of the constrained type."""
    if isinstance(data_type, T.LongType):
        return text.rlike(STRICT_DIGITS) & text.try_cast("bigint").isNotNull()
    if isinstance(data_type, T.DateType):
        return C.parse_date(text).isNotNull()
    if isinstance(data_type, T.TimestampNTZType):
        return text.rlike(STRICT_TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull()
    if isinstance(data_type, T.BooleanType):
        return F.lower(text).isin(*STRICT_BOOLEANS)
    if isinstance(data_type, T.DecimalType):
        plain = F.regexp_replace(text, r"\$", "")
        return plain.rlike(STRICT_DECIMAL) & plain.try_cast(data_type).isNotNull()
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return text.rlike(STRICT_FLOAT)
    return F.lit(True)


def strict_fields(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True) -> DataFrame:
    """Every data line split on every comma, header skipped, blank lines kept."""
    return entity_lines(landing, entity, prefix, header).select(
        F.lit(entity).alias("entity"), "file", "line_no", "line",
        F.split("line", ",", -1).alias("fields"))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def field_count_and_value_checks(lines: DataFrame, entity: str, table: spec.TableSpec | None = None) -> DataFrame:
    """Adds ``count_ok`` and ``values_ok`` for the strict entity rules; ``table`` may hold wider types."""
    sp = table or spec.SOURCES[entity]
    n = len(sp.columns)
    value_tests = []
    for i, f in enumerate(sp.schema.fields):
        v = _field(i)
        ok = v.isNull() | (v == "") | _strict_valid(v, f.dataType)
        value_tests.append(F.coalesce(ok, F.lit(False)))
    values_ok = reduce(lambda a, b: a & b, value_tests)
    return lines.withColumn("count_ok", F.size("fields") == n).withColumn("values_ok", values_ok)


def strict_read_violations(landing: DataFrame, entity: str,
                           prefix: str = LANDING_PREFIX) -> DataFrame:
    """Failing lines of a strict read: ``field_count`` wins over ``bad_value``."""
    checked = field_count_and_value_checks(strict_fields(landing, entity, prefix), entity)
    reason = (F.when(~F.col("count_ok"), "field_count")
               .when(~F.col("values_ok"), "bad_value"))
    return (checked.select("file", "line_no", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


class StrictReadError(ValueError):
    """A strict read found lines that break the rules; ``violations`` lists them."""

    def __init__(self, violations: DataFrame, message: str):
        super().__init__(message)
        self.violations = violations


def strict_typed_rows(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX, header: bool = True,
                      table: spec.TableSpec | None = None) -> DataFrame:
    """The typed rows of a strict read; callers check violations first."""
    sp = table or spec.SOURCES[entity]
    lines = strict_fields(landing, entity, prefix, header)
    cols = []
    for i, f in enumerate(sp.schema.fields):
        v = F.nullif(_field(i), F.lit(""))
        if isinstance(f.dataType, T.DecimalType):
            v = F.regexp_replace(v, r"\$", "").try_cast(f.dataType)
        elif isinstance(f.dataType, T.BooleanType):
            v = F.lower(v).isin("true", "t", "yes", "1")
            v = F.when(F.nullif(_field(i), F.lit("")).isNotNull(), v)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            v = F.when(F.lower(v) == "nan", F.lit(float("nan")).cast(f.dataType)).otherwise(
                v.try_cast(f.dataType))
        else:
            v = v.try_cast(f.dataType)
        cols.append(v.cast(f.dataType).alias(f.name))
    return lines.select("file", "line_no", *cols)


def read_strict(landing: DataFrame, entity: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Typed rows of an entity if every line passes the strict rules; else raise.

    The check is an action over every field of every line (not a count, which
    Spark could answer without parsing a single field).
    """
    violations = strict_read_violations(landing, entity, prefix)
    if violations.limit(1).count() > 0:
        raise StrictReadError(violations, f"{entity}: landing lines break the strict rules")
    return strict_typed_rows(landing, entity, prefix)
