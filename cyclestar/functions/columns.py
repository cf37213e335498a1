"""Scalar column functions, built from Spark's own expressions.

Each returns a :class:`Column` and stays inside whole-stage code generation;
none is a Python UDF. All give null for null input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EARTH_RADIUS_KM = 6371.0

# Text patterns a landing field must match to be a valid value of its type.
# They end in \z (the very end of the text): Java's $ also matches before a
# final line break, which would let "12.50\r" pass as a number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
MONEY_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
PLAIN_MONEY_TEXT = r"^[+-]?([0-9]{1,8}(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """A run date as a literal; ``None`` means today, resolved once per query."""
    if as_of is None:
        return F.current_date()
    return F.lit(_dt.date.fromisoformat(str(as_of)))


def date_key(d: ColumnOrName) -> Column:
    """Integer yyyymmdd key of a date: 2021-03-01 gives 20210301."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def parse_date(text: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to a date with ``pattern``; text that does not match gives null.

    A date input passes through unchanged. For the default pattern the text must
    be exactly four, two and two digits and a real calendar day.
    """
    text = _col(text)
    parsed = F.try_to_date(text.cast("string"), pattern)
    if pattern == "yyyy-MM-dd":
        return F.when(text.cast("string").rlike(DATE_TEXT), parsed)
    return parsed


def days_since(d: ColumnOrName, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from ``d`` to the run date (negative when ``d`` is later)."""
    return F.datediff(as_of_date(as_of), _col(d))


def age_years(birthday: ColumnOrName, as_of: str | _dt.date | None = None) -> Column:
    """Days since birth divided by 365, not rounded (leap days ignored)."""
    return days_since(birthday, as_of) / F.lit(365)


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, fraction dropped."""
    return F.unix_timestamp(_col(ts))


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds between two timestamps, each truncated to the second first.

    0.9 s to 1.1 s gives 1; an end before the start gives a negative value.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def parse_money(text: ColumnOrName) -> Column:
    """Money text to DECIMAL(10,2): ``$1,234.50`` gives 1234.50, ``abc`` gives null.

    Every ``$`` and comma is removed; what remains must be a number with an
    optional sign and at most two fraction digits that fits DECIMAL(10,2).
    """
    cleaned = F.regexp_replace(_col(text), r"[$,]", "")
    return F.when(cleaned.rlike(MONEY_TEXT), cleaned.try_cast("decimal(10,2)"))


def plain_money(text: ColumnOrName) -> Column:
    """A plain decimal of at most eight integer and two fraction digits, else null."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_MONEY_TEXT), text.try_cast("decimal(10,2)"))


def parse_integer(text: ColumnOrName) -> Column:
    """Optionally signed digits to BIGINT; anything else (``n/a``) gives null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_float(text: ColumnOrName) -> Column:
    """Decimal or scientific text, or ``NaN``, to a 32-bit float; else null."""
    text = _col(text)
    return (F.when(text == F.lit("NaN"), F.lit(float("nan")).cast("float"))
            .when(text.rlike(FLOAT_TEXT), text.try_cast("float")))


def parse_boolean(text: ColumnOrName) -> Column:
    """``true`` or ``false`` in any case; every other text gives null."""
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """``yyyy-mm-dd hh:mm:ss[.fraction]``, space or ``T``, as zone-less wall-clock time."""
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT),
                  F.translate(text, "T", " ").try_cast("timestamp_ntz"))


def haversine_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                 lon2: ColumnOrName, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1).cast("double")), F.radians(_col(lat2).cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(d)), "month")


def fiscal_month(d: ColumnOrName, fiscal_start: int = 1) -> Column:
    """Month within the fiscal year, 1 for the first fiscal month."""
    return ((F.month(_col(d)) - fiscal_start + 12) % 12 + 1).cast("int")


def fiscal_quarter(d: ColumnOrName, fiscal_start: int = 1) -> Column:
    return (F.floor((fiscal_month(d, fiscal_start) - 1) / 3) + 1).cast("int")


def fiscal_year(d: ColumnOrName, fiscal_start: int = 1) -> Column:
    """Fiscal year named for the calendar year in which it ends."""
    d = _col(d)
    bump = F.when(F.lit(fiscal_start > 1) & (F.month(d) >= fiscal_start), 1).otherwise(0)
    return (F.year(d) + bump).cast("int")
