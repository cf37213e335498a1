"""Calendar dimension (``dim_dates``): one row per day with names, flags and fiscal parts.

The days come from ``spark.range`` (distributed, no driver-side list), so a
span of any length is generated in parallel; holidays join by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.functions.columns import (as_of_date, date_key, fiscal_month, fiscal_quarter,
                                         fiscal_year)


def day_range(spark: SparkSession, start: str | _dt.date, end: str | _dt.date,
              name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive."""
    start = _dt.date.fromisoformat(str(start))
    end = _dt.date.fromisoformat(str(end))
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def day_span(spark: SparkSession, bounds: DataFrame, name: str = "date") -> DataFrame:
    """Every date between the ``lo`` and ``hi`` dates of a one-row frame, inclusive.

    The bounds stay in the plan (no collect): ``sequence`` expands them.
    """
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(name))


def calendar(days: DataFrame, as_of: str | _dt.date | None = None, fiscal_start: int = 1,
             holidays: DataFrame | None = None) -> DataFrame:
    """The 24 calendar columns for each ``date`` in ``days``.

    ``fiscal_start`` is the first month of the fiscal year; a fiscal year is
    named for the calendar year in which it ends. Holidays hold one row per date;
    their join is left to adaptive execution, which broadcasts them only when
    their measured size is small.
    """
    if not 1 <= fiscal_start <= 12:
        raise ValueError("fiscal_start must be a month number 1..12")
    d = F.col("date")
    now = as_of_date(as_of)
    if holidays is not None:
        h = holidays.select(F.col("date"), F.col("name").alias("holiday_name"))
        days = days.join(h, "date", "left")
    else:
        days = days.withColumn("holiday_name", F.lit(None).cast("string"))
    weekday = F.weekday(d)  # 0 = Monday .. 6 = Sunday
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short_name"),
        (weekday + 1).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        (weekday >= 5).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        F.col("holiday_name"),
        ((weekday < 5) & F.col("holiday_name").isNull()).alias("is_business_day"),
        fiscal_year(d, fiscal_start).alias("fiscal_year"),
        fiscal_quarter(d, fiscal_start).alias("fiscal_quarter"),
        fiscal_month(d, fiscal_start).alias("fiscal_month"),
        (d == now).alias("is_current_day"),
        ((F.year(d) == F.year(now)) & (F.month(d) == F.month(now))).alias("is_current_month"),
        (F.year(d) == F.year(now)).alias("is_current_year"),
    ).to(spec.DIM_DATES.schema)


def dim_dates(spark: SparkSession, start: str | _dt.date, end: str | _dt.date,
              as_of: str | _dt.date | None = None, fiscal_start: int = 1,
              holidays: DataFrame | None = None) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive."""
    return calendar(day_range(spark, start, end), as_of, fiscal_start, holidays)
