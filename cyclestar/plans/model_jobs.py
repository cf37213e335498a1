"""Jobs that build the star schema's facts and dimensions from a data folder.

Each ``*_job(spark, data_dir)`` reads the source tables, applies the silver
rule and returns the lazy result frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestar.config import DEFAULT_AS_OF
from cyclestar.plans import bikeshare, calendar
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import (SILVER_PAYMENTS, SILVER_RIDERS, SILVER_STATIONS,
                                        SILVER_TRIPS)


def fact_trips_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long was each ride, and how old is its rider (as of the run date)?"""
    src = Inputs(spark, data_dir)
    return bikeshare.fact_trips(src.silver("trips"), src.silver("riders"), as_of)


def fact_payments_trip_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return bikeshare.fact_payments_trip_grain(src.silver("payments"), src.silver("trips"))


def fact_payments_payment_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikeshare.fact_payments_payment_grain(Inputs(spark, data_dir).silver("payments"))


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikeshare.dim_users(Inputs(spark, data_dir).silver("riders"))


def dim_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikeshare.dim_stations(Inputs(spark, data_dir).silver("stations"))


def dim_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikeshare.dim_trips(Inputs(spark, data_dir).silver("trips"))


def dim_dates_job(spark: SparkSession, data_dir: str, start: str = "2021-01-01",
                  end: str = "2023-12-31", as_of: str = DEFAULT_AS_OF,
                  fiscal_start: int = 7) -> DataFrame:
    """Calendar for 2021 to 2023 with a July fiscal year and the holiday table."""
    src = Inputs(spark, data_dir)
    return calendar.dim_dates(spark, start, end, as_of, fiscal_start, src.raw("holidays"))


# Reference SQL (DuckDB) for the jobs above, used by the tests.

FACT_TRIPS_SQL = f"""WITH {SILVER_TRIPS}, {SILVER_RIDERS}
SELECT t.rider_id AS user_id, t.trip_id,
       CAST(DATE '2024-02-25' - r.birthday AS DOUBLE) / 365 AS user_age,
       CAST(floor(epoch(t.ended_at)) - floor(epoch(t.start_at)) AS BIGINT) AS duration
FROM silver_trips t JOIN silver_riders r ON t.rider_id = r.rider_id"""

FACT_PAYMENTS_TRIP_GRAIN_SQL = f"""WITH {SILVER_PAYMENTS}, {SILVER_TRIPS}
SELECT p.payment_id,
       CAST(year(p.date) * 10000 + month(p.date) * 100 + day(p.date) AS INTEGER) AS date_key,
       p.amount, p.rider_id AS user_id
FROM silver_payments p LEFT JOIN silver_trips t ON p.rider_id = t.rider_id"""

FACT_PAYMENTS_PAYMENT_GRAIN_SQL = f"""WITH {SILVER_PAYMENTS}
SELECT payment_id,
       CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
       amount, rider_id AS user_id
FROM silver_payments"""

DIM_USERS_SQL = f"""WITH {SILVER_RIDERS}
SELECT rider_id AS user_id, first, last, birthday AS bod, is_member FROM silver_riders"""

DIM_STATIONS_SQL = f"""WITH {SILVER_STATIONS}
SELECT station_id, name, latitude, longitude FROM silver_stations"""

DIM_TRIPS_SQL = f"""WITH {SILVER_TRIPS}
SELECT trip_id, rideable_type AS ridable_type, start_at AS started_at, ended_at,
       start_station_id, end_station_id FROM silver_trips"""

DIM_DATES_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY) r(d)),
cal AS (SELECT days.d, h.name AS h FROM days LEFT JOIN holidays h ON h.date = days.d)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short_name,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day,
  strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_short_name,
  CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  isodow(d) >= 6 AS is_weekend, h IS NOT NULL AS is_holiday, h AS holiday_name,
  isodow(d) < 6 AND h IS NULL AS is_business_day,
  CAST(year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  CAST(floor(((month(d) - 7 + 12) % 12) / 3) + 1 AS INTEGER) AS fiscal_quarter,
  CAST((month(d) - 7 + 12) % 12 + 1 AS INTEGER) AS fiscal_month,
  d = DATE '2024-02-25' AS is_current_day,
  year(d) = 2024 AND month(d) = 2 AS is_current_month,
  year(d) = 2024 AS is_current_year
FROM cal"""
