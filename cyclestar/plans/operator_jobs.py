"""Whole-table jobs that each apply one operator of the library on its own.

They let the basic operators be run and checked in isolation over real
tables: null drops, exact de-duplication, type conformance and the scalar
date and time functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestar import spec
from cyclestar.config import DEFAULT_AS_OF
from cyclestar.functions.columns import (age_years, date_key, days_since, duration_seconds,
                                         epoch_seconds)
from cyclestar.operators import quality
from cyclestar.operators.shape import conform
from cyclestar.plans import bikeshare
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import (RIDERS_COMPLETE, SILVER_RIDERS, SILVER_TRIPS,
                                        TRIPS_COMPLETE)


def drop_nulls_any_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rows with no null column (repeats kept)."""
    return quality.drop_nulls(Inputs(spark, data_dir).raw("trips"))


DROP_NULLS_ANY_SQL = f"SELECT * FROM trips WHERE {TRIPS_COMPLETE}"


def drop_nulls_except_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders rows complete except for the optional account end date."""
    return quality.drop_nulls_except(Inputs(spark, data_dir).raw("riders"),
                                     spec.RIDERS.optional)


DROP_NULLS_EXCEPT_SQL = f"SELECT * FROM riders WHERE {RIDERS_COMPLETE}"


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each set of identical trips rows (nulls compare equal)."""
    return quality.distinct_rows(Inputs(spark, data_dir).raw("trips"))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM trips"


def conform_types_job(spark: SparkSession, data_dir: str,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The trip fact cast to its declared gold types (age truncated, duration float)."""
    src = Inputs(spark, data_dir)
    fact = bikeshare.fact_trips(src.silver("trips"), src.silver("riders"), as_of)
    return conform(fact, spec.FACT_TRIPS.schema)


CONFORM_TYPES_SQL = f"""WITH {SILVER_TRIPS}, {SILVER_RIDERS}
SELECT t.rider_id AS user_id, t.trip_id,
       CAST(trunc(CAST(DATE '2024-02-25' - r.birthday AS DOUBLE) / 365) AS INTEGER) AS user_age,
       CAST(floor(epoch(t.ended_at)) - floor(epoch(t.start_at)) AS FLOAT) AS duration
FROM silver_trips t JOIN silver_riders r ON t.rider_id = r.rider_id"""


def date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payments row's date and its yyyymmdd integer key (null date, null key)."""
    pays = Inputs(spark, data_dir).raw("payments")
    return pays.select("payment_id", "date", date_key("date").alias("date_key"))


DATE_KEY_SQL = """SELECT payment_id, date,
       CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key FROM payments"""


def duration_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trips row's start and end epoch seconds and whole-second duration."""
    trips = Inputs(spark, data_dir).raw("trips")
    return trips.select("trip_id", epoch_seconds("start_at").alias("start_epoch"),
                        epoch_seconds("ended_at").alias("end_epoch"),
                        duration_seconds("start_at", "ended_at").alias("duration"))


DURATION_SECONDS_SQL = """SELECT trip_id, CAST(floor(epoch(start_at)) AS BIGINT) AS start_epoch,
       CAST(floor(epoch(ended_at)) AS BIGINT) AS end_epoch,
       CAST(floor(epoch(ended_at)) - floor(epoch(start_at)) AS BIGINT) AS duration FROM trips"""


def age_years_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each riders row's days since birth and age in years (days / 365) as of the run date."""
    riders = Inputs(spark, data_dir).raw("riders")
    return riders.select("rider_id", "birthday",
                         days_since("birthday", as_of).alias("days_since_birth"),
                         age_years("birthday", as_of).cast("double").alias("age_years"))


AGE_YEARS_SQL = """SELECT rider_id, birthday, CAST(DATE '2024-02-25' - birthday AS INTEGER) AS days_since_birth,
       CAST(DATE '2024-02-25' - birthday AS DOUBLE) / 365 AS age_years FROM riders"""


