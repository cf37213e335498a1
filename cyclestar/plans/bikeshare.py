"""The bike-share star schema: canonical row sets, facts and dimensions.

Canonical row sets shared by the analytics:

* silver rows (:func:`silver_table`): no null column, no NaN, exact repeats once;
  riders may lack an account end date.
* current trips (:func:`current_trips`): complete trips, and per ``trip_id``
  only the row with the latest ``ended_at`` (a correction supersedes the
  original); ties broken by the remaining columns so the pick is repeatable.
* a rider's row (:func:`rider_rows`): per ``rider_id`` the first complete
  riders row by its attributes, nulls last.

The facts and dimensions reproduce the warehouse's published semantics,
including the payment fact's one-row-per-trip-of-the-payer grain.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.functions.columns import age_years, date_key, duration_seconds
from cyclestar.operators.quality import (drop_nulls, drop_nulls_except, first_per_key,
                                         order_keys, silver)
from cyclestar.operators.shape import repeat_rows

TRIP_TIE_ORDER = ["rideable_type", "start_at", "start_station_id", "end_station_id", "rider_id"]
RIDER_ORDER = ["first", "last", "address", "birthday", "account_start_date",
               "account_end_date", "is_member"]


def silver_table(df: DataFrame, name: str) -> DataFrame:
    """Silver rows of a source table (its spec's optional columns may be null)."""
    return silver(df, spec.SOURCES[name].optional if name in spec.SOURCES else ())


def current_trips(trips: DataFrame) -> DataFrame:
    """Complete trips, one row per trip_id: the one with the latest ``ended_at``.

    Exact repeats collapse because the ordering covers every column. One
    shuffle on trip_id, which is near-unique, so no key can be hot.
    """
    complete = drop_nulls(trips)
    order = [F.col("ended_at").desc()] + order_keys(complete, TRIP_TIE_ORDER)
    return first_per_key(complete, ["trip_id"], order)


def with_duration(trips: DataFrame, name: str = "duration") -> DataFrame:
    """Add whole-second ride length (each end truncated to the second first)."""
    return trips.withColumn(name, duration_seconds("start_at", "ended_at"))


def rider_rows(riders: DataFrame) -> DataFrame:
    """Per rider_id, the first complete riders row by its attributes, nulls last."""
    complete = drop_nulls_except(riders, spec.RIDERS.optional)
    return first_per_key(complete, ["rider_id"], order_keys(complete, RIDER_ORDER))


def fact_trips(trips: DataFrame, riders: DataFrame, as_of: str | _dt.date | None) -> DataFrame:
    """Trip fact over silver inputs: every trip paired with every row of its rider.

    An inner join: trips of unknown riders drop out, and a rider with k silver
    rows gives each trip k rows. ``user_age`` is days since birth over 365 as
    of ``as_of``; ``duration`` is whole seconds.
    """
    t = trips.select("trip_id", "start_at", "ended_at", "rider_id")
    r = riders.select("rider_id", "birthday")
    return t.join(r, "rider_id", "inner").select(
        F.col("rider_id").alias("user_id"),
        "trip_id",
        age_years("birthday", as_of).cast("double").alias("user_age"),
        duration_seconds("start_at", "ended_at").alias("duration"),
    )


def _payment_columns(df: DataFrame) -> DataFrame:
    return df.select("payment_id", date_key("date").alias("date_key"), "amount",
                     F.col("rider_id").alias("user_id"))


def fact_payments_payment_grain(payments: DataFrame) -> DataFrame:
    """Payment fact with one row per silver payment; use this one for revenue."""
    return _payment_columns(payments)


def fact_payments_trip_grain(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Payment fact at the warehouse's original grain: each payment once per payer trip.

    A payment whose payer has n silver trips appears max(1, n) times, so its
    amount is inflated n-fold. Instead of joining payments to every trip row
    (a many-to-many join whose hot riders would land in one task), trips are
    first counted per rider, the counts joined to payments, and each payment
    expanded by its count with :func:`repeat_rows`, which spreads the
    copies of a payer with a huge number of trips over many tasks.
    """
    per_rider = trips.groupBy("rider_id").agg(F.count(F.lit(1)).alias("__n"))
    joined = payments.join(per_rider, "rider_id", "left").withColumn(
        "__copies", F.greatest(F.coalesce(F.col("__n"), F.lit(0)), F.lit(1)))
    return _payment_columns(repeat_rows(joined, "__copies", spread=True))


def dim_users(riders: DataFrame) -> DataFrame:
    return riders.select(F.col("rider_id").alias("user_id"), "first", "last",
                         F.col("birthday").alias("bod"), "is_member")


def dim_stations(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("station_id").cast("string").alias("station_id"), "name",
                           "latitude", "longitude")


def dim_trips(trips: DataFrame) -> DataFrame:
    """Trip dimension; the zone-less times become TIMESTAMP under the UTC session."""
    return trips.select(
        "trip_id",
        F.col("rideable_type").alias("ridable_type"),
        F.col("start_at").cast("timestamp").alias("started_at"),
        F.col("ended_at").cast("timestamp").alias("ended_at"),
        "start_station_id",
        "end_station_id",
    )
