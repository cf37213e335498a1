"""Publish rides as open data: stations spelled out, riders left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import fresh_location
from cyclestar.operators import publish
from cyclestar.plans.analytics import station_coordinates
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import CURRENT_TRIPS, RIDER_ROWS, STATIONS_COMPLETE

PUBLIC_COLUMNS = ["trip_id", "rideable_type", "start_at", "ended_at", "start_station_id", "start_station_name",
                  "start_latitude", "start_longitude", "end_station_id", "end_station_name", "end_latitude",
                  "end_longitude", "is_member"]


def public_trips(trips: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """One row per trip with its stations' names and places and whether a member rode.

    Of ``riders`` (one row per rider) only the membership is used; what is unknown is null.
    """
    def named(end: str) -> DataFrame:
        return stations.select(F.col("station_id").alias(f"{end}_station_id"), F.col("name").alias(f"{end}_station_name"),
                               F.col("latitude").alias(f"{end}_latitude"), F.col("longitude").alias(f"{end}_longitude"))

    return (trips.join(riders.select("rider_id", "is_member"), "rider_id", "left")
                 .join(named("start"), "start_station_id", "left").join(named("end"), "end_station_id", "left")
                 .select(*PUBLIC_COLUMNS))


def export_public_trips(trips: DataFrame, stations: DataFrame, riders: DataFrame, path: str) -> DataFrame:
    """Replace the public files at ``path``, a folder per month, as one set; returns them as read back.

    Rows are dealt by month before writing, so a month has few files; a month too large for one
    task is split.
    """
    rows = public_trips(trips, stations, riders).withColumn("start_month", F.date_format("start_at", "yyyy-MM"))
    publish.write_path_replace(rows.hint("rebalance", "start_month"), path, partition_by=["start_month"])
    return trips.sparkSession.read.schema(rows.schema).parquet(path).select(*PUBLIC_COLUMNS)


def export_public_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return export_public_trips(src.current_trips(), station_coordinates(src.raw("stations")), src.rider_rows(),
                               fresh_location(spark, "public-trips"))


EXPORT_PUBLIC_TRIPS_SQL = f"""WITH {CURRENT_TRIPS}, {RIDER_ROWS},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY name, latitude, longitude) AS rn
                     FROM stations WHERE {STATIONS_COMPLETE}) WHERE rn = 1)
SELECT t.trip_id, t.rideable_type, t.start_at, t.ended_at, t.start_station_id, a.name AS start_station_name,
       a.latitude AS start_latitude, a.longitude AS start_longitude, t.end_station_id, b.name AS end_station_name,
       b.latitude AS end_latitude, b.longitude AS end_longitude, r.is_member
FROM current_trips t LEFT JOIN s a ON a.station_id = t.start_station_id LEFT JOIN s b ON b.station_id = t.end_station_id
LEFT JOIN rider_rows r ON r.rider_id = t.rider_id"""
