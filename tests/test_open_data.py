"""Public rides: reference SQL, and files without a trace of a rider."""

import datetime as dt

from cyclestar.config import fresh_location
from cyclestar.plans import open_data
from tests.oracle import assert_same


def test_matches_reference_sql(spark, odd):
    assert_same(open_data.export_public_trips_job(spark, odd), open_data.EXPORT_PUBLIC_TRIPS_SQL, odd)


def test_files_hold_no_rider_data(spark):
    start = dt.datetime(2022, 5, 1, 9)
    trips = spark.createDataFrame([(f"T{i}", "e", start + dt.timedelta(days=20 * i), start, "A", "?", 777001 + i)
                                   for i in range(4)],
                                  "trip_id string, rideable_type string, start_at timestamp_ntz, ended_at timestamp_ntz, "
                                  "start_station_id string, end_station_id string, rider_id long")
    stations = spark.createDataFrame([("A", "Main", 41.0, -87.0)], "station_id string, name string, latitude float, longitude float")
    riders = spark.createDataFrame([(777001, "Zelda", "Quux", True)], "rider_id long, first string, last string, is_member boolean")
    path = fresh_location(spark, "public")
    for _ in range(2):
        got = open_data.export_public_trips(trips, stations, riders, path).orderBy("trip_id").collect()
    assert [row.is_member for row in got] == [True, None, None, None]
    assert (got[0].start_station_name, got[0].end_station_name) == ("Main", None)
    stored = spark.read.parquet(path)
    assert set(stored.columns) == {*open_data.PUBLIC_COLUMNS, "start_month"}
    assert {row.start_month for row in stored.select("start_month").collect()} == {"2022-05", "2022-06"}
    text = " ".join(str(value) for row in stored.collect() for value in row)
    assert "Zelda" not in text and "77700" not in text
