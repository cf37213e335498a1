"""Fleet reports against their reference SQL and against rows worked out by hand."""

import datetime as dt

import pytest

from cyclestar.plans import fleet
from tests.oracle import assert_same

CASES = [
    (fleet.station_rebalancing_needs_job, fleet.STATION_REBALANCING_NEEDS_SQL),
    (fleet.fleet_in_use_peaks_job, fleet.FLEET_IN_USE_PEAKS_SQL),
    (fleet.ride_demand_by_weather_job, fleet.RIDE_DEMAND_BY_WEATHER_SQL),
    (fleet.station_opening_stock_job, fleet.STATION_OPENING_STOCK_SQL),
    (fleet.station_outages_job, fleet.STATION_OUTAGES_SQL),
]
IDS = [case[0].__name__ for case in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_peak_counts_rides_begun_the_day_before(spark):
    def at(day, hour):
        return dt.datetime(2022, 5, day, hour)
    rides = [("e", at(1, 9), at(1, 11)), ("e", at(1, 10), at(1, 12)), ("e", at(1, 11), at(3, 1)),
             ("e", at(3, 5), at(3, 5))]
    trips = spark.createDataFrame(rides, "rideable_type string, start_at timestamp_ntz, ended_at timestamp_ntz")
    found = sorted(map(tuple, fleet.fleet_in_use_peaks(trips).collect()))
    assert found == [("e", dt.date(2022, 5, 1), 2, at(1, 10)), ("e", dt.date(2022, 5, 3), 1, at(3, 0))]


def test_opening_stock_counts_one_moment_once(spark):
    def at(hour):
        return dt.datetime(2022, 5, 1, hour)
    rides = [("a", "b", at(8), at(9)), ("a", "b", at(8), at(10)), ("b", "a", at(9), at(11)), ("a", "a", at(12), at(12))]
    trips = spark.createDataFrame(
        rides, "start_station_id string, end_station_id string, start_at timestamp_ntz, ended_at timestamp_ntz")
    docks = spark.createDataFrame([("a", 1)], "station_id string, capacity int")
    found = sorted(map(tuple, fleet.station_opening_stock(trips, docks).collect()))
    day = dt.date(2022, 5, 1)
    assert found == [("a", day, 2, 0, 1, False), ("b", day, 0, 1, None, None)]


def test_outage_lasts_over_midnight(spark):
    start = dt.datetime(2022, 5, 1, 20)
    busy = [("busy", start + dt.timedelta(minutes=30 * n)) for n in range(20)]
    trips = spark.createDataFrame([*busy, ("quiet", start), ("quiet", start + dt.timedelta(hours=9))],
                                  "start_station_id string, start_at timestamp_ntz")
    found = fleet.station_outages(trips, min_expected=1).collect()
    assert [tuple(row) for row in found] == [("quiet", start, start + dt.timedelta(hours=9), 17 * 2 / 22)]
