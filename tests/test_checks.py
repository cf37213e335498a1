"""Quality reports against their reference SQL, plus small built-in cases."""

import datetime as dt

import pytest

from cyclestar.operators import quality
from cyclestar.plans import checks as c
from tests.oracle import assert_same

CASES = [
    (c.rows_with_nulls_job, c.ROWS_WITH_NULLS_SQL),
    (c.drop_nulls_subset_job, c.DROP_NULLS_SUBSET_SQL),
    (c.distinct_by_key_job, c.DISTINCT_BY_KEY_SQL),
    (c.check_primary_key_job, c.CHECK_PRIMARY_KEY_SQL),
    (c.check_max_length_job, c.CHECK_MAX_LENGTH_SQL),
    (c.preview_rows_job, c.PREVIEW_ROWS_SQL),
    (c.null_profile_by_column_job, c.NULL_PROFILE_BY_COLUMN_SQL),
    (c.orphan_references_job, c.ORPHAN_REFERENCES_SQL),
    (c.station_payload_conflicts_job, c.STATION_PAYLOAD_CONFLICTS_SQL),
    (c.invalid_duration_trips_job, c.INVALID_DURATION_TRIPS_SQL),
    (c.trips_outside_account_period_job, c.TRIPS_OUTSIDE_ACCOUNT_PERIOD_SQL),
    (c.overlapping_trips_per_rider_job, c.OVERLAPPING_TRIPS_PER_RIDER_SQL),
    (c.rider_trip_chains_job, c.RIDER_TRIP_CHAINS_SQL),
]
IDS = [x[0].__name__ for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_empty_list_means_all_columns(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    assert quality.drop_nulls(df, []).count() == 1
    assert quality.distinct_by_key(df, []).count() == 2


def test_nan_is_not_null_for_audit_but_is_for_cleaning(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", None), ("c", 1.0)], "k string, x float")
    assert sorted(r.k for r in quality.null_rows(df).collect()) == ["b"]
    assert sorted(r.k for r in quality.drop_nulls(df).collect()) == ["c"]


def test_length_limit_counts_code_points_without_trailing_spaces(spark):
    rows = [("s1", "x" * 75), ("s2", "x" * 76), ("s3", "é" * 75 + "   "), ("s4", None)]
    df = spark.createDataFrame(rows, "station_id string, name string")
    got = quality.length_violations(df, {"name": 75}, "stations").collect()
    assert [(r.key_value, r.length) for r in got] == [("s2", 76)]


def test_overlap_pairs_cross_bucket_boundaries(spark):
    t = dt.datetime
    rows = [("a", t(2021, 1, 1, 9, 50), t(2021, 1, 1, 11, 5), 1),
            ("b", t(2021, 1, 1, 11, 0), t(2021, 1, 1, 11, 30), 1),
            ("c", t(2021, 1, 1, 11, 0), t(2021, 1, 1, 11, 1), 1),
            ("d", t(2021, 1, 1, 12, 0), t(2021, 1, 1, 11, 0), 1)]
    df = spark.createDataFrame(rows, "trip_id string, start_at timestamp_ntz, "
                                     "ended_at timestamp_ntz, rider_id bigint")
    got = {(r.trip_id_a, r.trip_id_b): r.overlap_seconds
           for r in c.overlapping_trips_per_rider(df).collect()}
    assert got == {("a", "b"): 300.0, ("a", "c"): 60.0, ("b", "c"): 60.0}


@pytest.mark.parametrize("chunk", ["hour", "day", "year"])
def test_chains_do_not_depend_on_chunking(spark, sf01, chunk):
    from cyclestar.plans import bikeshare
    trips = bikeshare.current_trips(spark.read.parquet(f"{sf01}/trips.parquet"))
    got = sorted(c.rider_trip_chains(trips, chunk=chunk).collect())
    assert got == sorted(c.rider_trip_chains(trips, chunk="minute").collect())
    assert len(got) > 0


def test_account_that_ends_before_it_starts(spark):
    """Rides between the end and the start of such an account break both rules."""
    riders = spark.createDataFrame([(1, dt.date(2022, 6, 1), dt.date(2022, 5, 1)), (2, dt.date(2022, 1, 1), None)],
                                   "rider_id long, account_start_date date, account_end_date date")
    rides = [("a", 1, 4, 30), ("b", 1, 5, 15), ("c", 1, 6, 2), ("d", 2, 6, 2)]
    trips = spark.createDataFrame([(trip, rider, dt.datetime(2022, month, day)) for trip, rider, month, day in rides],
                                  "trip_id string, rider_id long, start_at timestamp_ntz")
    found = sorted((row.trip_id, row.issue) for row in c.trips_outside_account_period(trips, riders).collect())
    assert found == [("a", "before_start"), ("b", "after_end"), ("b", "before_start"), ("c", "after_end")]
