"""Approximate answers checked against exact ones, within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from cyclestar.plans import bikeshare, sketches
from tests.oracle import duck


@pytest.fixture(scope="module")
def current(spark, sf01):
    return bikeshare.with_duration(bikeshare.current_trips(
        spark.read.parquet(f"{sf01}/trips.parquet"))).cache()


def test_distinct_riders_within_ten_percent(spark, sf01):
    got = {r.start_station_id: r.approx_riders
           for r in sketches.approx_distinct_riders_per_station_job(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(sketches.EXACT_DISTINCT_RIDERS_PER_STATION_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.1 * exact[s] for s in exact)


def test_quantiles_within_rank_error(spark, sf01, current):
    got = sketches.approx_duration_quantiles(current).collect()
    durations = {}
    for r in current.select("rideable_type", "duration").collect():
        durations.setdefault(r.rideable_type, []).append(r.duration)
    assert {r.rideable_type for r in got} == set(durations)
    for r in got:
        d = durations[r.rideable_type]
        n = len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(d)
            assert sum(x <= v for x in d) >= (q - 0.01) * n
            assert sum(x < v for x in d) <= (q + 0.01) * n


def test_sample_is_repeatable_and_sized(spark, sf01, current):
    a = sketches.sample_trips_bernoulli_job(spark, sf01)
    b = sketches.bernoulli_sample(current.drop("duration").repartition(7), "trip_id", 0.01, 42)
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    n = current.count()
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert len({r.trip_id for r in rows_a}) == len(rows_a)


@pytest.mark.parametrize("counters", [20_000, 40])
def test_heavy_hitters_bounds(spark, sf01, current, counters):
    got = {(r.start_station_id, r.end_station_id): r.approx_trips
           for r in sketches.heavy_hitters(current.repartition(5), ["start_station_id", "end_station_id"],
                                           counters=counters).collect()}
    exact = {(a, b): (n, s) for a, b, n, s in
             duck(sf01).execute(sketches.EXACT_STATION_PAIR_SHARES_SQL).fetchall()}
    total = sum(n for n, _ in exact.values())
    bound = total / (counters + 1)
    for pair, (n, share) in exact.items():
        if n >= total / (counters + 1) + 0.0019 * total:
            assert pair in got
        if share < 0.0018:
            assert pair not in got
    for pair, est in got.items():
        assert exact[pair][0] - bound <= est <= exact[pair][0]
    if counters == 20_000:
        assert all(pair in got for pair, (n, s) in exact.items() if s >= 0.002)
        assert all(abs(est - exact[p][0]) <= 0.0001 * total for p, est in got.items())


def test_heavy_hitters_of_nothing(spark):
    empty = spark.createDataFrame([], "a string, b string").repartition(4)
    assert sketches.heavy_hitters(empty, ["a", "b"]).count() == 0
