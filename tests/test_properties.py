"""Properties over small generated frames, including nulls, NaN, repeats and hot keys.

The rows are generated for the tests; none is real data.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.operators import quality
from cyclestar.plans import bikeshare, checks, sketches

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2021, 3, 1)

trip_rows = st.lists(st.tuples(
    st.sampled_from(["A1", "A2", "B7", None]),                      # trip_id, repeats likely
    st.sampled_from(["classic_bike", "Electric_Bike", " classic_bike", None]),
    st.integers(0, 5000), st.integers(-120, 4000),                   # start offset, length (s)
    st.sampled_from(["S1", "S2", "QX0000001", None]),
    st.sampled_from(["S1", "S2", None]),
    st.sampled_from([1, 2, 3, None])), max_size=25)


def trips_frame(spark, rows, partitions=3):
    data = [(t, k, None if s is None else BASE + dt.timedelta(seconds=s),
             BASE + dt.timedelta(seconds=s + d), a, b, r) for t, k, s, d, a, b, r in rows]
    return spark.createDataFrame(data, spec.TRIPS.schema).repartition(partitions)


@SETTINGS
@given(rows=trip_rows)
def test_cleaning_twice_equals_once(spark, rows):
    df = trips_frame(spark, rows)
    once = bikeshare.silver_table(df, "trips")
    assert sorted(bikeshare.silver_table(once, "trips").collect()) == sorted(once.collect())


@SETTINGS
@given(rows=trip_rows, parts=st.integers(1, 6))
def test_current_trips_ignore_partitioning(spark, rows, parts):
    a = bikeshare.current_trips(trips_frame(spark, rows, 1))
    b = bikeshare.current_trips(trips_frame(spark, rows, parts))
    got = sorted(a.collect())
    assert got == sorted(b.collect())
    assert len({r.trip_id for r in got}) == len(got)


@SETTINGS
@given(rows=trip_rows, payers=st.lists(st.tuples(st.integers(1, 40), st.sampled_from([1, 2, 3, 9])),
                                       max_size=15, unique_by=lambda x: x[0]))
def test_payment_fact_row_count_law(spark, rows, payers):
    trips = bikeshare.silver_table(trips_frame(spark, rows), "trips")
    pays = spark.createDataFrame([(pid, dt.date(2021, 3, 1), None, rider) for pid, rider in payers],
                                 spec.PAYMENTS.schema).withColumn("amount", F.lit(1).cast("decimal(10,2)"))
    per_rider = {}
    for r in trips.collect():
        per_rider[r.rider_id] = per_rider.get(r.rider_id, 0) + 1
    want = sum(max(1, per_rider.get(rider, 0)) for _, rider in payers)
    assert bikeshare.fact_payments_trip_grain(pays, trips).count() == want


@SETTINGS
@given(rows=trip_rows)
def test_key_violations_match_counting(spark, rows):
    df = trips_frame(spark, rows)
    counts = {}
    for t, *_ in rows:
        counts[t] = counts.get(t, 0) + 1
    want = {t: n for t, n in counts.items() if n > 1 or t is None}
    got = {r.trip_id: r.n_rows for r in quality.key_violations(df, "trip_id").collect()}
    assert got == want


@SETTINGS
@given(rows=trip_rows, bucket=st.sampled_from([60, 3600, 86400]))
def test_overlaps_match_all_pairs(spark, rows, bucket):
    current = bikeshare.current_trips(trips_frame(spark, rows))
    got = {(r.trip_id_a, r.trip_id_b): r.overlap_seconds
           for r in checks.overlapping_trips_per_rider(current, bucket_seconds=bucket).collect()}
    trips = [r for r in current.collect() if r.ended_at >= r.start_at]
    want = {}
    for a in trips:
        for b in trips:
            if a.trip_id == b.trip_id or a.rider_id != b.rider_id:
                continue
            if (a.start_at, a.trip_id) < (b.start_at, b.trip_id) and b.start_at < a.ended_at:
                want[(a.trip_id, b.trip_id)] = (min(a.ended_at, b.ended_at) - b.start_at).total_seconds()
    assert got == want


@SETTINGS
@given(keys=st.lists(st.sampled_from(["hot"] * 6 + ["a", "b", "c", "d", "e", "f", "g"]),
                     min_size=1, max_size=80), counters=st.integers(1, 5))
def test_heavy_hitter_error_bound(spark, keys, counters):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r.k: r.approx_trips for r in
           sketches.heavy_hitters(df, ["k"], report_share=0.0, counters=counters).collect()}
    n = len(keys)
    for key in set(keys):
        exact = keys.count(key)
        est = got.get(key, 0)
        assert exact - n / (counters + 1) - 1e-9 <= est <= exact


field = st.one_of(
    st.text(alphabet="ab ,.$-9é", max_size=6).filter(lambda s: '"' not in s),
    st.text(alphabet='ab ,"é', max_size=6))


def encode(value: str) -> str:
    if any(ch in value for ch in ',"') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@SETTINGS
@given(lines=st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=8))
def test_quoted_fields_split_like_a_csv_reader(spark, lines):
    import csv
    import io

    from cyclestar.sources import landing
    text = [",".join(encode(v) for v in fields) for fields in lines]
    rows = [("landing/stations/stations_000000.csv", 1, "header")] + [
        ("landing/stations/stations_000000.csv", i + 2, t) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {r.line_no: (r.station_id, r.name) for r in landing.fields(df, "stations").collect()}
    for i, t in enumerate(text):
        if t == "":
            assert i + 2 not in got
            continue
        parsed = next(csv.reader(io.StringIO(t)))
        want = tuple((parsed[j] if j < len(parsed) else None) or None for j in range(2))
        assert got[i + 2] == want


@SETTINGS
@given(counts=st.lists(st.integers(-1, 23), max_size=8), chunk=st.integers(1, 5),
       spread=st.booleans())
def test_repeat_rows_spreads_exact_copies(spark, counts, chunk, spread):
    from cyclestar.operators.shape import repeat_rows
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k int, c bigint")
    got = {}
    for r in repeat_rows(df, "c", chunk=chunk, spread=spread).collect():
        got[r.k] = got.get(r.k, 0) + 1
    assert got == {i: c for i, c in enumerate(counts) if c >= 1}
