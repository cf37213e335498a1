"""Facts, dimensions and the calendar against their reference SQL."""

import pytest

from cyclestar.plans import model_jobs as m
from tests.oracle import assert_same

CASES = [
    (m.fact_trips_job, m.FACT_TRIPS_SQL),
    (m.fact_payments_trip_grain_job, m.FACT_PAYMENTS_TRIP_GRAIN_SQL),
    (m.fact_payments_payment_grain_job, m.FACT_PAYMENTS_PAYMENT_GRAIN_SQL),
    (m.dim_users_job, m.DIM_USERS_SQL),
    (m.dim_stations_job, m.DIM_STATIONS_SQL),
    (m.dim_trips_job, m.DIM_TRIPS_SQL),
    (m.dim_dates_job, m.DIM_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
