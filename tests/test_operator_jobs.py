"""Single-operator jobs against reference SQL, on clean and odd rows."""

import pytest

from cyclestar.plans import operator_jobs as o
from tests.oracle import assert_same

CASES = [
    (o.drop_nulls_any_job, o.DROP_NULLS_ANY_SQL),
    (o.drop_nulls_except_job, o.DROP_NULLS_EXCEPT_SQL),
    (o.distinct_rows_job, o.DISTINCT_ROWS_SQL),
    (o.conform_types_job, o.CONFORM_TYPES_SQL),
    (o.date_key_job, o.DATE_KEY_SQL),
    (o.duration_seconds_job, o.DURATION_SECONDS_SQL),
    (o.age_years_job, o.AGE_YEARS_SQL),
]
IDS = [x[0].__name__ for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
