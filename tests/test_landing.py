"""Landing-line readers against reference SQL, and small hand-made lines."""

import datetime as dt
import decimal

import pytest

from cyclestar.plans import landing_jobs as lj
from cyclestar.sources import landing
from tests.oracle import assert_same

CASES = [
    (lj.read_riders_csv_job, lj.READ_RIDERS_CSV_SQL),
    (lj.read_payments_csv_job, lj.READ_PAYMENTS_CSV_SQL),
    (lj.read_stations_csv_job, lj.READ_STATIONS_CSV_SQL),
    (lj.read_trips_csv_job, lj.READ_TRIPS_CSV_SQL),
    (lj.parse_money_job, lj.PARSE_MONEY_SQL),
    (lj.parse_date_job, lj.PARSE_DATE_SQL),
    (lj.read_payments_strict_job, lj.READ_PAYMENTS_STRICT_SQL),
]
IDS = [x[0].__name__ for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def _lines(spark, entity, lines):
    rows = [(f"landing/{entity}/{entity}_000000.csv", i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_payments_values(spark):
    df = _lines(spark, "payments", [
        "payment_id,date,amount,rider_id",
        "1,2021-03-01,9.00,7",
        '2,03/01/2021,"$1,234.50",8',
        "3,2021-02-30,abc,n/a,extra",
        "4,2021-03-01,12.5\r",
        "",
        "5",
    ])
    got = {r.payment_id: r for r in landing.read_entity(df, "payments").collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].amount == decimal.Decimal("9.00") and got[1].date == dt.date(2021, 3, 1)
    assert got[2].date is None and got[2].amount is None and got[2].rider_id == 8
    assert got[3].date is None and got[3].amount is None and got[3].rider_id is None
    assert got[4].amount == decimal.Decimal("12.50")
    assert got[5].date is None and got[5].rider_id is None


def test_strict_read_raises_and_reports(spark):
    df = _lines(spark, "payments", ["h", "1,2021-03-01,$9.00,7", "2,2021-03-01,9.00", "x,2021-03-01,1,2"])
    bad = {(r.line_no, r.reason) for r in landing.strict_read_violations(df, "payments").collect()}
    assert bad == {(3, "field_count"), (4, "bad_value")}
    with pytest.raises(landing.StrictReadError):
        landing.read_strict(df, "payments")
    good = landing.read_strict(_lines(spark, "payments", ["h", "1,2021-03-01,$9.00,7"]), "payments")
    assert [r.amount for r in good.collect()] == [decimal.Decimal("9.00")]


def test_stations_keep_leading_zeros_and_quoted_commas(spark):
    df = _lines(spark, "stations", ["h", '00731,"Pier, East",41.5,NaN'])
    (r,) = landing.read_entity(df, "stations").collect()
    assert r.station_id == "00731" and r.name == "Pier, East" and r.longitude != r.longitude
