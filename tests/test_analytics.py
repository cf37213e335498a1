"""Analytics reports against their reference SQL, on clean and odd rows."""

import pytest

from cyclestar.plans import analytics as a
from tests.oracle import assert_same

CASES = [
    (a.daily_trips_by_type_job, a.DAILY_TRIPS_BY_TYPE_SQL),
    (a.trips_by_hour_of_week_job, a.TRIPS_BY_HOUR_OF_WEEK_SQL),
    (a.holiday_vs_business_day_usage_job, a.HOLIDAY_VS_BUSINESS_DAY_USAGE_SQL),
    (a.monthly_revenue_job, a.MONTHLY_REVENUE_SQL),
    (a.fiscal_quarter_revenue_by_membership_job, a.FISCAL_QUARTER_REVENUE_BY_MEMBERSHIP_SQL),
    (a.top_spenders_per_month_job, a.TOP_SPENDERS_PER_MONTH_SQL),
    (a.rider_spend_and_usage_job, a.RIDER_SPEND_AND_USAGE_SQL),
    (a.member_payment_gaps_job, a.MEMBER_PAYMENT_GAPS_SQL),
    (a.ride_duration_by_age_band_job, a.RIDE_DURATION_BY_AGE_BAND_SQL),
    (a.member_casual_duration_summary_job, a.MEMBER_CASUAL_DURATION_SUMMARY_SQL),
    (a.rider_cohort_retention_job, a.RIDER_COHORT_RETENTION_SQL),
    (a.monthly_active_riders_job, a.MONTHLY_ACTIVE_RIDERS_SQL),
    (a.rider_first_last_trip_job, a.RIDER_FIRST_LAST_TRIP_SQL),
    (a.rider_tenure_days_job, a.RIDER_TENURE_DAYS_SQL),
    (a.station_departures_top_k_job, a.STATION_DEPARTURES_TOP_K_SQL),
    (a.station_daily_net_flow_job, a.STATION_DAILY_NET_FLOW_SQL),
    (a.median_duration_by_start_station_job, a.MEDIAN_DURATION_BY_START_STATION_SQL),
    (a.round_trip_share_by_station_job, a.ROUND_TRIP_SHARE_BY_STATION_SQL),
    (a.popular_station_pairs_top_k_job, a.POPULAR_STATION_PAIRS_TOP_K_SQL),
    (a.rolling_7day_station_departures_job, a.ROLLING_7DAY_STATION_DEPARTURES_SQL),
    (a.trip_distance_by_type_job, a.TRIP_DISTANCE_BY_TYPE_SQL),
    (a.payment_fact_inflation_by_month_job, a.PAYMENT_FACT_INFLATION_BY_MONTH_SQL),
    (a.station_pair_ride_time_job, a.STATION_PAIR_RIDE_TIME_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_inflation_totals_match_both_fact_grains(spark, sf001):
    from pyspark.sql import functions as F

    from cyclestar.plans import model_jobs
    report = a.payment_fact_inflation_by_month_job(spark, sf001)
    rows, amount = report.agg(F.sum("fact_rows"), F.sum("fact_revenue")).first()
    fact = model_jobs.fact_payments_trip_grain_job(spark, sf001)
    assert rows == fact.count()
    assert amount == fact.agg(F.sum("amount")).first()[0]
    true_total = model_jobs.fact_payments_payment_grain_job(spark, sf001).agg(F.sum("amount"))
    assert report.agg(F.sum("revenue")).first()[0] == true_total.first()[0]
