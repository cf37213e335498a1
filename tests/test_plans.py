"""Physical-plan properties: pushed filters, pruned scans, no Python or Cartesian products."""

import pytest

from cyclestar.plans import analytics, bikeshare, checks, model_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_filters_reach_the_scan(spark, sf001):
    text = plan(model_jobs.fact_trips_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(rideable_type)" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dimension_reads_only_its_columns(spark, sf001):
    riders = spark.read.parquet(f"{sf001}/riders.parquet")
    text = plan(bikeshare.dim_users(riders))
    assert "ReadSchema: struct<rider_id:bigint,first:string,last:string,birthday:date,is_member:boolean>" in text
    assert "Exchange" not in text


@pytest.mark.parametrize("job", [
    analytics.daily_trips_by_type_job, analytics.station_daily_net_flow_job,
    analytics.rider_cohort_retention_job, analytics.top_spenders_per_month_job,
    analytics.trip_distance_by_type_job, checks.overlapping_trips_per_rider_job,
    checks.rider_trip_chains_job, model_jobs.fact_payments_trip_grain_job,
], ids=lambda f: f.__name__)
def test_hot_paths_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_grouped_counts_combine_map_side(spark, sf001):
    text = plan(analytics.station_daily_net_flow_job(spark, sf001))
    assert "partial_sum" in text


def test_top_k_is_not_a_full_sort(spark, sf001):
    text = plan(analytics.station_departures_top_k_job(spark, sf001))
    assert "TakeOrderedAndProject" in text
