"""Pipelines and table writers: counts against reference SQL, round trips, failure paths."""

import pytest
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.config import fresh_location, fresh_name
from cyclestar.operators import publish
from cyclestar.plans import pipeline_jobs as pj
from cyclestar.plans import pipelines
from tests.oracle import assert_same

CASES = [
    (pj.write_path_create_job, pj.WRITE_PATH_CREATE_SQL),
    (pj.write_path_evolve_job, pj.WRITE_PATH_EVOLVE_SQL),
    (pj.write_table_create_only_job, pj.WRITE_TABLE_CREATE_ONLY_SQL),
    (pj.recreate_table_job, pj.RECREATE_TABLE_SQL),
    (pj.ingest_landing_to_bronze_job, pj.INGEST_LANDING_TO_BRONZE_SQL),
    (pj.clean_bronze_to_silver_job, pj.CLEAN_BRONZE_TO_SILVER_SQL),
    (pj.publish_gold_job, pj.PUBLISH_GOLD_SQL),
    (pj.strict_load_all_or_nothing_job, pj.STRICT_LOAD_ALL_OR_NOTHING_SQL),
    (pj.refresh_warehouse_job, pj.REFRESH_WAREHOUSE_SQL),
]
IDS = [x[0].__name__ for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_refresh_counts_equal_stage_counts(spark, sf001):
    got = {(r.layer, r.table_name): r.row_count
           for r in pj.refresh_warehouse_job(spark, sf001).collect()}
    bronze = {r.entity: r.bronze_rows for r in pj.ingest_landing_to_bronze_job(spark, sf001).collect()}
    assert {t: got[("bronze", t)] for t in bronze} == bronze
    assert len([k for k in got if k[0] == "gold"]) == 6
    assert all(got[("silver", t)] <= got[("bronze", t)] for t in bronze)


def test_failed_evolve_keeps_old_rows(spark):
    path = fresh_location(spark, "evolve-fail")
    publish.write_path_evolve(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    with pytest.raises(publish.SchemaChangeError):
        publish.write_path_evolve(spark.createDataFrame([(1, 2)], "k int, v int"), path)
    bad = spark.createDataFrame([(1, "0")], "k int, z string").select(
        "k", F.expr("assert_true(z = 'x')").cast("string").alias("z"))
    with pytest.raises(Exception):
        publish.write_path_evolve(bad, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]


def test_evolve_appends_new_columns(spark):
    path = fresh_location(spark, "evolve")
    publish.write_path_evolve(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    publish.write_path_evolve(spark.createDataFrame([(2, "z")], "k int, z string"), path)
    df = spark.read.parquet(path)
    assert df.columns == ["k", "v", "z"]
    assert [tuple(r) for r in df.collect()] == [(2, None, "z")]


def test_silver_overwrites_and_is_idempotent(spark, sf001):
    src = {e: spark.read.parquet(f"{sf001}/{e}.parquet") for e in pipelines.ENTITIES}
    layout = pj.fresh_layout(spark, "idem")
    pipelines.clean_bronze_to_silver(src, layout)
    first = pipelines.read_silver(spark, layout)
    counts = {k: v.count() for k, v in first.items()}
    again = pipelines.clean_bronze_to_silver(pipelines.read_silver(spark, layout),
                                             pj.fresh_layout(spark, "idem2"))
    assert {r.table_name: r.silver_rows for r in again.collect()} == counts


def test_gold_dates_cover_payment_keys(spark, sf001):
    layout = pj.fresh_layout(spark, "cover")
    src = {e: spark.read.parquet(f"{sf001}/{e}.parquet") for e in pipelines.ENTITIES}
    pipelines.clean_bronze_to_silver(src, layout)
    pipelines.publish_gold(pipelines.read_silver(spark, layout),
                           spark.read.parquet(f"{sf001}/holidays.parquet"), layout, "2024-02-25")
    pay = spark.table(f"{layout.gold}.fact_payments")
    dates = spark.table(f"{layout.gold}.dim_dates")
    assert pay.join(dates, "date_key", "left_anti").count() == 0
    assert pay.schema == spec.FACT_PAYMENTS.schema
    assert spark.table(f"{layout.gold}.fact_trips").schema == spec.FACT_TRIPS.schema


def test_strict_load_publishes_clean_files_and_refuses_bad_ones(spark):
    good = [("landing/riders/riders_000000.csv", 1, "h"),
            ("landing/riders/riders_000000.csv", 2, "1,Ada,Reed,1 Elm St,1990-05-17,2019-04-01,,t"),
            ("landing/payments/payments_000000.csv", 1, "h"),
            ("landing/payments/payments_000000.csv", 2, "10,2021-03-01,$9.00,1"),
            ("landing/stations/stations_000000.csv", 1, "h"),
            ("landing/stations/stations_000000.csv", 2, "007,North Gate,41.875,NaN"),
            ("landing/trips/trips_000000.csv", 1, "h"),
            ("landing/trips/trips_000000.csv", 2,
             "T1,classic,2021-03-02 08:00:00,2021-03-02 08:10:30,007,KA1,1")]
    lines = spark.createDataFrame(good, "file string, line_no bigint, line string")
    namespace = fresh_name("strict_ok")
    names = pipelines.strict_load(lines, namespace, fresh_location(spark, namespace))
    assert spark.table(names["riders"]).first().is_member is True
    assert spark.table(names["payments"]).first().amount == 9
    bad = lines.unionAll(spark.createDataFrame(
        [("landing/trips/trips_000000.csv", 3, "T1,classic,x,,,,")], lines.schema))
    with pytest.raises(pipelines.StrictLoadError) as err:
        pipelines.strict_load(bad, namespace)
    reasons = {(r.line_no, r.reason) for r in err.value.violations.collect()}
    assert reasons == {(2, "duplicate_key"), (3, "duplicate_key"), (3, "bad_value")}
    assert spark.table(names["trips"]).count() == 1


def test_reruns_give_the_same_tables(spark, sf001):
    src = {e: spark.read.parquet(f"{sf001}/{e}.parquet") for e in pipelines.ENTITIES}
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    holidays = spark.read.parquet(f"{sf001}/holidays.parquet")
    layout = pj.fresh_layout(spark, "rerun")
    first = sorted(pipelines.ingest_landing_to_bronze(lines, layout).collect())
    assert sorted(pipelines.ingest_landing_to_bronze(lines, layout).collect()) == first
    first = sorted(pipelines.clean_bronze_to_silver(src, layout).collect())
    assert sorted(pipelines.clean_bronze_to_silver(src, layout).collect()) == first
    silver = pipelines.read_silver(spark, layout)
    first = sorted(pipelines.publish_gold(silver, holidays, layout, "2024-02-25").collect())
    gold = sorted(spark.table(f"{layout.gold}.fact_trips").collect())
    assert sorted(pipelines.publish_gold(silver, holidays, layout, "2024-02-25").collect()) == first
    assert sorted(spark.table(f"{layout.gold}.fact_trips").collect()) == gold


def test_failed_stage_stops_the_refresh(spark, sf001, monkeypatch):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    holidays = spark.read.parquet(f"{sf001}/holidays.parquet")
    layout = pj.fresh_layout(spark, "stop")
    pipelines.refresh_warehouse(lines, holidays, layout, "2024-02-25")
    gold_before = sorted(spark.table(f"{layout.gold}.fact_trips").collect())

    def broken(*args, **kwargs):
        raise RuntimeError("silver stage failed")

    monkeypatch.setattr(pipelines, "clean_bronze_to_silver", broken)
    with pytest.raises(RuntimeError):
        pipelines.refresh_warehouse(lines.where("line_no < 5"), holidays, layout, "2024-02-25")
    assert sorted(spark.table(f"{layout.gold}.fact_trips").collect()) == gold_before
