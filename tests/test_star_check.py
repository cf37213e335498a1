"""Links of the star schema: reference SQL, and keys that are missing, null or repeated."""

from cyclestar.plans import star_check
from tests.oracle import assert_same


def test_matches_reference_sql(spark, odd):
    assert_same(star_check.check_star_schema_job(spark, odd), star_check.CHECK_STAR_SCHEMA_SQL, odd)


def test_missing_null_and_repeated_keys(spark):
    rides = spark.createDataFrame([("a",), ("a",), ("A",), ("b",), (None,)], "station string")
    stations = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "station_id string")
    links = [("rides", "station", "stations", "station_id")]
    found = star_check.check_links({"rides": rides, "stations": stations}, links).collect()
    assert [tuple(row) for row in found] == [("rides", "station", "stations", 5, 2, 2, 5)]
    found = star_check.check_links({"rides": rides.limit(0), "stations": stations}, links).collect()
    assert [tuple(row) for row in found] == [("rides", "station", "stations", 0, 0, 0, 0)]


def test_cleaned_tables_are_stored_before_they_are_published(spark, sf001, monkeypatch):
    publish, plans = star_check.pipelines.publish_gold, []

    def watched(silver, *args):
        plans.extend(rows._jdf.queryExecution().executedPlan().toString() for rows in silver.values())
        return publish(silver, *args)
    monkeypatch.setattr(star_check.pipelines, "publish_gold", watched)
    star_check.check_star_schema_job(spark, sf001)
    assert len(plans) == 4 and not any("Aggregate" in plan for plan in plans)
