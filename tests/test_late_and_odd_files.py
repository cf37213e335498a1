"""Files that arrive late, lie in odd folders or hold unusual amounts lose no rows."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cyclestar.config import fresh_location
from cyclestar.functions.columns import parse_money
from cyclestar.operators import publish
from cyclestar.operators.quality import null_profile
from cyclestar.plans import graphs
from cyclestar.sources import csv_files, landing
from cyclestar.streaming import jobs

RIDER = "{0},Ann,Lee,1 Main St,1990-01-01,2021-01-01,,True"


def rider_files(spark, numbers):
    rows = [(f"landing/riders/riders_{n:06d}.csv", line_no, line) for n in numbers
            for line_no, line in enumerate(["rider_id,first,last,address,birthday,account_start_date,"
                                            "account_end_date,is_member", RIDER.format(n)], 1)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_amounts_keep_their_value(spark):
    texts = ["0000000012.50", "$1,234.50", "123456789.00", "abc"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    found = {row.text: row.value for row in frame.select("text", parse_money("text").alias("value")).collect()}
    assert [str(found[text]) for text in texts] == ["12.50", "1234.50", "None", "None"]
    line = "1,2021-01-01,{0},7"
    for amount, clean in (("123456789012.00", False), ("12.50", True)):
        lines = spark.createDataFrame([("landing/payments/a.csv", 1, "header"),
                                       ("landing/payments/a.csv", 2, line.format(amount))],
                                      "file string, line_no long, line string")
        assert (landing.strict_read_violations(lines, "payments").count() == 0) == clean


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_lines_of_files_in_a_folder_with_a_space(spark, tmp_path, scheme):
    folder = tmp_path / "my + files" / "landing" / "trips"
    folder.mkdir(parents=True)
    (folder / "trips_1.csv").write_text("a\nb\n")
    root = f"{scheme}{tmp_path}/my + files"
    found = csv_files.read_lines(spark, str(folder), root=root).collect()
    assert {tuple(row) for row in found} == {("landing/trips/trips_1.csv", 1, "a"), ("landing/trips/trips_1.csv", 2, "b")}


def test_empty_table_has_a_profile(spark):
    found = null_profile(spark.createDataFrame([], "a int, b string"), "t").collect()
    assert sorted(tuple(row) for row in found) == [("t", "a", 0, 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0, 0)]


def test_profile_counts_each_column_apart(spark):
    frame = spark.createDataFrame([(1, "", float("nan")), (1, None, float("nan")), (None, "NaN", 0.5)],
                                  "a int, `b.c` string, d double")
    found = null_profile(frame, "t")
    assert sorted(tuple(row) for row in found.collect()) == [
        ("t", "a", 3, 1, 0, 0, 1), ("t", "b.c", 3, 1, 0, 1, 2), ("t", "d", 3, 0, 2, 0, 2)]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_failed_rename_leaves_the_old_table(spark, monkeypatch):
    name = "swap_test_table"
    publish.write_table_overwrite(spark.range(3), name)
    rename = publish._rename_table

    def fail_on_staging(session, table, new_name):
        if "__staging_" in table:
            raise RuntimeError("rename failed")
        rename(session, table, new_name)
    monkeypatch.setattr(publish, "_rename_table", fail_on_staging)
    with pytest.raises(RuntimeError):
        publish.write_table_overwrite(spark.range(5), name)
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")


def test_long_path_is_one_component(spark):
    edges = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = graphs.connected_components(edges).groupBy("component_id").count().collect()
    assert [tuple(row) for row in found] == [(0, 2001)]


def test_late_rows_in_another_time_zone(spark, monkeypatch):
    root = fresh_location(spark, "late")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for batch, hours in enumerate([[12], [10, 11, 13]]):
            rows = [(f"f{batch}", hour, str(hour), datetime(2021, 6, 1, hour)) for hour in hours]
            frame = spark.createDataFrame(rows, "file string, line_no long, trip_id string, start_at timestamp_ntz")
            jobs._route_late(frame, batch, root, 1)
        late = spark.read.parquet(f"{root}/late").select("trip_id", F.col("watermark").cast("string")).collect()
        assert [tuple(row) for row in late] == [("10", "2021-06-01 11:00:00")]
    finally:
        monkeypatch.undo()
        time.tzset()
