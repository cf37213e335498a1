"""The account of landing lines against reference SQL, the silver row counts and hand-made lines."""

import pytest

from cyclestar.plans import bikeshare, line_trace
from cyclestar.sources import landing
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = line_trace.trace_landed_lines_job(spark, data_dir)
    assert_same(found, line_trace.TRACE_LANDED_LINES_SQL, data_dir)


def test_loaded_lines_are_the_silver_rows(spark, odd):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    kept = line_trace.trace_landed_lines(lines).where("outcome in ('loaded', 'no_rider')")
    counts = {row.entity: row["count"] for row in kept.groupBy("entity").count().collect()}
    for entity in landing.ENTITIES:
        rows = landing.read_entity(lines, entity).drop("file", "line_no")
        assert counts.get(entity, 0) == bikeshare.silver_table(rows, entity).count()


def test_each_outcome(spark):
    # Lines made up for the test.
    trip = "t1,electric_bike,2022-05-01 08:00:00,2022-05-01 08:10:00,a,b,{}"
    files = {"landing/riders/1.csv": ["head", "7,Ann,Lee,Road 1,1990-01-01,2020-01-01,,True", "8,Bo,Li,,1990-01-01,x,,True"],
             "landing/trips/1.csv": ["head", trip.format(7), "\r", trip.format(8)],
             "landing/trips/2.csv": ["head", trip.format(7)]}
    rows = [(file, n, line) for file, texts in files.items() for n, line in enumerate(texts, 1)]
    found = line_trace.trace_landed_lines(spark.createDataFrame(rows, "file string, line_no long, line string"))
    result = {(row.file[8:], row.line_no): (row.outcome, row.bad_columns) for row in found.collect() if row.line_no > 1}
    assert result == {
        ("riders/1.csv", 2): ("loaded", []), ("riders/1.csv", 3): ("incomplete", ["address", "account_start_date"]),
        ("trips/1.csv", 2): ("loaded", []), ("trips/1.csv", 3): ("blank", []), ("trips/1.csv", 4): ("no_rider", []),
        ("trips/2.csv", 2): ("repeat", [])}
