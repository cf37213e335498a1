"""Gold tables that grow run by run equal a full rebuild, whatever the runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.config import fresh_location
from cyclestar.plans import bikeshare, pipelines
from cyclestar.plans.gold_updates import GrowingWarehouse
from cyclestar.sources import landing
from tests.oracle import spark_rows

AS_OF = "2024-02-25"


def rebuilt(lines, holidays, as_of):
    silver = {e: bikeshare.silver_table(landing.read_entity(lines, e).select(*spec.SOURCES[e].columns), e)
              for e in landing.ENTITIES}
    return pipelines.build_gold(silver, holidays, as_of)


def assert_gold(warehouse, lines, holidays, as_of=AS_OF, tables=tuple(spec.GOLD)):
    frames = rebuilt(lines, holidays, as_of)
    for name in tables:
        rows = frames[name]
        got = warehouse.gold(name)
        assert got.dtypes == rows.dtypes
        assert spark_rows(got) == spark_rows(rows), name


@pytest.fixture
def inputs(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    # Stations are one large file without bearing on the order of runs; some of its lines are enough.
    lines = lines.where("file not like '%stations%' or line_no <= 40").cache()
    return lines, spark.read.parquet(f"{sf001}/holidays.parquet")


def test_every_run_equals_a_rebuild(spark, inputs, monkeypatch):
    lines, holidays = inputs
    warehouse = GrowingWarehouse(spark, fresh_location(spark, "grow"))
    # Trips before their riders, later files before earlier ones.
    runs = ["file like '%trips_%3.csv' or file like '%payments_%1.csv'", "file like '%riders%' or file like '%stations%'"]
    seen = F.lit(False)
    for files in runs:
        seen = seen | F.expr(files)
        assert warehouse.take_in(lines.where(seen), holidays, AS_OF)
    assert_gold(warehouse, lines.where(seen), holidays)

    def stop(self, *args):
        raise RuntimeError("stopped before the run was recorded")
    with monkeypatch.context() as patched:
        patched.setattr(GrowingWarehouse, "_record", stop)
        with pytest.raises(RuntimeError):
            warehouse.take_in(lines, holidays, AS_OF)
    assert_gold(warehouse, lines.where(seen), holidays, tables=["fact_payments"])
    assert warehouse.take_in(lines, holidays, AS_OF)
    assert not warehouse.take_in(lines, holidays, AS_OF)
    assert_gold(warehouse, lines, holidays)
    # Another day changes ages and the calendar, though no file arrived.
    assert warehouse.take_in(lines, holidays, "2023-06-30")
    assert_gold(warehouse, lines, holidays, "2023-06-30", ["fact_trips", "dim_dates"])


def test_nothing_landed(spark, inputs):
    lines, holidays = inputs
    warehouse = GrowingWarehouse(spark, fresh_location(spark, "grow-empty"))
    warehouse.take_in(lines.where("false"), holidays, AS_OF)
    for name in spec.GOLD:
        assert warehouse.gold(name).count() == 0
