"""Erasing closed accounts: who is due, every layer and file, reruns and failures."""

import datetime as dt
import glob

import pytest

from cyclestar.config import fresh_location, fresh_name
from cyclestar.operators import publish
from cyclestar.plans import bikeshare, erasure, pipelines

BORN, BEGAN, LONG_AGO, LATELY = dt.date(1990, 5, 6), dt.date(2019, 1, 1), dt.date(2023, 2, 24), dt.date(2023, 2, 25)
# Riders made up for the test.
RIDERS = [(1, "Gone", "Lee", "Elm St", BORN, BEGAN, LONG_AGO, True), (1, "Gone", None, "Oak St", BORN, BEGAN, LONG_AGO, True),
          (2, "Recent", "Li", "Elm St", BORN, BEGAN, LATELY, True), (3, "Back", "Ray", "Elm St", BORN, BEGAN, LONG_AGO, True),
          (3, "Back", "Ray", "Elm St", BORN, BEGAN, None, True)]
SCHEMA = ("rider_id long, first string, last string, address string, birthday date, account_start_date date, "
          "account_end_date date, is_member boolean")


@pytest.fixture
def layout(spark):
    layout = pipelines.Layout(fresh_location(spark, "erasure"), fresh_name("silver"), fresh_name("gold"))
    riders = spark.createDataFrame(RIDERS, SCHEMA)
    silver = bikeshare.silver_table(riders, "riders")
    publish.write_path_create(riders, layout.bronze_path("riders"))
    for namespace, name, rows in ((layout.silver, "riders", silver), (layout.gold, "dim_users", bikeshare.dim_users(silver))):
        publish.ensure_namespace(spark, namespace, layout.namespace_location(namespace))
        publish.write_table_create(rows, f"{namespace}.{name}")
    return layout


def test_every_layer_forgets_and_reruns_change_nothing(spark, layout):
    assert len(erasure.erase_closed_accounts(spark, layout, "2024-02-25", keep_days=365)) == 3
    new_year = dt.date(1990, 1, 1)
    gone = [(1, "", "", "", new_year, BEGAN, LONG_AGO, True), (1, "", None, "", new_year, BEGAN, LONG_AGO, True)]
    found = spark.read.parquet(layout.bronze_path("riders")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, gone + RIDERS[2:]))
    users = {row.user_id: (row["first"], row.bod) for row in spark.table(f"{layout.gold}.dim_users").collect()}
    assert users == {1: ("", new_year), 2: ("Recent", BORN), 3: ("Back", BORN)}
    files = [name for name in glob.glob(f"{layout.root.removeprefix('file:')}/**/*.parquet", recursive=True)]
    assert files and spark.read.option("mergeSchema", True).parquet(*files).where("first = 'Gone'").isEmpty()
    assert erasure.erase_closed_accounts(spark, layout, "2024-02-25", keep_days=365) == []


def test_failed_rewrite_keeps_the_table(spark, layout, monkeypatch):
    def fail(*_):
        raise OSError("made up")
    monkeypatch.setattr(publish, "_rename_folder", fail)
    with pytest.raises(OSError):
        erasure.erase_closed_accounts(spark, layout, "2024-02-25", keep_days=365)
    assert spark.read.parquet(layout.bronze_path("riders")).count() == len(RIDERS)
    monkeypatch.undo()
    with pytest.raises(erasure.LeftoverCopyError):
        erasure.erase_closed_accounts(spark, layout, "2024-02-25", keep_days=365)
