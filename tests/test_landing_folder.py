"""Landing real files: any folder name, with or without header lines, all values kept."""

from __future__ import annotations

import decimal

import pytest

from cyclestar.config import fresh_location, fresh_name
from cyclestar.operators import publish
from cyclestar.plans import pipelines

# Made up for the test: a quoted comma, an amount with three decimals, a blank line, an odd folder name.
FILES = {
    "landing/riders/r 1.csv": ["rider_id,first,last,address,birthday,account_start_date,account_end_date,is_member",
                               "1,Ann,Lee,Elm St,1990-01-01,2021-01-01,,true"],
    "landing/payments/p+1.csv": ["payment_id,date,amount,rider_id", "1,2021-03-01,$12.345,1", "2,2021-03-02,,1"],
    "landing/stations/s.csv": ["station_id,name,latitude,longitude", "A,Main,41.123456789,-87.5"],
    "landing/trips/t.csv": ["trip_id,rideable_type,start_at,ended_at,start_station_id,end_station_id,rider_id",
                            "T1,classic_bike,2021-03-01 10:00:00,2021-03-01 10:10:00,A,A,1"],
}


def write(root, header):
    for name, lines in FILES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines if header else lines[1:]) + "\n", encoding="utf-8")
    return str(root)


def layout(spark):
    return pipelines.Layout(fresh_location(spark, "folder"), fresh_name("silver"), fresh_name("gold"))


@pytest.mark.parametrize("folder", ["my files", "a [1] {x}", "100% é*?"])
@pytest.mark.parametrize("header", [True, False])
def test_counts_per_file(spark, tmp_path, folder, header):
    root = write(tmp_path / folder, header)
    place = layout(spark)
    found = {row.file: tuple(row)[1:] for row in pipelines.ingest_csv_folder(spark, root, place, header).collect()}
    assert found == {"landing/riders/r 1.csv": ("riders", 1, 1), "landing/payments/p+1.csv": ("payments", 2, 2),
                     "landing/stations/s.csv": ("stations", 1, 0), "landing/trips/t.csv": ("trips", 1, 0)}
    assert pipelines.read_bronze(spark, place)["stations"].first().name == "Main"


def test_empty_folder_changes_nothing(spark, tmp_path):
    place = layout(spark)
    pipelines.ingest_csv_folder(spark, write(tmp_path / "full", True), place)
    (tmp_path / "empty" / "landing" / "notes").mkdir(parents=True)
    (tmp_path / "empty" / "landing" / "notes" / "x.csv").write_text("a\n")
    for root in ("missing", "empty"):
        with pytest.raises(FileNotFoundError):
            pipelines.ingest_csv_folder(spark, str(tmp_path / root), place)
    assert pipelines.read_bronze(spark, place)["payments"].count() == 2


@pytest.mark.parametrize("header", [True, False])
def test_strict_load_keeps_values(spark, tmp_path, header):
    root = write(tmp_path / "strict files", header)
    names = pipelines.strict_load_folder(spark, root, fresh_name("strict"), fresh_location(spark, "strict"), header)
    amounts = {row.payment_id: row.amount for row in spark.table(names["payments"]).collect()}
    assert amounts == {1: decimal.Decimal("12.345"), 2: None}
    assert spark.table(names["stations"]).first().latitude == 41.123456789


def test_reset_namespace_leaves_nothing(spark):
    name = fresh_name("reset")
    place = fresh_location(spark, name)
    publish.reset_namespace(spark, name, place)
    publish.write_table_create(spark.range(3), f"{name}.numbers")
    publish.reset_namespace(spark, name, place)
    assert spark.catalog.listTables(name) == []
    publish.write_table_create(spark.range(2), f"{name}.numbers")
    assert spark.table(f"{name}.numbers").count() == 2
