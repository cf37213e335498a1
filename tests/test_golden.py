"""A small hand-checked warehouse: CSV files through bronze, silver and gold.

The rows below are made up for this test; each one exercises one rule
(a repeat, a closed account, a missing value, an unparseable date, a quoted
comma, NaN, a sub-second ride, an end before its start).
"""

import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.operators import quality
from cyclestar.plans import bikeshare, pipelines
from cyclestar.sources import csv_files, landing

FILES = {
    "riders": """rider_id,first,last,address,birthday,account_start_date,account_end_date,is_member
1,Ada,Reed,1 Elm St,1990-05-17,2019-04-01,,True
1,Ada,Reed,1 Elm St,1990-05-17,2019-04-01,,True
2,Bo,Lund,2 Oak St,2000-03-01,2020-01-15,2021-06-01,False
3,Cy,Moss,,1985-12-31,2018-07-01,,True
4,Di,Park,4 Ash St,1996-02-29,2021-01-01,,True
5,Ed,Wolf,5 Fir St,not-a-date,2021-02-01,,False
""",
    "payments": """payment_id,date,amount,rider_id
10,2021-03-01,9.00,1
10,2021-03-01,9.00,1
11,2021-03-01,4.25,2
12,2021-04-01,,2
13,2021-12-31,9.00,4
14,2021-04-01,7.10,3
""",
    "stations": """station_id,name,latitude,longitude
007,North Gate,41.875,-87.625
KA1,"Pier, East",41.5,-87.25
KA1,Pier East,41.5,-87.25
ST3,Depot,NaN,-87.5
ST4,,41.75,-87.75
""",
    "trips": """trip_id,rideable_type,start_at,ended_at,start_station_id,end_station_id,rider_id
T1,classic,2021-03-02 08:00:00,2021-03-02 08:10:30,007,KA1,1
T1,classic,2021-03-02 08:00:00,2021-03-02 08:10:30,007,KA1,1
T2,electric,2021-03-02 23:55:00,2021-03-03 00:05:00,KA1,GONE,1
T3,classic,2021-03-04 10:00:00.900,2021-03-04 10:00:01.100,007,007,1
T4,classic,2021-03-05 12:00:00,2021-03-05 11:59:00,007,KA1,2
T5,docked,2021-03-06 09:00:00,2021-03-06 09:20:00,007,KA1,3
T6,docked,2021-03-07 09:00:00,2021-03-07 09:20:00,007,,2
""",
}
EXPECTED = {  # bronze rows, rows with a null, silver keys
    "riders": (6, 5, [1, 2, 4]),
    "payments": (6, 1, [10, 11, 13, 14]),
    "stations": (5, 1, ["007", "KA1", "KA1"]),
    "trips": (7, 1, ["T1", "T2", "T3", "T4", "T5"]),
}


@pytest.fixture(scope="module")
def root():
    folder = tempfile.mkdtemp(prefix="golden-")
    for entity, text in FILES.items():
        os.makedirs(f"{folder}/landing/{entity}")
        with open(f"{folder}/landing/{entity}/{entity}_000000.csv", "w") as fh:
            fh.write(text)
    return folder


@pytest.fixture(scope="module")
def bronze(spark, root):
    return {e: csv_files.read_csv(spark, f"{root}/landing/{e}", spec.SOURCES[e]) for e in FILES}


def test_bronze_and_silver_counts(spark, bronze):
    for entity, (rows, with_null, keys) in EXPECTED.items():
        df = bronze[entity]
        assert df.count() == rows
        assert quality.null_rows(df).count() == with_null
        silver = bikeshare.silver_table(df, entity)
        assert sorted(r[0] for r in silver.collect()) == keys


def test_trip_fact(spark, bronze):
    fact = bikeshare.fact_trips(bikeshare.silver_table(bronze["trips"], "trips"),
                                bikeshare.silver_table(bronze["riders"], "riders"), "2024-02-25")
    got = sorted((r.user_id, r.trip_id, round(r.user_age * 365), r.duration) for r in fact.collect())
    assert got == [(1, "T1", 12337, 630), (1, "T2", 12337, 600), (1, "T3", 12337, 1),
                   (2, "T4", 8761, -60)]


def test_payment_fact_grains(spark, bronze):
    pays = bikeshare.silver_table(bronze["payments"], "payments")
    trips = bikeshare.silver_table(bronze["trips"], "trips")
    trip_grain = bikeshare.fact_payments_trip_grain(pays, trips)
    assert trip_grain.count() == 6
    assert trip_grain.agg(F.sum("amount")).first()[0] == decimal.Decimal("47.35")
    payment_grain = bikeshare.fact_payments_payment_grain(pays)
    assert payment_grain.agg(F.sum("amount")).first()[0] == decimal.Decimal("29.35")
    assert {r.date_key for r in payment_grain.collect()} == {20210301, 20211231, 20210401}


def test_dimensions(spark, bronze):
    assert bikeshare.dim_users(bikeshare.silver_table(bronze["riders"], "riders")).count() == 3
    assert bikeshare.dim_stations(bikeshare.silver_table(bronze["stations"], "stations")).count() == 3
    assert bikeshare.dim_trips(bikeshare.silver_table(bronze["trips"], "trips")).count() == 5


def test_header_option_and_positional_binding(spark, root):
    folder = tempfile.mkdtemp(prefix="golden-noheader-")
    with open(f"{folder}/payments.csv", "w") as fh:
        fh.write(FILES["payments"].split("\n", 1)[1])
    assert csv_files.read_csv(spark, folder, spec.PAYMENTS).count() == 5
    assert csv_files.read_csv(spark, folder, spec.PAYMENTS, header=False).count() == 6


def test_line_reader_feeds_the_landing_pipeline(spark, root):
    lines = csv_files.read_lines(spark, f"{root}/landing/*/*.csv", root=root)
    files = {r.file for r in lines.select("file").distinct().collect()}
    assert files == {f"landing/{e}/{e}_000000.csv" for e in FILES}
    assert lines.where("line_no = 1").count() == 4
    layout = pipelines.Layout(root=tempfile.mkdtemp(prefix="golden-wh-"), silver="golden_silver",
                              gold="golden_gold")
    stats = {r.entity: (r.bronze_rows, r.rows_with_null)
             for r in pipelines.ingest_landing_to_bronze(lines, layout).collect()}
    assert stats == {e: v[:2] for e, v in EXPECTED.items()}
    typed = landing.read_entity(lines, "stations").where("station_id = 'KA1'")
    assert sorted(r.name for r in typed.collect()) == ["Pier East", "Pier, East"]


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="golden-lines-")
    with open(f"{folder}/big.csv", "w") as fh:
        fh.writelines(f"row {i}\n" for i in range(1, 20001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_files.read_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        bad = lines.where(F.col("line") != F.concat(F.lit("row "), F.col("line_no").cast("string")))
        assert lines.count() == 20000 and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
