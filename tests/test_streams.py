"""Streams over arriving files: what was seen before a restart stays seen."""

from __future__ import annotations

from cyclestar.config import fresh_location
from cyclestar.streaming import jobs

HEADER = "trip_id,rideable_type,start_at,ended_at,start_station_id,end_station_id,rider_id"


def trip_file(spark, folder, number, ids):
    """Made-up landing lines, one per trip id, in a file of their own."""
    lines = [HEADER, *(f"{name},classic_bike,2021-06-01 10:00:00,2021-06-01 10:05:00,a,b,{number}" for name in ids)]
    rows = [(f"landing/trips/{number}.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    (spark.createDataFrame(rows, "file string, line_no long, line string")
          .coalesce(1).write.mode("append").parquet(folder))


def test_first_arrival_of_each_trip_stays(spark):
    root = fresh_location(spark, "dedup-test")

    def arrived():
        found = jobs.dedup_trips(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint", files_per_trigger=10)
        return sorted((row.trip_id, row.rider_id, row.line_no) for row in found.collect())
    trip_file(spark, f"{root}/in", 0, [])
    assert arrived() == []
    trip_file(spark, f"{root}/in", 2, ["A", "B", "A"])
    trip_file(spark, f"{root}/in", 1, ["C", "B", ""])
    first = [("A", 2, 2), ("B", 1, 3), ("C", 1, 2)]
    assert arrived() == first
    trip_file(spark, f"{root}/in", 0, ["D", "A", "B"])
    assert arrived() == [*first, ("D", 0, 2)]
    assert arrived() == [*first, ("D", 0, 2)]


def test_totals_replace_those_of_the_same_rider(spark, tmp_path):
    root = str(tmp_path)

    def total(*payments):
        """Totals after made-up payments (payment_id, amount, rider_id) arrive."""
        if payments:
            (spark.createDataFrame(payments, "payment_id long, amount int, rider_id long")
                  .selectExpr("payment_id", "DATE'2021-01-01' AS date", "CAST(amount AS DECIMAL(10,2)) AS amount", "rider_id")
                  .coalesce(1).write.mode("append").parquet(f"{root}/in"))
        found = jobs.rider_spend_totals(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint",
                                        files_per_trigger=10, buckets=3, state_partitions=2)
        return sorted(row[:] for row in found.collect())
    assert total((1, None, 1)) == []
    assert total(*[(k, 10, k) for k in range(9)], (0, 10, 0)) == [(k, 1, 10) for k in range(9)]
    want = [(0, 1, 10), (1, 1, 10), (2, 1, 10), (3, 2, 15), *[(k, 1, 10) for k in range(4, 9)]]
    assert total((3, 10, 3), (20, 5, 3)) == want
    assert total() == want
    assert total((21, 1, 9), (22, 1, 8)) == [*want[:8], (8, 2, 11), (9, 1, 1)]
    # A stream that stopped before it noted its last batch as done runs that batch again.
    for name in ("3", ".3.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert total() == [*want[:8], (8, 2, 11), (9, 1, 1)]
