"""Gold tables that grow with each delivery of landing files, without being rebuilt.

Silver rows are never changed or removed, only added, so each gold table can grow by what the new
rows add to it: trips of known riders, new riders of old trips, further copies of a payment whose
payer rode again. A run writes these additions to folders of its own and then records itself, with
its files, in one small file. Readers see the rows of recorded runs only, so a run that stops half
way has changed nothing, and its files are taken in by the next one.

Nothing that is stored depends on the run date: ages are worked out when the trip fact is read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar import spec
from cyclestar.config import fresh_location, use_utc
from cyclestar.functions.columns import age_years, duration_seconds
from cyclestar.operators import publish
from cyclestar.operators.shape import conform, repeat_rows
from cyclestar.plans import bikeshare, calendar
from cyclestar.plans.pipelines import resolve_as_of
from cyclestar.sources import landing

_RUNS = "number int, run string, as_of date, file string"
#: The date that places a silver row in a month; equal rows lie in equal months.
_DATES = {"trips": "start_at", "payments": "date"}
_RIDES = "user_id long, trip_id string, birthday date, duration long"


class GrowingWarehouse:
    """Silver and gold tables under ``root`` that take in landing files run by run."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ reading

    def runs(self) -> DataFrame:
        """(number, run, as_of, file): one row per file taken in, and one per run without files."""
        path = f"{self.root}/_runs"
        if publish.path_exists(self.spark, path):
            return self.spark.read.schema(_RUNS).parquet(path)
        return self.spark.createDataFrame([], _RUNS)

    def _stored(self, table: str, schema: str, only: Column | None = None) -> DataFrame:
        """Rows of all recorded runs; ``only`` may pick by ``in_month``."""
        if not publish.path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, in_month int, run string").parquet(f"{self.root}/{table}")
        rows = rows if only is None else rows.where(only)
        return rows.join(self.runs().select("run").distinct(), "run", "left_semi").drop("run", "in_month")

    def silver(self, entity: str) -> DataFrame:
        return self._stored(f"silver/{entity}", spec.SOURCES[entity].ddl())

    def gold(self, table: str) -> DataFrame:
        """A gold table as of the last run, with its declared columns."""
        schema = spec.GOLD[table].schema
        last = self._last()
        if table == "dim_dates":
            rows = self._stored(f"gold/{table}", f"{spec.GOLD[table].ddl()}, number int")
            return conform(rows.where(F.col("number") == (last.number if last else 0)), schema)
        if table == "fact_trips":
            rides = self._stored(f"gold/{table}", _RIDES)
            return conform(rides.withColumn("user_age", age_years("birthday", last.as_of if last else None)), schema)
        return self._stored(f"gold/{table}", spec.GOLD[table].ddl())

    def _last(self) -> T.Row | None:
        return self.runs().orderBy(F.col("number").desc()).first()

    # ------------------------------------------------------------ writing

    def take_in(self, landing_lines: DataFrame, holidays: DataFrame, as_of: str | _dt.date | None = None,
                fiscal_start: int = 1) -> bool:
        """Bring all tables up to date with the files not taken in yet; returns whether there was a change.

        Afterwards the six gold tables hold what a full rebuild from all files so far gives. Without
        new files only the run date or the holidays can change something. One run at a time.
        """
        run_date, last = resolve_as_of(as_of), self._last()
        number, run = (last.number if last else 0) + 1, uuid.uuid4().hex
        entity = landing.entity_of("file")
        files = (landing_lines.select("file").where(entity.isin(*landing.ENTITIES)).distinct()
                              .join(self.runs().select("file"), "file", "left_anti"))
        files = self._write(files, fresh_location(self.spark, "new-files"))
        lines = landing_lines.join(files, "file", "left_semi")
        added = {name: self._add_silver(lines, name, run) for name in landing.ENTITIES}
        days = self._calendar(added, holidays, run_date, fiscal_start)
        if files.isEmpty() and last and last.as_of == run_date and days.exceptAll(self.gold("dim_dates")).isEmpty():
            return False
        self._write(days.withColumn("number", F.lit(number)), f"{self.root}/gold/dim_dates/run={run}")
        grown = {"dim_users": bikeshare.dim_users(added["riders"]),
                 "dim_trips": bikeshare.dim_trips(added["trips"]),
                 "dim_stations": bikeshare.dim_stations(added["stations"]),
                 "fact_payments": self._more_payments(added, run)}
        for name, rows in grown.items():
            self._write(conform(rows, spec.GOLD[name].schema), f"{self.root}/gold/{name}/run={run}")
        self._write(self._more_rides(added), f"{self.root}/gold/fact_trips/run={run}")
        self._record(files, number, run, run_date)
        return True

    def _write(self, rows: DataFrame, path: str, *parts: str) -> DataFrame:
        rows.write.partitionBy(*parts).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _record(self, files: DataFrame, number: int, run: str, as_of: _dt.date) -> None:
        """Make a run's rows visible by a single new file."""
        one = self.spark.createDataFrame([(number, run, as_of)], "number int, run string, as_of date")
        one.join(files.select("file"), how="left").coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")

    def _add_silver(self, lines: DataFrame, entity: str, run: str) -> DataFrame:
        """Write the complete rows of ``lines`` that silver lacks and return them.

        Only months in which new rows lie are searched for them. The new rows are written out
        first, so Spark knows their size and can pass them to the stored ones without a shuffle.
        """
        table = spec.SOURCES[entity]
        rows = landing.read_entity(lines, entity).select(*table.columns)
        date = _DATES.get(entity)
        month = F.year(date) * 100 + F.month(date) if date else F.lit(0)
        rows = self._write(bikeshare.silver_table(rows, entity).withColumn("in_month", month),
                           fresh_location(self.spark, f"new-{entity}"))
        months = [row.in_month for row in rows.select("in_month").distinct().collect()]
        stored = self._stored(f"silver/{entity}", table.ddl(), F.col("in_month").isin(*months) if months else F.lit(False))
        known = _among(stored, rows, table.columns, "left_semi")
        return self._write(_among(rows, known, table.columns, "left_anti"),
                           f"{self.root}/silver/{entity}/run={run}", "in_month").drop("in_month")

    def _calendar(self, added: dict[str, DataFrame], holidays: DataFrame, as_of: _dt.date,
                  fiscal_start: int) -> DataFrame:
        """The calendar from the first to the last day of all payments and rides, old and new."""
        dates = [self.gold("dim_dates").select("date"), added["payments"].select("date"),
                 added["trips"].select(F.to_date("start_at").alias("date"))]
        bounds = reduce(DataFrame.unionAll, dates).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        return calendar.calendar(calendar.day_span(self.spark, bounds), as_of, fiscal_start, holidays)

    def _more_rides(self, added: dict[str, DataFrame]) -> DataFrame:
        """New trips with all versions of their riders, and old trips with new versions."""
        riders = self.silver("riders").unionByName(added["riders"])
        pairs = [(added["trips"], riders), (self.silver("trips"), added["riders"])]
        return reduce(DataFrame.unionAll, [
            trips.join(versions.select("rider_id", "birthday"), "rider_id")
                 .select(F.col("rider_id").alias("user_id"), "trip_id", "birthday",
                         duration_seconds("start_at", "ended_at").cast("long").alias("duration"))
            for trips, versions in pairs])

    def _more_payments(self, added: dict[str, DataFrame], run: str) -> DataFrame:
        """New payments once per trip of the payer, old ones once per further trip.

        A payer without a trip counts as one with a single trip. Trips are counted per rider and
        run, so old trips are not read again.
        """
        now = self._write(added["trips"].groupBy("rider_id").agg(F.count("*").alias("rides")),
                          f"{self.root}/ride_counts/run={run}")
        before = self._stored("ride_counts", "rider_id long, rides long").withColumn("old", F.col("rides"))
        counts = (before.unionByName(now.withColumn("old", F.lit(0).cast("long"))).groupBy("rider_id")
                        .agg(F.sum("rides").alias("rides"), F.sum("old").alias("old")))
        new_copies = F.greatest(F.coalesce("rides", F.lit(0)), F.lit(1))
        more = counts.where("rides > old").select(
            "rider_id", (F.greatest("rides", F.lit(1)) - F.greatest("old", F.lit(1))).alias("copies"))
        copied = (added["payments"].join(counts, "rider_id", "left").withColumn("copies", new_copies)
                                   .drop("rides", "old")
                                   .unionByName(self.silver("payments").join(more, "rider_id")))
        return bikeshare.fact_payments_payment_grain(repeat_rows(copied, "copies", spread=True))


def _among(rows: DataFrame, others: DataFrame, columns: Iterable[str], how: str) -> DataFrame:
    """``rows`` that are (``left_semi``) or are not (``left_anti``) in ``others``; nulls are equal."""
    same = [F.col(f"one.{name}").eqNullSafe(F.col(f"other.{name}")) for name in columns]
    return rows.alias("one").join(others.alias("other"), same, how)
