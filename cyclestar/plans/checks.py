"""Data-quality reports: audits, key and length checks, references, suspicious rides.

Every report returns offending rows (or a profile), never a boolean, so a
check that passes on empty output can be told from one that ran on nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar import spec
from cyclestar.config import materialize
from cyclestar.functions.text import normalize_name
from cyclestar.operators import quality
from cyclestar.operators.shape import preview
from cyclestar.plans import bikeshare
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import CURRENT_TRIPS, RIDER_ROWS, is_nan

SOURCE_ORDER = ["riders", "payments", "stations", "trips"]


# ---------------------------------------------------------------- generic operators as jobs

def rows_with_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations rows with any null column (NaN is not null)."""
    return quality.null_rows(Inputs(spark, data_dir).raw("stations"))


ROWS_WITH_NULLS_SQL = """SELECT * FROM stations
WHERE station_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL"""


def drop_nulls_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with both station ids present; nulls elsewhere and repeats stay."""
    return quality.drop_nulls(Inputs(spark, data_dir).raw("trips"),
                              ["start_station_id", "end_station_id"])


DROP_NULLS_SUBSET_SQL = """SELECT * FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL"""


def distinct_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One riders row per rider_id, the first by every other column (nulls last)."""
    return quality.distinct_by_key(Inputs(spark, data_dir).raw("riders"), ["rider_id"])


DISTINCT_BY_KEY_SQL = """SELECT rider_id, first, last, address, birthday, account_start_date,
       account_end_date, is_member FROM (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY first NULLS LAST, last NULLS LAST,
         address NULLS LAST, birthday NULLS LAST, account_start_date NULLS LAST,
         account_end_date NULLS LAST, is_member NULLS LAST) rn FROM riders) WHERE rn = 1"""


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id values held by two or more trips rows, and the null key if present."""
    return quality.key_violations(Inputs(spark, data_dir).raw("trips"), "trip_id")


CHECK_PRIMARY_KEY_SQL = """SELECT trip_id, count(*) AS n_rows FROM trips GROUP BY trip_id
HAVING count(*) > 1 OR trip_id IS NULL"""


def check_max_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values over the constrained tables' declared lengths, one row per row and column."""
    src = Inputs(spark, data_dir)
    parts = [quality.length_violations(src.raw(s.name), s.max_lengths, s.name)
             for s in (spec.RIDERS, spec.STATIONS, spec.TRIPS)]
    return reduce(DataFrame.unionAll, parts)


def _length_sql(table: str, key: str, limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, '{c}' AS column_name, "
        f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {table} "
        f"WHERE length(rtrim({c}, ' ')) > {n}" for c, n in limits.items())


CHECK_MAX_LENGTH_SQL = " UNION ALL ".join(
    _length_sql(s.name, s.columns[0], s.max_lengths) for s in (spec.RIDERS, spec.STATIONS, spec.TRIPS))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three trips rows by trip_id, then the other columns, nulls first."""
    return preview(Inputs(spark, data_dir).raw("trips"), 3,
                   ["trip_id", "start_at", "ended_at", "rideable_type", "start_station_id",
                    "end_station_id", "rider_id"])


PREVIEW_ROWS_SQL = """SELECT * FROM trips ORDER BY trip_id NULLS FIRST, start_at NULLS FIRST,
  ended_at NULLS FIRST, rideable_type NULLS FIRST, start_station_id NULLS FIRST,
  end_station_id NULLS FIRST, rider_id NULLS FIRST LIMIT 3"""


# ---------------------------------------------------------------- profiles and references

def null_profile_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, NaNs, empty strings and distinct values of every column."""
    return reduce(DataFrame.unionAll,
                  [quality.null_profile(df, name) for name, df in tables.items()])


def null_profile_by_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return null_profile_by_column({n: src.raw(n) for n in SOURCE_ORDER})


def _profile_sql(table: str) -> str:
    parts = []
    for f in spec.SOURCES[table].schema.fields:
        c, t = f.name, f.dataType.simpleString()
        nan = f"count_if({is_nan(c)})" if t in ("float", "double") else "0"
        empty = f"count_if({c} = '')" if t == "string" else "0"
        distinct = (f"count(DISTINCT CASE WHEN {is_nan(c)} THEN 'NaN' ELSE CAST({c} AS VARCHAR) END)"
                    if t in ("float", "double") else f"count(DISTINCT {c})")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
            f"CAST({empty} AS BIGINT) AS empty_count, {distinct} AS distinct_count FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_BY_COLUMN_SQL = " UNION ALL ".join(_profile_sql(t) for t in SOURCE_ORDER)


def orphan_references(riders: DataFrame, stations: DataFrame, payments: DataFrame,
                      trips: DataFrame) -> DataFrame:
    """Rider and station ids referenced by payments and trips that have no row.

    Each table is read once: trips emit one (column, id-as-text) pair per
    referencing column, the pairs are counted per value (combined map-side,
    so a hot id costs one counter per partition), and the counts are
    anti-joined against the distinct ids of the referenced tables.
    """
    def refs(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
        pairs = F.explode(F.array(*[
            F.struct(F.lit(table).alias("source_table"), F.lit(c).alias("column_name"),
                     F.lit(target).alias("target"), F.col(c).cast("string").alias("v"))
            for c, target in columns.items()]))
        return df.select(pairs.alias("p")).select("p.*")

    used = (refs(payments, "payments", {"rider_id": "rider"})
            .unionByName(refs(trips, "trips", {"rider_id": "rider", "start_station_id": "station",
                                               "end_station_id": "station"}))
            .where(F.col("v").isNotNull())
            .groupBy("source_table", "column_name", "target", "v")
            .agg(F.count(F.lit(1)).alias("n_rows")))
    known = (riders.select(F.lit("rider").alias("target"), F.col("rider_id").cast("string").alias("v"))
             .unionByName(stations.select(F.lit("station").alias("target"),
                                          F.col("station_id").alias("v")))
             .where(F.col("v").isNotNull()).distinct())
    return (used.join(known, ["target", "v"], "left_anti")
                .select("source_table", "column_name", F.col("v").alias("missing_value"), "n_rows"))


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return orphan_references(src.raw("riders"), src.raw("stations"), src.raw("payments"),
                             src.raw("trips"))


ORPHAN_REFERENCES_SQL = """
SELECT 'payments' AS source_table, 'rider_id' AS column_name, CAST(rider_id AS VARCHAR) AS missing_value,
       count(*) AS n_rows FROM payments
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
GROUP BY rider_id
UNION ALL
SELECT 'trips', 'rider_id', CAST(rider_id AS VARCHAR), count(*) FROM trips
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
GROUP BY rider_id
UNION ALL
SELECT 'trips', 'start_station_id', start_station_id, count(*) FROM trips
WHERE start_station_id IS NOT NULL
  AND start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY start_station_id
UNION ALL
SELECT 'trips', 'end_station_id', end_station_id, count(*) FROM trips
WHERE end_station_id IS NOT NULL
  AND end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY end_station_id"""


def station_payload_conflicts(stations: DataFrame) -> DataFrame:
    """Station ids with more than one (name, latitude, longitude) payload.

    Payloads compare null to null and NaN to NaN. ``n_names_normalized``
    counts names after NFC, trimming, space collapsing and lower-casing.
    """
    named = stations.withColumn("__norm", normalize_name("name"))
    return (named.groupBy("station_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(F.struct("name", "latitude", "longitude")).alias("n_payloads"),
                      F.count_distinct("__norm").alias("n_names_normalized"))
                 .where(F.col("n_payloads") > 1))


def station_payload_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_payload_conflicts(Inputs(spark, data_dir).raw("stations"))


# ---------------------------------------------------------------- suspicious rides

def invalid_duration_trips(trips: DataFrame) -> DataFrame:
    """Current trips whose length is not positive or longer than a day."""
    issue = (F.when(F.col("duration") <= 0, "non_positive")
              .when(F.col("duration") > 86400, "over_one_day"))
    return (trips.select("trip_id", "duration", issue.alias("issue"))
                 .where(F.col("issue").isNotNull()))


def invalid_duration_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return invalid_duration_trips(bikeshare.with_duration(src.current_trips()))


INVALID_DURATION_TRIPS_SQL = f"""WITH {CURRENT_TRIPS}
SELECT trip_id, duration, CASE WHEN duration <= 0 THEN 'non_positive' ELSE 'over_one_day' END AS issue
FROM current_trips WHERE duration <= 0 OR duration > 86400"""


def trips_outside_account_period(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Current trips dated before the rider's account start or after its end, one row per issue.

    A trip has both when the account ends before it starts and the trip lies between.
    """
    r = riders.select("rider_id", "account_start_date", "account_end_date")
    d = F.to_date("start_at")
    issues = F.array_compact(F.array(F.when(d < F.col("account_start_date"), "before_start"),
                                     F.when(d > F.col("account_end_date"), "after_end")))
    return (trips.join(r, "rider_id", "inner")
                 .select("trip_id", "rider_id", d.alias("trip_date"), F.explode(issues).alias("issue")))


def trips_outside_account_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return trips_outside_account_period(src.current_trips(), src.rider_rows())


TRIPS_OUTSIDE_ACCOUNT_PERIOD_SQL = f"""WITH {CURRENT_TRIPS}, {RIDER_ROWS},
j AS (SELECT t.trip_id, t.rider_id, CAST(t.start_at AS DATE) AS trip_date, account_start_date AS s, account_end_date AS e
      FROM current_trips t JOIN rider_rows r ON r.rider_id = t.rider_id)
SELECT trip_id, rider_id, trip_date, 'before_start' AS issue FROM j WHERE trip_date < s
UNION ALL SELECT trip_id, rider_id, trip_date, 'after_end' FROM j WHERE trip_date > e"""


def overlapping_trips_per_rider(trips: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs (a, b) of one rider's rides where b starts before a ends.

    A bin join instead of pairing all of a rider's rides: each ride ``a`` is
    listed once per time bucket its interval touches, each ride ``b`` only
    under the bucket of its start, and the join key is (rider, bucket). A
    pair meets in exactly one bucket, so it is found once, and a busy rider's
    rides are spread over many join keys.
    """
    valid = materialize(trips.where(F.col("ended_at") >= F.col("start_at")).select(
        "rider_id", "trip_id", "start_at", "ended_at"))
    secs = F.lit(bucket_seconds)
    first_b = F.floor(F.unix_timestamp("start_at") / secs)
    last_b = F.floor(F.unix_timestamp("ended_at") / secs)
    a = valid.select("rider_id", F.col("trip_id").alias("trip_id_a"),
                     F.col("start_at").alias("a_start"), F.col("ended_at").alias("a_end"),
                     F.explode(F.sequence(first_b, last_b)).alias("bucket"))
    b = valid.select("rider_id", F.col("trip_id").alias("trip_id_b"),
                     F.col("start_at").alias("b_start"), F.col("ended_at").alias("b_end"),
                     first_b.alias("bucket"))
    a_first = ((F.col("a_start") < F.col("b_start"))
               | ((F.col("a_start") == F.col("b_start")) & (F.col("trip_id_a") < F.col("trip_id_b"))))
    overlap_end = F.least("a_end", "b_end")
    micros = (F.unix_micros(overlap_end.cast("timestamp"))
              - F.unix_micros(F.col("b_start").cast("timestamp")))
    return (a.join(b, ["rider_id", "bucket"], "inner")
             .where(a_first & (F.col("b_start") < F.col("a_end")))
             .select("rider_id", "trip_id_a", "trip_id_b",
                     (micros / F.lit(1_000_000.0)).alias("overlap_seconds")))


def overlapping_trips_per_rider_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_trips_per_rider(Inputs(spark, data_dir).current_trips())


OVERLAPPING_TRIPS_PER_RIDER_SQL = f"""WITH {CURRENT_TRIPS},
v AS (SELECT * FROM current_trips WHERE ended_at >= start_at)
SELECT a.rider_id, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b,
       (epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(b.start_at)) / 1000000.0 AS overlap_seconds
FROM v a JOIN v b ON a.rider_id = b.rider_id
WHERE (a.start_at < b.start_at OR (a.start_at = b.start_at AND a.trip_id < b.trip_id))
  AND b.start_at < a.ended_at"""


def rider_trip_chains(trips: DataFrame, max_gap_minutes: int = 30,
                      chunk: str = "hour") -> DataFrame:
    """Runs of a rider's rides where each starts where the last ended, soon after.

    A ride continues the chain of the ride before it (by start time, then
    trip id) when it leaves from that ride's end station 0 to
    ``max_gap_minutes`` after that ride ended. Chains of two or more rides.

    A rider's rides are not windowed as one group (a very busy rider would be
    one task). They are cut into time chunks (``chunk`` of the start time);
    windows run per (rider, chunk), and a small per-chunk summary, windowed
    per rider over chunks only, supplies each chunk's previous ride and the
    number of chains begun before it.
    """
    rides = materialize(trips.select("rider_id", "trip_id", "start_at", "ended_at",
                                     "start_station_id", "end_station_id")
                             .withColumn("chunk", F.date_trunc(chunk, "start_at")))
    in_chunk = Window.partitionBy("rider_id", "chunk").orderBy("start_at", "trip_id")
    order_key = F.struct("start_at", "trip_id")
    summary = (rides.groupBy("rider_id", "chunk")
                    .agg(F.max_by(F.struct("end_station_id", "ended_at"), order_key).alias("last")))
    by_chunk = Window.partitionBy("rider_id").orderBy("chunk")
    summary = summary.select("rider_id", "chunk",
                             F.lag("last").over(by_chunk).alias("prev_chunk_last"))
    gap = (F.unix_micros(F.col("start_at").cast("timestamp"))
           - F.unix_micros(F.col("prev_end").cast("timestamp")))
    continues = ((F.col("start_station_id") == F.col("prev_station"))
                 & (gap >= 0) & (gap <= F.lit(max_gap_minutes * 60 * 1_000_000)))
    marked = materialize(rides.join(summary, ["rider_id", "chunk"])
                   .withColumn("prev_station", F.coalesce(
                       F.lag("end_station_id").over(in_chunk), F.col("prev_chunk_last.end_station_id")))
                   .withColumn("prev_end", F.coalesce(
                       F.lag("ended_at").over(in_chunk), F.col("prev_chunk_last.ended_at")))
                   .withColumn("new", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
                   .drop("prev_chunk_last"))
    starts = marked.groupBy("rider_id", "chunk").agg(F.sum("new").alias("starts"))
    offsets = starts.select("rider_id", "chunk", F.coalesce(F.sum("starts").over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    numbered = (marked.join(offsets, ["rider_id", "chunk"])
                      .withColumn("chain", F.col("offset") + F.sum("new").over(
                          in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("rider_id", "chain")
                    .agg(F.count(F.lit(1)).alias("n_trips"), F.min(order_key).alias("first"),
                         F.max_by("ended_at", order_key).alias("chain_end"))
                    .where(F.col("n_trips") >= 2)
                    .select("rider_id", F.col("first.trip_id").alias("chain_start_trip_id"),
                            "n_trips", F.col("first.start_at").alias("chain_start"), "chain_end"))


def rider_trip_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_trip_chains(Inputs(spark, data_dir).current_trips())


RIDER_TRIP_CHAINS_SQL = f"""WITH {CURRENT_TRIPS},
o AS (SELECT *, lag(end_station_id) OVER w AS ps, lag(ended_at) OVER w AS pe
      FROM current_trips WINDOW w AS (PARTITION BY rider_id ORDER BY start_at, trip_id)),
m AS (SELECT *, CASE WHEN start_station_id = ps AND epoch_us(start_at) - epoch_us(pe) BETWEEN 0 AND 1800000000
                     THEN 0 ELSE 1 END AS nw FROM o),
c AS (SELECT *, sum(nw) OVER (PARTITION BY rider_id ORDER BY start_at, trip_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ch FROM m)
SELECT rider_id, arg_min(trip_id, (start_at, trip_id)) AS chain_start_trip_id, count(*) AS n_trips,
       min(start_at) AS chain_start, arg_max(ended_at, (start_at, trip_id)) AS chain_end
FROM c GROUP BY rider_id, ch HAVING count(*) >= 2"""


STATION_PAYLOAD_CONFLICTS_SQL = r"""SELECT station_id, count(*) AS n_rows,
       count(DISTINCT {'name': name, 'latitude': latitude, 'longitude': longitude}) AS n_payloads,
       count(DISTINCT lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))))
         AS n_names_normalized
FROM stations GROUP BY station_id
HAVING count(DISTINCT {'name': name, 'latitude': latitude, 'longitude': longitude}) > 1"""
