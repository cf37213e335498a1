"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters, samples.

These trade exactness for bounded memory and one pass: HyperLogLog++ for
distinct riders, Greenwald-Khanna-style quantile summaries, mergeable
Misra-Gries summaries for frequent station pairs, and a hash-based
Bernoulli sample that is repeatable on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestar.config import materialize
from cyclestar.plans import bikeshare
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import CURRENT_TRIPS


def approx_distinct_riders_per_station(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct riders per start station (HyperLogLog++, relative sd ``rsd``).

    Sketches merge map-side, so a hot station costs one sketch per partition.
    With ``rsd`` = 0.01 a 10% error is ten standard deviations.
    """
    return trips.groupBy("start_station_id").agg(
        F.approx_count_distinct("rider_id", rsd=rsd).cast("double").alias("approx_riders"))


def approx_distinct_riders_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_riders_per_station(Inputs(spark, data_dir).current_trips())


EXACT_DISTINCT_RIDERS_PER_STATION_SQL = f"""WITH {CURRENT_TRIPS}
SELECT start_station_id, count(DISTINCT rider_id) AS riders FROM current_trips GROUP BY 1"""


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 ride length per bike type.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most 1/``accuracy`` of the group's rows, and returns values
    that occur in the data.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy("rideable_type").agg(q.alias("q"))
                 .select("rideable_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                         F.col("q")[2].alias("p99")))


def approx_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return approx_duration_quantiles(bikeshare.with_duration(src.current_trips()))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row independently with probability ``fraction``, decided by a seeded hash of its key.

    Unlike ``DataFrame.sample``, the choice does not depend on how rows are
    partitioned, so the same input and seed give the same rows anywhere.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def sample_trips_bernoulli_job(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    return bernoulli_sample(Inputs(spark, data_dir).current_trips(), "trip_id", fraction, seed)


# ---------------------------------------------------------------- heavy hitters

def _misra_gries(columns: Sequence[str], counters: int):
    """Per-partition mergeable Misra-Gries summary over Arrow batches.

    Keeps at most ``counters`` (plus one batch's worth) candidate counts;
    each estimate undercounts by at most (rows seen) / (counters + 1). A last
    row with null keys carries the partition's row count; an empty partition
    emits nothing.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            if pdf.empty:
                continue
            batch = pdf.groupby(list(columns), dropna=False, sort=False).size()
            table = batch if table.empty else table.add(batch, fill_value=0).astype("int64")
            if len(table) > counters:
                cut = table.nlargest(counters + 1).iloc[-1]
                table = table - cut
                table = table[table > 0]
        if seen == 0:
            return
        out = table.rename("est").reset_index() if not table.empty else pd.DataFrame(
            {c: pd.Series(dtype="object") for c in columns} | {"est": pd.Series(dtype="int64")})
        total = pd.DataFrame({c: [None] for c in columns} | {"est": [0]})
        out["rows"] = 0
        total["rows"] = seen
        yield pd.concat([out, total], ignore_index=True)
    return summarize


def heavy_hitters(df: DataFrame, columns: Sequence[str], report_share: float = 0.0019,
                  counters: int = 20_000) -> DataFrame:
    """Key combinations holding at least ``report_share`` of the rows, with approximate counts.

    Each partition summarises its rows into at most ``counters`` counters
    (Misra-Gries); summaries merge by summing, so every estimate is below the
    true count by at most n / (counters + 1) over all n rows. Keys whose
    estimate reaches ``report_share`` * n are returned. With the defaults a
    key with 0.2% of the rows is always returned and one under 0.18% never is.
    The summaries (at most ``counters`` + 1 rows per partition) are
    materialised once and read for both the total and the candidates.
    """
    schema = T.StructType([df.schema[c] for c in columns]
                          + [T.StructField("est", T.LongType()), T.StructField("rows", T.LongType())])
    summaries = materialize(
        df.select(*columns).mapInPandas(_misra_gries(columns, counters), schema))
    keyed = summaries.where(F.col("rows") == 0)
    totals = summaries.where(F.col("rows") > 0).agg(F.sum("rows"))
    n = totals.scalar()
    merged = keyed.groupBy(*columns).agg(F.sum("est").alias("approx"))
    return (merged.where(F.col("approx") >= F.lit(report_share) * n)
                  .select(*columns, F.col("approx").cast("double").alias("approx_trips")))


def approx_top_station_pairs(trips: DataFrame) -> DataFrame:
    return heavy_hitters(trips, ["start_station_id", "end_station_id"])


def approx_top_station_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_station_pairs(Inputs(spark, data_dir).current_trips())


EXACT_STATION_PAIR_SHARES_SQL = f"""WITH {CURRENT_TRIPS}
SELECT start_station_id, end_station_id, count(*) AS trips,
       count(*) / (SELECT count(*) FROM current_trips) AS share
FROM current_trips GROUP BY 1, 2"""
