"""Ride, revenue and rider analytics over the canonical row sets.

Each report is a function of DataFrames plus a ``*_job(spark, data_dir)``
wrapper that reads the source tables. Aggregations are grouped so Spark
combines map-side before shuffling; joins of per-key aggregates replace
joins of raw rows wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar.config import DEFAULT_AS_OF, materialize
from cyclestar.functions.columns import (days_since, fiscal_quarter, fiscal_year,
                                         haversine_km, month_start)
from cyclestar.operators.quality import drop_nulls, first_per_key, order_keys
from cyclestar.operators.ranking import top_k, top_k_per_group
from cyclestar.plans import bikeshare, calendar
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import (CURRENT_TRIPS, RIDER_ROWS, SILVER_PAYMENTS,
                                        SILVER_RIDERS, SILVER_TRIPS, STATIONS_COMPLETE)

MONEY_SUM = "decimal(20,2)"


def _current(src: Inputs) -> DataFrame:
    return bikeshare.with_duration(src.current_trips())


# ---------------------------------------------------------------- trips by time

def daily_trips_by_type(trips: DataFrame) -> DataFrame:
    """Per start date and bike type: rides, distinct riders, mean length."""
    return (trips.groupBy(F.to_date("start_at").alias("trip_date"), "rideable_type")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.countDistinct("rider_id").alias("riders"),
                      F.avg("duration").alias("avg_duration")))


def daily_trips_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trips_by_type(_current(Inputs(spark, data_dir)))


DAILY_TRIPS_BY_TYPE_SQL = f"""WITH {CURRENT_TRIPS}
SELECT CAST(start_at AS DATE) AS trip_date, rideable_type, count(*) AS trips,
       count(DISTINCT rider_id) AS riders, avg(duration) AS avg_duration
FROM current_trips GROUP BY 1, 2"""


def trips_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Rides and mean length per weekday (1 = Monday) and hour of the start."""
    return (trips.groupBy((F.weekday("start_at") + 1).alias("day_of_week"),
                          F.hour("start_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_duration")))


def trips_by_hour_of_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_hour_of_week(_current(Inputs(spark, data_dir)))


TRIPS_BY_HOUR_OF_WEEK_SQL = f"""WITH {CURRENT_TRIPS}
SELECT CAST(isodow(start_at) AS INTEGER) AS day_of_week, CAST(hour(start_at) AS INTEGER) AS hour,
       count(*) AS trips, avg(duration) AS avg_duration
FROM current_trips GROUP BY 1, 2"""


def holiday_vs_business_day_usage(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rides per day for holidays, weekends and business days over the trips' span.

    Trips are counted per date once (one row per day, materialised); the
    span's days are generated from that table's min and max dates, and the
    counts are joined onto them.
    """
    per_day = materialize(trips.groupBy(F.to_date("start_at").alias("date")).agg(
        F.count(F.lit(1)).alias("trips")))
    bounds = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = calendar.day_span(trips.sparkSession, bounds)
    hol = holidays.select("date", F.lit(True).alias("is_holiday")).dropDuplicates(["date"])
    category = (F.when(F.col("is_holiday"), "holiday")
                 .when(F.weekday("date") >= 5, "weekend")
                 .otherwise("business_day"))
    return (days.join(hol, "date", "left").join(per_day, "date", "left")
                .groupBy(category.alias("category"))
                .agg(F.count(F.lit(1)).alias("days"),
                     F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"))
                .withColumn("trips_per_day", F.col("trips") / F.col("days")))


def holiday_vs_business_day_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return holiday_vs_business_day_usage(_current(src), src.raw("holidays"))


HOLIDAY_VS_BUSINESS_DAY_USAGE_SQL = f"""WITH {CURRENT_TRIPS},
bounds AS (SELECT min(CAST(start_at AS DATE)) lo, max(CAST(start_at AS DATE)) hi FROM current_trips),
days AS (SELECT CAST(d AS DATE) AS d FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
per_day AS (SELECT CAST(start_at AS DATE) d, count(*) n FROM current_trips GROUP BY 1),
cat AS (SELECT days.d, CASE WHEN h.date IS NOT NULL THEN 'holiday'
                            WHEN isodow(days.d) >= 6 THEN 'weekend' ELSE 'business_day' END c,
               coalesce(per_day.n, 0) n
        FROM days LEFT JOIN (SELECT DISTINCT date FROM holidays) h ON h.date = days.d
        LEFT JOIN per_day ON per_day.d = days.d)
SELECT c AS category, count(*) AS days, CAST(sum(n) AS BIGINT) AS trips,
       sum(n) / count(*) AS trips_per_day
FROM cat GROUP BY c"""


# ---------------------------------------------------------------- revenue

def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Per calendar month: payments, distinct payers and revenue (refunds count)."""
    return (payments.groupBy(month_start("date").alias("month_start"))
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.countDistinct("rider_id").alias("payers"),
                         F.sum("amount").cast(MONEY_SUM).alias("revenue")))


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(Inputs(spark, data_dir).silver("payments"))


MONTHLY_REVENUE_SQL = f"""WITH {SILVER_PAYMENTS}
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS payments,
       count(DISTINCT rider_id) AS payers, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM silver_payments GROUP BY 1"""


def fiscal_quarter_revenue_by_membership(payments: DataFrame, riders: DataFrame,
                                         fiscal_start: int = 7) -> DataFrame:
    """Revenue per fiscal quarter and payer membership (null when the payer is unknown).

    Payments are summed per (rider, fiscal quarter) before the join to the
    rider rows, so the join carries one row per payer and quarter.
    """
    per_payer = (payments.groupBy("rider_id",
                                  fiscal_year("date", fiscal_start).alias("fiscal_year"),
                                  fiscal_quarter("date", fiscal_start).alias("fiscal_quarter"))
                         .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")))
    members = riders.select("rider_id", "is_member")
    return (per_payer.join(members, "rider_id", "left")
                     .groupBy("fiscal_year", "fiscal_quarter", "is_member")
                     .agg(F.sum("payments").cast("bigint").alias("payments"),
                          F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def fiscal_quarter_revenue_by_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return fiscal_quarter_revenue_by_membership(src.silver("payments"), src.rider_rows())


FISCAL_QUARTER_REVENUE_BY_MEMBERSHIP_SQL = f"""WITH {SILVER_PAYMENTS}, {RIDER_ROWS}
SELECT CAST(year(p.date) + CASE WHEN month(p.date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(floor(((month(p.date) - 7 + 12) % 12) / 3) + 1 AS INTEGER) AS fiscal_quarter,
       r.is_member, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
FROM silver_payments p LEFT JOIN rider_rows r ON p.rider_id = r.rider_id
GROUP BY 1, 2, 3"""


def top_spenders_per_month(payments: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending riders of each month; ties share a rank."""
    spend = (payments.groupBy(month_start("date").alias("month_start"), "rider_id")
                     .agg(F.sum("amount").cast(MONEY_SUM).alias("spend")))
    ranked = top_k_per_group(spend, ["month_start"], [F.col("spend").desc()], k,
                             salt_column="rider_id")
    return ranked.select("month_start", "rider_id", "spend", "rank")


def top_spenders_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders_per_month(Inputs(spark, data_dir).silver("payments"))


TOP_SPENDERS_PER_MONTH_SQL = f"""WITH {SILVER_PAYMENTS},
s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, rider_id,
             CAST(sum(amount) AS DECIMAL(20,2)) AS spend FROM silver_payments GROUP BY 1, 2)
SELECT * FROM (SELECT month_start, rider_id, spend,
                      CAST(rank() OVER (PARTITION BY month_start ORDER BY spend DESC) AS INTEGER) AS rank
               FROM s) WHERE rank <= 3"""


def rider_spend_and_usage(riders: DataFrame, payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Per rider id: payments, spend and rides, riders without activity included."""
    ids = riders.select("rider_id").where(F.col("rider_id").isNotNull()).distinct()
    pay = payments.groupBy("rider_id").agg(F.count(F.lit(1)).alias("payments"),
                                           F.sum("amount").alias("spend"))
    rides = trips.groupBy("rider_id").agg(F.count(F.lit(1)).alias("trips"))
    return (ids.join(pay, "rider_id", "left").join(rides, "rider_id", "left")
               .select("rider_id",
                       F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                       F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
                       F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def rider_spend_and_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return rider_spend_and_usage(src.raw("riders"), src.silver("payments"), _current(src))


RIDER_SPEND_AND_USAGE_SQL = f"""WITH {SILVER_PAYMENTS}, {CURRENT_TRIPS},
ids AS (SELECT DISTINCT rider_id FROM riders WHERE rider_id IS NOT NULL),
pay AS (SELECT rider_id, count(*) n, sum(amount) s FROM silver_payments GROUP BY 1),
rides AS (SELECT rider_id, count(*) n FROM current_trips GROUP BY 1)
SELECT ids.rider_id, coalesce(pay.n, 0) AS payments,
       CAST(coalesce(pay.s, 0) AS DECIMAL(20,2)) AS spend, coalesce(rides.n, 0) AS trips
FROM ids LEFT JOIN pay ON pay.rider_id = ids.rider_id
LEFT JOIN rides ON rides.rider_id = ids.rider_id"""


def member_payment_gaps(riders: DataFrame, payments: DataFrame) -> DataFrame:
    """Months without a payment between a member's first and last paying month.

    Paid months are reduced to one row per (rider, month) and materialised
    once (both the month ranges and the anti-join read them); each member's
    month range is expanded on its own row with ``sequence``.
    """
    members = riders.where(F.col("is_member")).select("rider_id")
    paid = payments.select("rider_id", month_start("date").alias("m")).distinct()
    paid_members = materialize(paid.join(members, "rider_id", "left_semi"))
    span = paid_members.groupBy("rider_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = span.select("rider_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("missing_month"))
    return months.join(paid_members.withColumnRenamed("m", "missing_month"),
                       ["rider_id", "missing_month"], "left_anti")


def member_payment_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return member_payment_gaps(src.rider_rows(), src.silver("payments"))


MEMBER_PAYMENT_GAPS_SQL = f"""WITH {SILVER_PAYMENTS}, {RIDER_ROWS},
paid AS (SELECT DISTINCT p.rider_id, CAST(date_trunc('month', p.date) AS DATE) m
         FROM silver_payments p JOIN rider_rows r ON r.rider_id = p.rider_id AND r.is_member),
span AS (SELECT rider_id, min(m) lo, max(m) hi FROM paid GROUP BY 1),
months AS (SELECT rider_id, CAST(mm AS DATE) AS missing_month
           FROM span, range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(mm))
SELECT rider_id, missing_month FROM months
WHERE NOT EXISTS (SELECT 1 FROM paid WHERE paid.rider_id = months.rider_id
                  AND paid.m = months.missing_month)"""


# ---------------------------------------------------------------- riders

def ride_duration_by_age_band(fact: DataFrame) -> DataFrame:
    """Ride length statistics per ten-year age band of the trip fact's rows."""
    band = (F.floor(F.col("user_age") / 10) * 10).cast("int")
    return (fact.groupBy(band.alias("age_band"))
                .agg(F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("avg_duration"),
                     F.min("duration").alias("min_duration"),
                     F.max("duration").alias("max_duration")))


def ride_duration_by_age_band_job(spark: SparkSession, data_dir: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    src = Inputs(spark, data_dir)
    fact = bikeshare.fact_trips(src.silver("trips"), src.silver("riders"), as_of)
    return ride_duration_by_age_band(fact)


RIDE_DURATION_BY_AGE_BAND_SQL = f"""WITH {SILVER_TRIPS}, {SILVER_RIDERS},
f AS (SELECT CAST(DATE '2024-02-25' - r.birthday AS DOUBLE) / 365 AS user_age,
             CAST(floor(epoch(t.ended_at)) - floor(epoch(t.start_at)) AS BIGINT) AS duration
      FROM silver_trips t JOIN silver_riders r ON t.rider_id = r.rider_id)
SELECT CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_band, count(*) AS rows,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM f GROUP BY 1"""


def member_casual_duration_summary(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Members against casual riders: rides, mean and exact median length by bike type.

    The exact median is Spark's ``median`` (a value-count map per group that
    merges map-side), so a hot group is not gathered into one task.
    """
    members = riders.select("rider_id", "is_member")
    return (trips.join(members, "rider_id", "inner")
                 .groupBy("is_member", "rideable_type")
                 .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("avg_duration"),
                      F.median("duration").cast("double").alias("median_duration")))


def member_casual_duration_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return member_casual_duration_summary(_current(src), src.rider_rows())


MEMBER_CASUAL_DURATION_SUMMARY_SQL = f"""WITH {CURRENT_TRIPS}, {RIDER_ROWS}
SELECT r.is_member, t.rideable_type, count(*) AS trips, avg(t.duration) AS avg_duration,
       CAST(median(t.duration) AS DOUBLE) AS median_duration
FROM current_trips t JOIN rider_rows r ON r.rider_id = t.rider_id GROUP BY 1, 2"""


def rider_cohort_retention(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Share of each account-start-month cohort riding n months later.

    Trips shrink to distinct (rider, month) pairs before meeting the riders.
    """
    cohorts = riders.select("rider_id", month_start("account_start_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = trips.select("rider_id", month_start("start_at").alias("m")).distinct()
    months_since = ((F.year("m") - F.year("cohort_month")) * 12
                    + F.month("m") - F.month("cohort_month")).cast("int")
    counts = (active.join(cohorts, "rider_id", "inner")
                    .withColumn("months_since", months_since)
                    .where(F.col("months_since") >= 0)
                    .groupBy("cohort_month", "months_since")
                    .agg(F.count(F.lit(1)).alias("active_riders")))
    return (counts.join(sizes, "cohort_month", "inner")
                  .select("cohort_month", "months_since", "cohort_size", "active_riders",
                          (F.col("active_riders") / F.col("cohort_size")).alias("retention")))


def rider_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return rider_cohort_retention(src.rider_rows(), src.current_trips())


RIDER_COHORT_RETENTION_SQL = f"""WITH {CURRENT_TRIPS}, {RIDER_ROWS},
c AS (SELECT rider_id, CAST(date_trunc('month', account_start_date) AS DATE) cm FROM rider_rows),
sizes AS (SELECT cm, count(*) n FROM c GROUP BY 1),
a AS (SELECT DISTINCT rider_id, CAST(date_trunc('month', start_at) AS DATE) m FROM current_trips),
j AS (SELECT c.cm, CAST((year(a.m) - year(c.cm)) * 12 + month(a.m) - month(c.cm) AS INTEGER) ms,
             a.rider_id FROM a JOIN c ON a.rider_id = c.rider_id)
SELECT j.cm AS cohort_month, ms AS months_since, sizes.n AS cohort_size,
       count(*) AS active_riders, count(*) / sizes.n AS retention
FROM j JOIN sizes ON sizes.cm = j.cm WHERE ms >= 0 GROUP BY j.cm, ms, sizes.n"""


def monthly_active_riders(trips: DataFrame) -> DataFrame:
    """Distinct riders per month and how many of them ride for the first time.

    Trips reduce to one row per (rider, month) before the per-rider window,
    so a busy rider contributes at most one row per month to it.
    """
    rm = (trips.groupBy("rider_id", month_start("start_at").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("month_start").over(Window.partitionBy("rider_id"))
    return (rm.withColumn("is_new", F.col("month_start") == first)
              .groupBy("month_start")
              .agg(F.count(F.lit(1)).alias("active_riders"),
                   F.count_if("is_new").alias("new_riders"),
                   F.sum("n").cast("bigint").alias("trips")))


def monthly_active_riders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_riders(Inputs(spark, data_dir).current_trips())


MONTHLY_ACTIVE_RIDERS_SQL = f"""WITH {CURRENT_TRIPS},
rm AS (SELECT rider_id, CAST(date_trunc('month', start_at) AS DATE) m, count(*) n
       FROM current_trips GROUP BY 1, 2),
f AS (SELECT rider_id, min(m) fm FROM rm GROUP BY 1)
SELECT rm.m AS month_start, count(*) AS active_riders,
       count(*) FILTER (WHERE rm.m = f.fm) AS new_riders, CAST(sum(n) AS BIGINT) AS trips
FROM rm JOIN f ON f.rider_id = rm.rider_id GROUP BY 1"""


def rider_first_last_trip(trips: DataFrame) -> DataFrame:
    """Each rider's first and latest ride (ties: smaller, then larger trip id) and count."""
    key = F.struct("start_at", "trip_id")
    return (trips.groupBy("rider_id")
                 .agg(F.min(key).alias("first"), F.max(key).alias("last"),
                      F.count(F.lit(1)).alias("trips"))
                 .select("rider_id", F.col("first.trip_id").alias("first_trip_id"),
                         F.col("first.start_at").alias("first_start_at"),
                         F.col("last.trip_id").alias("last_trip_id"),
                         F.col("last.start_at").alias("last_start_at"), "trips"))


def rider_first_last_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_first_last_trip(Inputs(spark, data_dir).current_trips())


RIDER_FIRST_LAST_TRIP_SQL = f"""WITH {CURRENT_TRIPS}
SELECT rider_id, arg_min(trip_id, (start_at, trip_id)) AS first_trip_id, min(start_at) AS first_start_at,
       arg_max(trip_id, (start_at, trip_id)) AS last_trip_id, max(start_at) AS last_start_at,
       count(*) AS trips
FROM current_trips GROUP BY 1"""


def rider_tenure_days(riders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each riders row's account start to the run date."""
    return riders.select("rider_id", "account_start_date",
                         days_since("account_start_date", as_of).alias("tenure_days"))


def rider_tenure_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_tenure_days(Inputs(spark, data_dir).raw("riders"))


RIDER_TENURE_DAYS_SQL = """SELECT rider_id, account_start_date,
       CAST(DATE '2024-02-25' - account_start_date AS INTEGER) AS tenure_days FROM riders"""


# ---------------------------------------------------------------- stations

def station_departures_top_k(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with most departures; ties by station id."""
    counts = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("departures"))
    best = top_k(counts, k, [F.col("departures").desc(), F.col("start_station_id").asc()])
    return best.select("rank", F.col("start_station_id").alias("station_id"), "departures")


def station_departures_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_departures_top_k(Inputs(spark, data_dir).current_trips())


STATION_DEPARTURES_TOP_K_SQL = f"""WITH {CURRENT_TRIPS},
c AS (SELECT start_station_id AS station_id, count(*) AS departures FROM current_trips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY departures DESC, station_id) AS INTEGER) AS rank,
       station_id, departures FROM c ORDER BY departures DESC, station_id LIMIT 10"""


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: arrivals minus departures.

    Each trip emits a departure row and an arrival row, and one grouped sum
    (combined map-side) counts both; no join of the two sides is needed.
    """
    events = trips.select(
        F.explode(F.array(
            F.struct(F.col("start_station_id").alias("station_id"),
                     F.to_date("start_at").alias("flow_date"),
                     F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("end_station_id").alias("station_id"),
                     F.to_date("ended_at").alias("flow_date"),
                     F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("e")).select("e.*")
    return (events.groupBy("station_id", "flow_date")
                  .agg(F.sum("dep").cast("bigint").alias("departures"),
                       F.sum("arr").cast("bigint").alias("arrivals"))
                  .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def station_daily_net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_net_flow(Inputs(spark, data_dir).current_trips())


STATION_DAILY_NET_FLOW_SQL = f"""WITH {CURRENT_TRIPS},
e AS (SELECT start_station_id s, CAST(start_at AS DATE) d, 1 dep, 0 arr FROM current_trips
      UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM current_trips)
SELECT s AS station_id, d AS flow_date, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e GROUP BY 1, 2"""


def median_duration_by_start_station(trips: DataFrame) -> DataFrame:
    """Exact median and maximum ride length per start station."""
    return (trips.groupBy("start_station_id")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.median("duration").cast("double").alias("median_duration"),
                      F.max("duration").alias("max_duration")))


def median_duration_by_start_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_duration_by_start_station(_current(Inputs(spark, data_dir)))


MEDIAN_DURATION_BY_START_STATION_SQL = f"""WITH {CURRENT_TRIPS}
SELECT start_station_id, count(*) AS trips, CAST(median(duration) AS DOUBLE) AS median_duration,
       max(duration) AS max_duration FROM current_trips GROUP BY 1"""


def round_trip_share_by_station(trips: DataFrame) -> DataFrame:
    """Share of rides per start station that end where they started."""
    return (trips.groupBy("start_station_id")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.count_if(F.col("end_station_id") == F.col("start_station_id"))
                       .alias("round_trips"))
                 .withColumn("share", F.col("round_trips") / F.col("trips")))


def round_trip_share_by_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip_share_by_station(Inputs(spark, data_dir).current_trips())


ROUND_TRIP_SHARE_BY_STATION_SQL = f"""WITH {CURRENT_TRIPS}
SELECT start_station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM current_trips GROUP BY 1"""


def popular_station_pairs_top_k(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k most ridden (start, end) station pairs; ties by start then end id."""
    counts = trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"))
    best = top_k(counts, k, [F.col("trips").desc(), F.col("start_station_id").asc(),
                             F.col("end_station_id").asc()])
    return best.select("rank", "start_station_id", "end_station_id", "trips")


def popular_station_pairs_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_station_pairs_top_k(Inputs(spark, data_dir).current_trips())


POPULAR_STATION_PAIRS_TOP_K_SQL = f"""WITH {CURRENT_TRIPS},
c AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM current_trips GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, trips
FROM c ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20"""


def rolling_7day_station_departures(trips: DataFrame) -> DataFrame:
    """Daily departures per station and their trailing seven-calendar-day total.

    Trips are counted per (station, day) first; the range window then runs
    over at most one row per day of each station.
    """
    daily = (trips.groupBy("start_station_id", F.to_date("start_at").alias("trip_date"))
                  .agg(F.count(F.lit(1)).alias("departures")))
    w = (Window.partitionBy("start_station_id").orderBy(F.unix_date("trip_date"))
               .rangeBetween(-6, 0))
    return daily.withColumn("departures_7d", F.sum("departures").over(w).cast("bigint"))


def rolling_7day_station_departures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_station_departures(Inputs(spark, data_dir).current_trips())


ROLLING_7DAY_STATION_DEPARTURES_SQL = f"""WITH {CURRENT_TRIPS},
d AS (SELECT start_station_id, CAST(start_at AS DATE) trip_date, count(*) departures
      FROM current_trips GROUP BY 1, 2)
SELECT start_station_id, trip_date, departures,
       CAST(sum(departures) OVER (PARTITION BY start_station_id ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS departures_7d
FROM d"""


def station_coordinates(stations: DataFrame) -> DataFrame:
    """Per station id, the complete row first by name, latitude, longitude."""
    complete = drop_nulls(stations)
    return first_per_key(complete, ["station_id"],
                         order_keys(complete, ["name", "latitude", "longitude"]))


def trip_distance_by_type(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Haversine distance between start and end stations, summed and averaged by type.

    Station coordinates are a small dimension; adaptive execution broadcasts
    them when their measured size is under the broadcast threshold and falls
    back to a shuffle join otherwise, so a hot start station is never one task.
    """
    coords = station_coordinates(stations).select("station_id", "latitude", "longitude")
    s = coords.select(F.col("station_id").alias("start_station_id"),
                      F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    e = coords.select(F.col("station_id").alias("end_station_id"),
                      F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    km = haversine_km("lat1", "lon1", "lat2", "lon2")
    return (trips.select("rideable_type", "start_station_id", "end_station_id")
                 .join(s, "start_station_id").join(e, "end_station_id")
                 .groupBy("rideable_type")
                 .agg(F.count(F.lit(1)).alias("trips"), F.sum(km).alias("total_km"),
                      F.avg(km).alias("avg_km")))


def trip_distance_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return trip_distance_by_type(src.current_trips(), src.raw("stations"))


TRIP_DISTANCE_BY_TYPE_SQL = f"""WITH {CURRENT_TRIPS},
c AS (SELECT station_id, latitude::DOUBLE lat, longitude::DOUBLE lon FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY name, latitude, longitude) rn
        FROM stations WHERE {STATIONS_COMPLETE}) WHERE rn = 1),
j AS (SELECT t.rideable_type,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(e.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(e.lat))
               * pow(sin(radians(e.lon - s.lon) / 2), 2)))) km
      FROM current_trips t JOIN c s ON s.station_id = t.start_station_id
      JOIN c e ON e.station_id = t.end_station_id)
SELECT rideable_type, count(*) AS trips, sum(km) AS total_km, avg(km) AS avg_km FROM j GROUP BY 1"""


def payment_fact_inflation_by_month(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """How much the per-trip payment fact overstates revenue, month by month.

    The payment fact at the per-trip grain repeats each payment once per trip
    of its payer (at least once). Per month of the payment date this reports
    the true payment count and revenue, the fact's row count and amount total,
    and their ratio (null when revenue is zero). Counts per payer are joined,
    not trips, so nothing is fanned out to compute it.
    """
    per_rider = trips.groupBy("rider_id").agg(F.count(F.lit(1)).alias("n"))
    copies = F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))
    joined = payments.join(per_rider, "rider_id", "left")
    return (joined.groupBy(month_start("date").alias("month_start"))
                  .agg(F.count(F.lit(1)).alias("payments"),
                       F.sum("amount").cast(MONEY_SUM).alias("revenue"),
                       F.sum(copies).cast("bigint").alias("fact_rows"),
                       F.sum(F.col("amount") * copies).cast(MONEY_SUM).alias("fact_revenue"))
                  .withColumn("inflation", F.when(F.col("revenue") != 0,
                                                  (F.col("fact_revenue") / F.col("revenue"))
                                                  .cast("double"))))


def payment_fact_inflation_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return payment_fact_inflation_by_month(src.silver("payments"), src.silver("trips"))


PAYMENT_FACT_INFLATION_BY_MONTH_SQL = f"""WITH {SILVER_PAYMENTS}, {SILVER_TRIPS},
per_rider AS (SELECT rider_id, count(*) n FROM silver_trips GROUP BY 1),
j AS (SELECT p.*, greatest(coalesce(r.n, 0), 1) c FROM silver_payments p
      LEFT JOIN per_rider r ON r.rider_id = p.rider_id)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(c) AS BIGINT) AS fact_rows,
       CAST(sum(amount * c) AS DECIMAL(20,2)) AS fact_revenue,
       CASE WHEN sum(amount) <> 0 THEN CAST(sum(amount * c) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END
         AS inflation
FROM j GROUP BY 1"""


def station_pair_ride_time(trips: DataFrame) -> DataFrame:
    """Ride time per start-end station pair: rides, exact median and 90th percentile.

    Uses rides lasting 1 second to one day. Percentiles interpolate linearly
    between neighbouring values; Spark's exact ``percentile`` keeps a
    value-count map per pair that merges map-side, so a busy pair is not
    gathered into one task.
    """
    usable = trips.where(F.col("duration").between(1, 86400))
    q = F.percentile("duration", [0.5, 0.9])
    return (usable.groupBy("start_station_id", "end_station_id")
                  .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
                  .select("start_station_id", "end_station_id", "trips",
                          F.col("q")[0].cast("double").alias("median_duration"),
                          F.col("q")[1].cast("double").alias("p90_duration")))


def station_pair_ride_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pair_ride_time(_current(Inputs(spark, data_dir)))


STATION_PAIR_RIDE_TIME_SQL = f"""WITH {CURRENT_TRIPS}
SELECT start_station_id, end_station_id, count(*) AS trips,
       CAST(quantile_cont(duration, 0.5) AS DOUBLE) AS median_duration,
       CAST(quantile_cont(duration, 0.9) AS DOUBLE) AS p90_duration
FROM current_trips WHERE duration BETWEEN 1 AND 86400 GROUP BY 1, 2"""
