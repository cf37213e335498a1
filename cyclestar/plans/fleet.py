"""Reports for running the fleet: bikes in use, stations to rebalance, demand by weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar.plans.analytics import station_daily_net_flow
from cyclestar.plans.inputs import Inputs
from cyclestar.plans.sql_common import CURRENT_TRIPS, not_nan


def station_rebalancing_needs(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and day, net bike flow against dock capacity, ranked within the day and need.

    Stations that lose bikes need ``bikes``, those that gain them need ``docks``. Stations
    without a capacity above 0 are left out, as are days on which a station's flow is even.
    """
    change = F.col("net_flow") / F.col("capacity")
    largest = Window.partitionBy("flow_date", "need").orderBy(F.abs("fill_change").desc())
    return (station_daily_net_flow(trips).where("net_flow <> 0")
            .join(docks.where("capacity > 0"), "station_id")
            .select("station_id", "flow_date", "capacity", "net_flow", change.alias("fill_change"),
                    F.when(F.col("net_flow") < 0, "bikes").otherwise("docks").alias("need"))
            .withColumn("need_rank", F.rank().over(largest)))


def station_rebalancing_needs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return station_rebalancing_needs(src.current_trips(), src.raw("station_docks"))


STATION_REBALANCING_NEEDS_SQL = f"""WITH {CURRENT_TRIPS},
e AS (SELECT start_station_id s, CAST(start_at AS DATE) d, -1 n FROM current_trips
      UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), 1 FROM current_trips),
f AS (SELECT s AS station_id, d AS flow_date, capacity, CAST(sum(n) AS BIGINT) AS net_flow
      FROM e JOIN station_docks k ON s = k.station_id WHERE capacity > 0
      GROUP BY 1, 2, 3 HAVING sum(n) <> 0),
g AS (SELECT *, net_flow / capacity AS fill_change,
             CASE WHEN net_flow < 0 THEN 'bikes' ELSE 'docks' END AS need FROM f)
SELECT *, CAST(rank() OVER (PARTITION BY flow_date, need ORDER BY abs(fill_change) DESC) AS INT)
       AS need_rank FROM g"""


def fleet_in_use_peaks(trips: DataFrame) -> DataFrame:
    """Per bike type and day, the most bikes in use at one moment, and the first such moment.

    Starts and ends are summed per moment, then run up within each hour on top of what the
    hours before left in use, so no task holds more than one hour of one type.
    """
    def event(at: str, change: int):
        return F.struct(F.col(at).alias("moment"), F.lit(change).alias("change"))

    def midnight(at: str):
        return F.struct(F.to_date(at).cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change"))

    events = F.explode(F.array(event("start_at", 1), event("ended_at", -1),
                               midnight("start_at"), midnight("ended_at")))
    moments = (trips.where("ended_at > start_at").select("rideable_type", events.alias("e"))
               .groupBy("rideable_type", "e.moment").agg(F.sum("e.change").alias("change"))
               .withColumn("hour", F.date_trunc("hour", "moment")))
    earlier = (Window.partitionBy("rideable_type").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    hours = (moments.groupBy("rideable_type", "hour").agg(F.sum("change").alias("total"))
             .select("rideable_type", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    running = F.sum("change").over(Window.partitionBy("rideable_type", "hour").orderBy("moment"))
    in_use = moments.join(hours, ["rideable_type", "hour"]).withColumn("in_use", F.col("before") + running)
    first_peak = F.min(F.struct((-F.col("in_use")).alias("negated"), "moment"))
    return (in_use.groupBy("rideable_type", F.to_date("moment").alias("use_date")).agg(first_peak.alias("peak"))
            .select("rideable_type", "use_date", (-F.col("peak.negated")).alias("peak_in_use"),
                    F.col("peak.moment").alias("peak_at")))


def fleet_in_use_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_in_use_peaks(Inputs(spark, data_dir).current_trips())


FLEET_IN_USE_PEAKS_SQL = f"""WITH {CURRENT_TRIPS},
t AS (SELECT * FROM current_trips WHERE ended_at > start_at),
e AS (SELECT rideable_type, start_at AS m, 1 AS c FROM t
      UNION ALL SELECT rideable_type, ended_at, -1 FROM t
      UNION ALL SELECT rideable_type, date_trunc('day', start_at), 0 FROM t
      UNION ALL SELECT rideable_type, date_trunc('day', ended_at), 0 FROM t),
r AS (SELECT DISTINCT rideable_type, m, sum(c) OVER (PARTITION BY rideable_type ORDER BY m) AS n FROM e),
p AS (SELECT *, row_number() OVER (PARTITION BY rideable_type, CAST(m AS DATE) ORDER BY n DESC, m) AS i FROM r)
SELECT rideable_type, CAST(m AS DATE) AS use_date, CAST(n AS BIGINT) AS peak_in_use,
       CAST(m AS TIMESTAMP) AS peak_at FROM p WHERE i = 1"""


def ride_demand_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per five-degree band, wet or dry, against what is usual for the weekday and hour.

    Only hours with a complete reading between the first and last ride date count; an hour
    without rides counts as 0.
    """
    rides = trips.groupBy(F.to_date("start_at").alias("date"), F.hour("start_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))
    readings = weather.dropna().distinct().where(F.col("date").between(
        rides.agg(F.min("date")).scalar(), rides.agg(F.max("date")).scalar()))
    usual = F.avg("rides").over(Window.partitionBy(F.weekday("date"), "hour"))
    expected = F.sum("expected")
    return (readings.join(rides, ["date", "hour"], "left").fillna(0, ["rides"]).withColumn("expected", usual)
            .groupBy((F.floor(F.col("temperature") / 5) * 5).cast("int").alias("temp_from"),
                     (F.col("precipitation") > 0).alias("is_wet"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("rides").alias("rides"),
                 expected.alias("expected_rides"),
                 F.try_divide(F.sum("rides"), expected).alias("demand_index")))


def ride_demand_by_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return ride_demand_by_weather(src.current_trips(), src.raw("weather"))


RIDE_DEMAND_BY_WEATHER_SQL = f"""WITH {CURRENT_TRIPS},
w AS (SELECT DISTINCT * FROM weather
      WHERE date IS NOT NULL AND hour IS NOT NULL AND {not_nan('temperature')} AND {not_nan('precipitation')}
        AND date BETWEEN (SELECT min(CAST(start_at AS DATE)) FROM current_trips)
                     AND (SELECT max(CAST(start_at AS DATE)) FROM current_trips)),
r AS (SELECT CAST(start_at AS DATE) AS date, hour(start_at) AS hour, count(*) AS n FROM current_trips GROUP BY 1, 2),
h AS (SELECT w.*, coalesce(n, 0) AS n FROM w LEFT JOIN r ON w.date = r.date AND w.hour = r.hour),
u AS (SELECT *, avg(n) OVER (PARTITION BY isodow(date), hour) AS x FROM h)
SELECT CAST(floor(temperature / 5) * 5 AS INT) AS temp_from, precipitation > 0 AS is_wet, count(*) AS hours,
       CAST(sum(n) AS BIGINT) AS rides, sum(x) AS expected_rides,
       CASE WHEN sum(x) > 0 THEN sum(n) / sum(x) END AS demand_index FROM u GROUP BY 1, 2"""


def station_opening_stock(trips: DataFrame, docks: DataFrame) -> DataFrame:
    """Per station and day, the bikes and free docks it needs at midnight to never run empty or full.

    What a station gains and loses at one moment is a single change. ``fits`` tells whether its
    docks hold both, and is null where the capacity is unknown.
    """
    change = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_at").alias("moment"), F.lit(-1).alias("n")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"), F.lit(1).alias("n"))))
    stock = F.sum("n").over(Window.partitionBy("station_id", "stock_date").orderBy("moment"))
    none = F.lit(0).cast("long")
    return (trips.select(change.alias("c")).groupBy("c.station_id", "c.moment").agg(F.sum("c.n").alias("n"))
            .withColumn("stock_date", F.to_date("moment")).withColumn("stock", stock)
            .groupBy("station_id", "stock_date")
            .agg(F.greatest(-F.min("stock"), none).alias("bikes_needed"),
                 F.greatest(F.max("stock"), none).alias("docks_needed"))
            .join(docks.select("station_id", "capacity"), "station_id", "left")
            .withColumn("fits", F.col("bikes_needed") + F.col("docks_needed") <= F.col("capacity")))


def station_opening_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return station_opening_stock(src.current_trips(), src.raw("station_docks"))


STATION_OPENING_STOCK_SQL = f"""WITH {CURRENT_TRIPS},
e AS (SELECT start_station_id AS s, start_at AS m, -1 AS n FROM current_trips
      UNION ALL SELECT end_station_id, ended_at, 1 FROM current_trips),
c AS (SELECT s, m, sum(n) AS n FROM e GROUP BY 1, 2),
r AS (SELECT s, CAST(m AS DATE) AS d, sum(n) OVER (PARTITION BY s, CAST(m AS DATE) ORDER BY m) AS x FROM c),
b AS (SELECT s AS station_id, d AS stock_date, CAST(greatest(-min(x), 0) AS BIGINT) AS bikes_needed,
             CAST(greatest(max(x), 0) AS BIGINT) AS docks_needed FROM r GROUP BY 1, 2)
SELECT b.*, capacity, bikes_needed + docks_needed <= capacity AS fits
FROM b LEFT JOIN station_docks USING (station_id)"""


def station_outages(trips: DataFrame, min_expected: float = 5) -> DataFrame:
    """Silences of a station during which its usual share of all departures is ``min_expected`` or more.

    A silence lasts from one departure to the station's next. Departures of the whole system are
    summed by hour, then run up within each hour; a station's are compared within each day, and
    with its last one of the day before, so no task holds more than an hour or a station's day.
    """
    moments = (trips.groupBy("start_at").agg(F.count(F.lit(1)).alias("starts"))
               .withColumn("hour", F.date_trunc("hour", "start_at")))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("hour").agg(F.sum("starts").alias("total"))
             .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))))
    upto = F.col("before") + F.sum("starts").over(Window.partitionBy("hour").orderBy("start_at"))
    system = moments.join(hours, "hour").select("start_at", "starts", upto.alias("upto"))
    departures = (trips.groupBy(F.col("start_station_id").alias("station_id"), "start_at")
                  .agg(F.count(F.lit(1)).alias("own")).join(system, "start_at")
                  .select("station_id", F.to_date("start_at").alias("day"), "own", "starts",
                          F.struct("start_at", "upto").alias("now")))
    days = (departures.groupBy("station_id", "day").agg(F.sum("own").alias("own"), F.max("now").alias("last"))
            .select("station_id", "day", F.sum("own").over(Window.partitionBy("station_id")).alias("station_starts"),
                    F.lag("last").over(Window.partitionBy("station_id").orderBy("day")).alias("day_before")))
    last = F.lag("now").over(Window.partitionBy("station_id", "day").orderBy("now"))
    missed = (F.col("now.upto") - F.col("starts") - F.col("last.upto")) * F.col("station_starts")
    return (departures.withColumn("last", last).join(days, ["station_id", "day"])
            .withColumn("last", F.coalesce("last", "day_before"))
            .withColumn("all_starts", hours.agg(F.sum("total")).scalar())
            .where(missed >= F.lit(min_expected) * F.col("all_starts"))
            .select("station_id", F.col("last.start_at").alias("silent_from"), F.col("now.start_at").alias("silent_to"),
                    (missed / F.col("all_starts")).alias("expected_departures")))


def station_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_outages(Inputs(spark, data_dir).current_trips())


STATION_OUTAGES_SQL = f"""WITH {CURRENT_TRIPS},
m AS (SELECT start_at, count(*) AS n FROM current_trips GROUP BY 1),
u AS (SELECT start_at, n, sum(n) OVER (ORDER BY start_at) AS upto FROM m),
s AS (SELECT start_station_id AS station_id, start_at AS silent_to,
             lag(start_at) OVER (PARTITION BY start_station_id ORDER BY start_at) AS silent_from,
             count(*) OVER (PARTITION BY start_station_id) AS d FROM current_trips),
x AS (SELECT s.*, CAST((b.upto - b.n - a.upto) * d AS DOUBLE) AS nd, (SELECT count(*) FROM current_trips) AS total
      FROM s JOIN u a ON silent_from = a.start_at JOIN u b ON silent_to = b.start_at)
SELECT station_id, silent_from, silent_to, nd / total AS expected_departures FROM x WHERE nd >= 5 * total"""
