"""Forecast the system's daily rides from weather, calendar and history."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.plans.calendar import day_span
from cyclestar.plans.inputs import Inputs

HORIZON_DAYS = 91
#: Hours whose temperature and rain matter for riding.
DAYTIME = (7, 20)


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per date: mean daytime temperature, share of wet daytime hours, and the day's rain."""
    day = F.col("hour").between(*DAYTIME)
    readings = weather.dropDuplicates(["date", "hour"]).withColumns(
        {name: F.nanvl(F.col(name), F.lit(None)) for name in ("temperature", "precipitation")})
    return readings.groupBy("date").agg(
        F.avg(F.when(day, F.col("temperature"))).alias("warmth"),
        F.avg(F.when(day, (F.col("precipitation") > 0).cast("double"))).alias("wet"),
        F.log1p(F.sum("precipitation")).alias("rain"))


def forecast_demand(trips: DataFrame, weather: DataFrame, holidays: DataFrame,
                    horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected rides on each of the last ``horizon`` days, learned from the days before them.

    A Poisson regression on one row per day: temperature, rain, weekday, holidays and two yearly
    waves. Rides within the horizon are not looked at; its weather is, in place of a weather
    forecast. Days without readings take the mean of their month's other days. Returns
    forecast_date and forecast; nothing if there are no trips, and 0 if there is no history.
    """
    rides = trips.groupBy(F.to_date("start_at").alias("date")).agg(F.count(F.lit(1)).cast("double").alias("rides"))
    span = materialize(rides.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.max("date").alias("last")))
    history = F.col("date") <= F.date_sub("last", horizon)
    usual = Window.partitionBy(F.month("date"))
    measures = {name: F.coalesce(name, F.avg(name).over(usual), F.lit(0.0)) for name in ("warmth", "wet", "rain")}
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    features = {"warmth2": F.col("warmth") ** 2 / 10,
                "holiday": F.col("is_holiday").isNotNull().cast("double"),
                **{f"weekday{day}": (F.weekday("date") == day).cast("double") for day in range(6)},
                **{f"{wave.__name__}{times}": wave(angle * times) for wave in (F.sin, F.cos) for times in (1, 2)}}
    first = F.least("lo", F.date_sub("last", horizon - 1))
    days = (day_span(trips.sparkSession, span.select(first.alias("lo"), "hi"))
            .crossJoin(F.broadcast(span.select("last")))
            .join(rides, "date", "left").join(daily_weather(weather), "date", "left")
            .join(holidays.select("date", F.lit(True).alias("is_holiday")).distinct(), "date", "left")
            .withColumns(measures).withColumns(features)
            .select("date", history.alias("known"), F.when(history, F.coalesce("rides", F.lit(0.0))).alias("rides"),
                    *measures, *features))
    days = materialize(VectorAssembler(inputCols=[*measures, *features], outputCol="features").transform(days))
    known, ahead = days.where("known"), days.where("not known")
    if not known.where("rides > 0").isEmpty():
        model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="rides", regParam=1e-3)
        ahead = model.fit(known).transform(ahead)
    else:
        ahead = ahead.withColumn("prediction", F.lit(0.0))
    return ahead.select(F.col("date").alias("forecast_date"), F.col("prediction").alias("forecast"))


def forecast_demand_with_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return forecast_demand(src.current_trips(), src.raw("weather"), src.raw("holidays"))
