"""Spells of collapsed sales per city, and a forecast of every city's daily sales.

Both start from gap-free daily sales, one row per city and day.  Windows and groups here hold one city's
days, never its orders.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.plans.sales import DATA_END, DATA_START, dense_city_daily_sales
from kerbside.plans.weather import daily_weather, weather_by_city_day
from kerbside.session import work_root
from kerbside.sources.tables import Tables

BASELINE_DAYS = 28
YEAR = 365.25


def sales_with_weather(t: Tables, start: dt.date = DATA_START, end: dt.date = DATA_END) -> DataFrame:
    """Every served city-day with its sales, highest wind and mean rain (NULL without weather)."""
    days = weather_by_city_day(daily_weather(t)).select(
        F.col("date").alias("w_date"), F.col("city_name").alias("w_city"), F.col("country_desc").alias("w_country"),
        F.col("max_wind_speed_100m_mph").cast("double").alias("wind"),
        F.col("avg_precipitation_inches").cast("double").alias("rain"))
    sales = dense_city_daily_sales(t, start, end)
    return sales.join(days, (F.col("date") == F.col("w_date")) & (F.col("city") == F.col("w_city"))
                      & (F.col("country") == F.col("w_country")), "left").drop("w_date", "w_city", "w_country")


def sales_drop_episodes(days: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Unbroken runs of days whose sales stay below half the mean of the city's days before them.

    ``days`` has one row per city and day without gaps.  A day needs ``baseline_days`` days before it.
    """
    order = Window.partitionBy("country", "city").orderBy("date")
    before = order.rowsBetween(-baseline_days, -1)
    x = days.select(
        "country", "city", "date", "daily_sales", "wind", "rain", F.sum("daily_sales").over(before).alias("usual"),
        F.count(F.lit(1)).over(before).alias("known"), F.avg("wind").over(before).alias("wind_before"),
        F.avg("rain").over(before).alias("rain_before"))
    low = x.filter((F.col("known") == baseline_days) & (F.col("daily_sales") * 2 * baseline_days < F.col("usual")))
    # Days of one run keep the same distance from their rank among the low days.
    low = low.withColumn("run", F.date_sub("date", F.row_number().over(order)))
    return low.groupBy("country", "city", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.sum("daily_sales").cast("decimal(38,4)").alias("sales"),
        (F.min_by("usual", "date").cast("double") / baseline_days).alias("usual_sales"),
        F.avg("wind").alias("wind_during"), F.min_by("wind_before", "date").alias("wind_before"),
        F.avg("rain").alias("rain_during"), F.min_by("rain_before", "date").alias("rain_before")).drop("run")


def _features() -> list:
    """What moves sales around a city's level: weekday, season, and weather apart from the city's usual."""
    weekdays = [(F.dayofweek("date") == day).cast("double") for day in range(1, 8)]
    angle = F.dayofyear("date") * (2 * math.pi / YEAR)
    season = [wave(angle * k) for k in (1, 2) for wave in (F.cos, F.sin)]
    city = Window.partitionBy("country", "city")
    weather = [F.coalesce((F.col(c) - F.avg(c).over(city)) / scale, F.lit(0.0)) for c, scale in (("wind", 10.0), ("rain", 1.0))]
    return weekdays + season + weather


def forecast_city_sales(days: DataFrame, first: dt.date) -> DataFrame:
    """Forecasts for the days from ``first`` on, from sales before it and weather and calendar of any day.

    A city's sales are its mean times a common factor, which is linear in weekday, two yearly waves and the
    day's wind and rain.  One weighted regression over all cities finds the factor, so small cities gain
    from large ones.  Cities without earlier sales get 0.
    """
    work_root(days.sparkSession)
    past = F.col("date") < F.lit(first)
    city = Window.partitionBy("country", "city")
    x = days.select("country", "city", "date", "daily_sales",
                    F.coalesce(F.avg(F.when(past, F.col("daily_sales").cast("double"))).over(city), F.lit(0.0)).alias("level"),
                    array_to_vector(F.array(*_features())).alias("features")).checkpoint()
    known = x.filter(past & (F.col("level") > 0)).select(
        "features", (F.col("daily_sales").cast("double") / F.col("level")).alias("share"),
        (F.col("level") * F.col("level")).alias("weight"))
    ahead = x.filter(~past)
    if known.isEmpty():
        ahead = ahead.withColumn("factor", F.lit(0.0))
    else:
        model = LinearRegression(featuresCol="features", labelCol="share", weightCol="weight", predictionCol="factor",
                                 fitIntercept=False, regParam=1e-6, solver="normal").fit(known)
        ahead = model.transform(ahead)
    # Rounded to cents: sums of the regression may differ in their last digits between runs.
    forecast = F.round(F.greatest(F.col("factor") * F.col("level"), F.lit(0.0)), 2)
    return ahead.select("country", "city", "date", F.col("daily_sales").alias("actual_sales"), forecast.alias("forecast_sales"))
