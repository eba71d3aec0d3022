"""Long-format chart series of daily weather and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.reshape import melt, relabel
from kerbside.operators.rows import filter_recent

SALES_MEASURE = "Daily Sales ($ millions)"
# Chart labels of the four series, in drawing order.
MEASURE_LABELS = {
    "daily_sales_millions": SALES_MEASURE,
    "avg_temperature_fahrenheit": "Avg Temperature (°F)",
    "avg_precipitation_inches": "Avg Precipitation (in)",
    "max_wind_speed_100m_mph": "Max Wind Speed (mph)",
}


def chart_series(weather_sales_days: DataFrame, today: dt.date | None = None,
                 recent_days: int | None = None) -> DataFrame:
    """Four (DATE, Measure, Value) rows per day; NULL measures keep their row.

    With ``today`` and ``recent_days`` only days on or after
    ``today - recent_days`` are used.
    """
    df = weather_sales_days
    if today is not None and recent_days is not None:
        df = filter_recent(df, "date", recent_days, today)
    wide = df.select(
        F.col("date").alias("DATE"),
        (F.col("daily_sales").cast("double") / 1_000_000.0).alias("daily_sales_millions"),
        *[F.col(c).cast("double").alias(c) for c in list(MEASURE_LABELS)[1:]])
    long = melt(wide, ["DATE"], list(MEASURE_LABELS), "Measure", "Value")
    return relabel(long, "Measure", MEASURE_LABELS)


def chart_axes(series: DataFrame) -> DataFrame:
    """Tag each series row with its axis: 'sales' or 'weather'."""
    return series.withColumn(
        "axis", F.when(F.col("Measure") == SALES_MEASURE, F.lit("sales"))
        .otherwise(F.lit("weather")))
