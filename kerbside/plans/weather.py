"""Daily weather of served cities and its alignment with daily sales.

Weather history is kept per postal code and day.  A city-day can have several
weather rows, and a plain join of sales to weather rows would count each sale
once per row.  Both sides are therefore reduced to one row per city-day before
they meet; the inflated row-join figure (the published one) is reproduced on request by
multiplying the day's sales by its weather-row count (``sales_mode='fanout'``),
while ``'once'`` reports the real takings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.conversions import fahrenheit_to_celsius, inch_to_millimeter
from kerbside.functions.dates import in_month, month_label, to_day
from kerbside.functions.numeric import mean_2dp
from kerbside.operators.joins import broadcast_bounded
from kerbside.operators.rows import asc, desc, filter_equals
from kerbside.plans.harmonized import order_lines
from kerbside.sources.tables import Tables

HISTORY_COLUMNS = [
    "postal_code", "country", "city_name", "date_valid_std", "avg_temperature_air_2m_f",
    "tot_precipitation_in", "max_wind_speed_100m_mph", "min_temperature_air_2m_f",
    "avg_humidity_relative_2m_pct", "tot_snowfall_in"]

WEATHER_SALES_COLUMNS = [
    "date", "city_name", "country_desc", "daily_sales", "avg_temperature_fahrenheit",
    "avg_temperature_celsius", "avg_precipitation_inches", "avg_precipitation_millimeters",
    "max_wind_speed_100m_mph"]


def daily_weather(t: Tables) -> DataFrame:
    """History rows of served cities with month label, postal city and country name.

    Still one row per postal code and day; repeated rows in any input multiply.
    """
    hist = t.history_day
    postal = t.postal_codes.select(
        F.col("postal_code").alias("p_postal_code"), F.col("country").alias("p_country"),
        F.col("city_name").alias("city"))
    served = t.country.select(
        F.col("iso_country").alias("c_iso"), F.col("city").alias("c_city"),
        F.col("country").alias("country_desc"))
    postal = broadcast_bounded(postal, t.rows("postal_codes"))
    served = broadcast_bounded(served, t.rows("country"))
    x = hist.join(postal, (F.col("postal_code") == F.col("p_postal_code"))
                  & (F.col("country") == F.col("p_country")), "inner")
    x = x.join(served, (F.col("country") == F.col("c_iso"))
               & (F.col("city_name") == F.col("c_city")), "inner")
    return x.select(*[F.col(c) for c in hist.columns],
                    month_label(F.col("date_valid_std")).alias("yyyy_mm"),
                    "city", "country_desc")


def city_daily_temperature(t: Tables, country: str, city: str, year: int,
                           month: int) -> DataFrame:
    """Mean air temperature per day of one city and month (6 places)."""
    w = filter_equals(daily_weather(t), country_desc=country, city_name=city).filter(
        in_month(F.col("date_valid_std"), f"{year:04d}-{month:02d}"))
    return (w.groupBy("country_desc", "city_name", "date_valid_std")
            .agg(F.round(F.avg("avg_temperature_air_2m_f"), 6)
                 .cast("decimal(14,6)").alias("avg_temperature_air_2m_f"))
            .orderBy(*desc("date_valid_std")))


def city_daily_max_wind(t: Tables, countries: list[str], city: str,
                        year: int | None = None, month: int | None = None) -> DataFrame:
    """Highest wind speed per country and day for one city; month optional."""
    w = daily_weather(t).filter(F.col("country_desc").isin(countries)
                                & (F.col("city_name") == city))
    if year is not None and month is not None:
        w = w.filter(in_month(F.col("date_valid_std"), f"{year:04d}-{month:02d}"))
    return (w.groupBy("country_desc", "city_name", "date_valid_std")
            .agg(F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"))
            .orderBy(*desc("date_valid_std")))


def weather_unit_conversions(t: Tables) -> DataFrame:
    """Every history row with Celsius and millimeter readings added."""
    return t.history_day.select(
        "postal_code", "country", "date_valid_std", "avg_temperature_air_2m_f",
        fahrenheit_to_celsius(F.col("avg_temperature_air_2m_f")).alias("temp_c"),
        "tot_precipitation_in",
        inch_to_millimeter(F.col("tot_precipitation_in")).alias("precip_mm"))


def weather_by_city_day(weather_rows: DataFrame) -> DataFrame:
    """One row per (date, city_name, country_desc) of daily-weather rows.

    ``weather_rows`` is the number of rows behind the day, the factor by which
    a row-level join inflates sales.
    """
    return (weather_rows
            .groupBy(F.col("date_valid_std").alias("date"), "city_name", "country_desc")
            .agg(F.count(F.lit(1)).alias("weather_rows"),
                 mean_2dp(F.col("avg_temperature_air_2m_f")).alias("avg_temperature_fahrenheit"),
                 mean_2dp(fahrenheit_to_celsius(F.col("avg_temperature_air_2m_f")))
                 .alias("avg_temperature_celsius"),
                 mean_2dp(F.col("tot_precipitation_in")).alias("avg_precipitation_inches"),
                 mean_2dp(inch_to_millimeter(F.col("tot_precipitation_in")))
                 .alias("avg_precipitation_millimeters"),
                 F.max("max_wind_speed_100m_mph").cast("decimal(38,2)")
                 .alias("max_wind_speed_100m_mph")))


def sales_by_city_day(lines: DataFrame) -> DataFrame:
    """Sum of line prices per (day, primary_city, country); partial before shuffle."""
    return (lines.groupBy(to_day(F.col("order_ts")).alias("s_date"),
                          F.col("primary_city").alias("s_city"),
                          F.col("country").alias("s_country"))
            .agg(F.sum("price").alias("sales")))


def align_weather_sales(weather_days: DataFrame, sales_days: DataFrame,
                        sales_mode: str) -> DataFrame:
    """Left join city-day weather to city-day sales; weather days are kept."""
    if sales_mode not in ("fanout", "once"):
        raise ValueError("sales_mode must be 'fanout' or 'once'")
    x = weather_days.join(
        sales_days,
        (F.col("date") == F.col("s_date")) & (F.col("city_name") == F.col("s_city"))
        & (F.col("country_desc") == F.col("s_country")), "left")
    sales = F.zeroifnull(F.col("sales"))
    if sales_mode == "fanout":
        sales = sales * F.col("weather_rows")
    return x.select("date", "city_name", "country_desc",
                    sales.cast("decimal(38,4)").alias("daily_sales"),
                    *WEATHER_SALES_COLUMNS[4:])


def weather_sales(t: Tables, country: str | None = None, city: str | None = None,
                  month: str | None = None, sales_mode: str = "fanout") -> DataFrame:
    """Daily sales lined up with daily weather, per weather city-day.

    ``country``/``city`` filter the weather rows by country name and postal
    city, ``month`` ('YYYY-MM') by date; all None gives every served city-day.
    The month and country filters are applied to the order lines as well, as
    ranges on the raw timestamp, so they reach the header scan.
    """
    w = daily_weather(t)
    window = in_month(F.col("order_ts"), month, timestamp=True) if month is not None else None
    lines = order_lines(t, header_filter=window)
    if country is not None:
        w = w.filter(F.col("country_desc") == country)
        lines = lines.filter(F.col("country") == country)
    if city is not None:
        w = w.filter(F.col("city") == city)
    if month is not None:
        w = w.filter(F.col("yyyy_mm") == month).filter(in_month(F.col("date_valid_std"), month))
    out = align_weather_sales(weather_by_city_day(w), sales_by_city_day(lines), sales_mode)
    return out.orderBy(*asc("date", "city_name", "country_desc"))


def weather_rows_per_city_day(t: Tables) -> DataFrame:
    """Weather rows and distinct postal codes behind each served city-day."""
    return daily_weather(t).groupBy("country_desc", "city_name", "date_valid_std").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        F.countDistinct("postal_code", "country").alias("postal_codes"))


def city_weather_monthly(t: Tables) -> DataFrame:
    """Monthly weather summary per served city."""
    return daily_weather(t).groupBy("country_desc", "city_name", "yyyy_mm").agg(
        F.countDistinct("date_valid_std").alias("days"),
        mean_2dp(F.col("avg_temperature_air_2m_f")).alias("avg_temperature_f"),
        mean_2dp(F.col("tot_precipitation_in")).alias("avg_precipitation_in"),
        F.max("max_wind_speed_100m_mph").alias("max_wind_mph"))


def weather_coverage_gaps(t: Tables) -> DataFrame:
    """City-days with order lines but no weather row."""
    per_day = order_lines(t).groupBy(
        "country", "primary_city", to_day(F.col("order_ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.zeroifnull(F.sum("price")).cast("decimal(38,4)").alias("sales"))
    covered = daily_weather(t).select(
        F.col("country_desc").alias("w_country"), F.col("city_name").alias("w_city"),
        F.col("date_valid_std").alias("w_date")).distinct()
    return per_day.join(
        covered, (F.col("country") == F.col("w_country"))
        & (F.col("primary_city") == F.col("w_city")) & (F.col("date") == F.col("w_date")),
        "left_anti")


def weather_sales_lag(weather_sales_days: DataFrame) -> DataFrame:
    """Each city-day's sales beside the previous calendar day's weather (NULL if none).

    A join of the per-city-day rows to themselves shifted by one day; both
    sides hold one row per city-day, so nothing multiplies.
    """
    prev = weather_sales_days.select(
        F.date_add(F.col("date"), 1).alias("p_date"), F.col("city_name").alias("p_city"),
        F.col("country_desc").alias("p_country"),
        F.col("avg_temperature_fahrenheit").alias("prev_temperature_f"),
        F.col("avg_precipitation_inches").alias("prev_precipitation_in"),
        F.col("max_wind_speed_100m_mph").alias("prev_max_wind_mph"))
    x = weather_sales_days.join(
        prev, (F.col("date") == F.col("p_date")) & (F.col("city_name") == F.col("p_city"))
        & (F.col("country_desc") == F.col("p_country")), "left")
    return x.select("date", "city_name", "country_desc", "daily_sales",
                    "prev_temperature_f", "prev_precipitation_in", "prev_max_wind_mph")
