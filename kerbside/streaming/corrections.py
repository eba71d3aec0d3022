"""Upkeep of the stored weather-and-sales table when orders are deleted, repriced or moved.

A refresh takes the order changes since the last one and turns them into signed order lines: changed
headers meet the lines as they are now, unchanged headers meet the changed lines.  What a line took part in
before counts against its old day, what it takes part in now counts for its new day, so the sums per
city-day stay those of a fresh computation.  Headers of other days and cities than the stored ones are left out
first, and then lines of other orders, so little of the big tables is ever shuffled.

The stored state also keeps each day's exact sales and its number of weather rows, since sums of rounded
sales would drift.  Its version is the last change batch that it includes: a refresh without new changes
finds nothing to do, and a repeated one writes the same state from the same predecessor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import day_range, ntz, to_day
from kerbside.operators.joins import broadcast_bounded, semi_join
from kerbside.plans.harmonized import order_lines
from kerbside.plans.store import STORED_COLUMNS, WeatherSalesStore, computed_unique, to_stored
from kerbside.plans.weather import daily_weather, weather_by_city_day, weather_sales
from kerbside.schemas import WEATHER_SALES_DDL
from kerbside.session import work_root
from kerbside.sources.tables import Tables
from kerbside.streaming.changelog import Narrowing, OrderChanges
from kerbside.streaming.feeds import DETAIL, HEADER

LEDGER_DDL = WEATHER_SALES_DDL + ", weather_rows bigint, exact_sales decimal(38,4)"
DAY = ["date", "city_name", "country_desc"]


def signed_lines(t: Tables, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines of counted header and line rows; ``change`` is the product of the two counts."""
    joined = order_lines(
        t.with_frames(order_header=headers.withColumnRenamed("change", "header_change"),
                      order_detail=lines.withColumnRenamed("change", "line_change")),
        extra_header_columns=("header_change",), extra_line_columns=("line_change",))
    return joined.select(
        to_day(F.col("order_ts")).alias("s_date"), F.col("primary_city").alias("s_city"),
        F.col("country").alias("s_country"), "order_id", "order_detail_id", "price",
        (F.col("header_change") * F.col("line_change")).alias("change"))


class WeatherSalesCorrections:
    """The stored table of one city's month, kept right under any change of the order tables."""

    def __init__(self, log: OrderChanges, path: str, t: Tables):
        self.log = log
        self.t = t
        self.store = WeatherSalesStore(log.spark, path, LEDGER_DDL)

    def seed(self, country: str, city: str, month: str, now: dt.datetime) -> DataFrame:
        """Fill the table from the order tables as they are now."""
        at = self.log.last_batch()
        t = self.t.with_frames(order_header=self.log.rows(HEADER, at), order_detail=self.log.rows(DETAIL, at))
        exact = weather_sales(t, country, city, month, sales_mode="fanout")
        days = weather_by_city_day(daily_weather(t)).select(*[F.col(c).alias(f"w_{c}") for c in DAY], "weather_rows")
        same_day = [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in DAY]
        rows = to_stored(exact, now).join(exact.select(
            *[F.col(c).alias(f"w_{c}") for c in DAY], F.col("daily_sales").alias("exact_sales")), same_day).drop(
            *[f"w_{c}" for c in DAY]).join(days, same_day).select(*STORED_COLUMNS, "weather_rows", "exact_sales")
        self.store.write(computed_unique(rows), at)
        return self.read()

    def read(self) -> DataFrame:
        return self.store.read().select(*STORED_COLUMNS)

    def _headers_of(self, days: DataFrame) -> Narrowing:
        """Keeps the headers stamped within the stored days, of trucks in the stored cities."""
        first, last = days.agg(F.min("date"), F.max("date")).first()
        cities = days.select(F.col("city_name").alias("primary_city"), F.col("country_desc").alias("country")).distinct()
        trucks = semi_join(self.t.truck, F.broadcast(cities), ["primary_city", "country"]).select("truck_id").distinct()
        trucks = broadcast_bounded(trucks, self.t.rows("truck"))

        def narrow(headers: DataFrame) -> DataFrame:
            if first is None:
                return headers.limit(0)
            return semi_join(headers.filter(day_range(F.col("order_ts"), first, last, timestamp=True)), trucks, "truck_id")
        return narrow

    def changed_days(self, after: int, upto: int) -> DataFrame:
        """Per stored city-day with changed order lines: by how much its sales changed."""
        work_root(self.log.spark)
        stored = self._headers_of(self.store.read(after))
        headers = self.log.changes(HEADER, after, upto, stored).checkpoint()
        headers_before = self.log.counted_rows(HEADER, after, stored).checkpoint()

        def lines_of(orders: DataFrame) -> Narrowing:
            ids = broadcast_bounded(orders.select("order_id").distinct(), orders.count())
            return lambda lines: semi_join(lines, ids, "order_id")
        lines_now = self.log.counted_rows(DETAIL, upto, lines_of(headers))
        lines = self.log.changes(DETAIL, after, upto, lines_of(headers_before))
        signed = signed_lines(self.t, headers, lines_now).unionByName(signed_lines(self.t, headers_before, lines))
        line = [c for c in signed.columns if c != "change"]
        net = signed.groupBy(*line).agg(F.sum("change").alias("change")).filter(F.col("change") != 0)
        return net.groupBy("s_date", "s_city", "s_country").agg(
            F.zeroifnull(F.sum(F.col("price") * F.col("change"))).cast("decimal(38,4)").alias("more"))

    def refresh(self, now: dt.datetime) -> DataFrame:
        """Bring the table up to the last change batch; days whose lines changed are stamped ``now``."""
        done, last = self.store.latest_version(), self.log.last_batch()
        if done is None:
            raise RuntimeError("seed the table first")
        if last > done:
            days = self.store.read(done).join(
                self.changed_days(done, last), (F.col("date") == F.col("s_date"))
                & (F.col("city_name") == F.col("s_city")) & (F.col("country_desc") == F.col("s_country")), "left")
            exact = F.col("exact_sales") + F.zeroifnull(F.col("more") * F.col("weather_rows"))
            days = days.withColumn("exact_sales", exact.cast("decimal(38,4)")).withColumn(
                "daily_sales", F.round("exact_sales", 2).cast("decimal(38,2)")).withColumn(
                "last_updated", F.when(F.col("more").isNotNull(), ntz(now)).otherwise(F.col("last_updated")))
            self.store.write(days, last)
        return self.read()
