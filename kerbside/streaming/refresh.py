"""Incremental upkeep of the stored weather-and-sales table from the order feeds.

A Structured Streaming query over both feeds calls ``process_batch`` for each
micro-batch.  A batch without header rows runs no refresh: its lines wait
(they are re-read from their files, named in the consumption log, at the next
refresh).  A refresh pairs headers with lines, aggregates the pairs into
per-day weather-and-sales rows and merges them into the store, writing state
``version = batch_id + 1`` from the latest state before it.  A replayed batch
therefore recomputes the same state instead of adding its sales twice.

Two pairing modes:

``batch_local``  pairs only headers and lines pending in the same refresh
                 (lines whose header was consumed earlier are lost), as the
                 scheduled task has always done.
``complete``     counts every (header, line) pair with equal order id once,
                 in the refresh in which its later member arrives, whatever the
                 arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import to_day
from kerbside.operators.joins import broadcast_bounded
from kerbside.plans.store import WeatherSalesStore, merge_weather_sales
from kerbside.plans.weather import WEATHER_SALES_COLUMNS, daily_weather, weather_by_city_day
from kerbside.sources.tables import Tables
from kerbside.streaming.feeds import DETAIL, HEADER, OrderFeeds

PAIR_COLUMNS = ["order_id", "truck_id", "order_ts", "order_detail_id", "menu_item_id",
                "quantity", "price"]


def join_order_deltas(header_changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of inserted header rows and line rows with the same order id."""
    h = header_changes.filter(F.col("action") == "INSERT").select(
        "order_id", "truck_id", "order_ts")
    d = lines.select(F.col("order_id").alias("d_order_id"), "order_detail_id",
                     "menu_item_id", "quantity", "price")
    return h.join(d, F.col("order_id") == F.col("d_order_id"), "inner").select(*PAIR_COLUMNS)


def delta_weather_sales(pairs: DataFrame, t: Tables, country: str, city: str) -> DataFrame:
    """Per-day weather-and-sales rows of one batch of pairs, for one city.

    Pairs are summed per (day, truck city, truck country) first and then meet
    that city-day's weather, whose row count multiplies the sales as a
    row-level join would.  Pairs on days without weather, or with trucks in
    other cities, vanish.
    """
    truck = broadcast_bounded(
        t.truck.select(F.col("truck_id").alias("t_truck_id"), "primary_city", "country"),
        t.rows("truck"))
    sales = (pairs.join(truck, F.col("truck_id") == F.col("t_truck_id"), "inner")
             .groupBy(to_day(F.col("order_ts")).alias("s_date"),
                      F.col("primary_city").alias("s_city"),
                      F.col("country").alias("s_country"))
             .agg(F.sum("price").alias("sales")))
    w = daily_weather(t).filter((F.col("country_desc") == country) & (F.col("city") == city))
    days = weather_by_city_day(w)
    x = days.join(sales, (F.col("date") == F.col("s_date"))
                  & (F.col("city_name") == F.col("s_city"))
                  & (F.col("country_desc") == F.col("s_country")), "inner")
    return x.select("date", "city_name", "country_desc",
                    (F.zeroifnull(F.col("sales")) * F.col("weather_rows"))
                    .cast("decimal(38,4)").alias("daily_sales"),
                    *WEATHER_SALES_COLUMNS[4:])


def within_ids(big: DataFrame, small: DataFrame) -> DataFrame:
    """``big`` restricted to the order-id range of ``small`` (a pushed-down range).

    Only the two bounds reach the driver.  An empty ``small`` leaves nothing.
    """
    lo, hi = small.agg(F.min("order_id"), F.max("order_id")).first()
    if lo is None:
        return big.limit(0)
    return big.filter(F.col("order_id").between(lo, hi))


def _as_inserts(headers: DataFrame) -> DataFrame:
    return headers.withColumn("action", F.lit("INSERT")).withColumn("is_update", F.lit(False))


class WeatherSalesRefresh:
    """The refresh job: feeds in, versioned weather-and-sales store out."""

    def __init__(self, feeds: OrderFeeds, store: WeatherSalesStore, t: Tables, country: str,
                 city: str, mode: str = "batch_local",
                 clock: Callable[[], dt.datetime] | None = None):
        if mode not in ("batch_local", "complete"):
            raise ValueError("mode must be 'batch_local' or 'complete'")
        self.feeds = feeds
        self.store = store
        self.t = t
        self.country = country
        self.city = city
        self.mode = mode
        self.clock = clock or (lambda: dt.datetime.now().replace(tzinfo=None))

    def pairs(self, batch_id: int, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Pairs counted by the refresh of micro-batch ``batch_id``."""
        last = self.feeds.last_refresh(before=batch_id)
        first_waiting = None if last is None else last + 1
        waiting = self.feeds.read_files(
            DETAIL, self.feeds.files_consumed(first_waiting, batch_id - 1, DETAIL))
        new_lines = lines.unionByName(waiting)
        if self.mode == "batch_local":
            return join_order_deltas(_as_inserts(headers), new_lines)
        # complete: new headers with every line known so far, plus every earlier
        # header with the lines that arrived since the last refresh.  Each big side
        # is first narrowed to the order-id range of the small side; ids rise with
        # time, so Parquet statistics skip the files of older orders.
        all_lines = self.feeds.base_table(DETAIL).unionByName(self.feeds.read_files(
            DETAIL, self.feeds.files_consumed(None, batch_id - 1, DETAIL))).unionByName(lines)
        old_headers = self.feeds.base_table(HEADER).unionByName(self.feeds.read_files(
            HEADER, self.feeds.files_consumed(None, batch_id - 1, HEADER)))
        return join_order_deltas(_as_inserts(headers), within_ids(all_lines, headers)) \
            .unionByName(join_order_deltas(_as_inserts(within_ids(old_headers, new_lines)),
                                           new_lines))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            headers = batch.filter(F.col("side") == HEADER).select("h.*")
            lines = batch.filter(F.col("side") == DETAIL).select("d.*")
            has_headers = len(headers.limit(1).collect()) > 0
            if has_headers:
                pairs = self.pairs(batch_id, headers, lines)
                delta = delta_weather_sales(pairs, self.t, self.country, self.city)
                base_version = self.store.latest_version(below=batch_id + 1)
                merged = merge_weather_sales(self.store.read(base_version), delta, self.clock())
                self.store.write(merged, batch_id + 1)
            self.feeds.record_consumed(batch_id, batch.select("side", "file_path"), has_headers)
        finally:
            batch.unpersist()

    def start(self, trigger: dict | None = None, query_name: str | None = None):
        """Start the streaming query; ``trigger`` as for ``DataStreamWriter.trigger``.

        ``{"availableNow": True}`` runs one refresh over everything pending and
        stops; ``{"processingTime": "5 minutes"}`` is the scheduled form.
        """
        writer = (self.feeds.stream().writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.feeds.checkpoint)
                  .trigger(**(trigger or {"availableNow": True})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def run_once(self) -> DataFrame:
        """Refresh from everything pending now, then return the stored table."""
        query = self.start({"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.store.read()

