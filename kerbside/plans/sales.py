"""Sales analytics over the order-line view.

Every figure here is a grouped sum or count; Spark aggregates each task's rows
before the shuffle, so a hot key (the busiest city, the drink sold by every
truck) costs one partial row per task.  Rankings and month-to-month changes
are windows over the already aggregated rows, whose partitions hold one city's
items, locations or months, never its raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import date_spine, day_range, month_label, parse_day, to_day
from kerbside.operators.joins import broadcast_bounded
from kerbside.operators.rows import asc, desc
from kerbside.plans.harmonized import order_lines
from kerbside.sources.tables import Tables

DATA_START = dt.date(2021, 1, 1)
DATA_END = dt.date(2022, 12, 31)


def _sum0(c: str):
    return F.zeroifnull(F.sum(c))


def city_daily_sales(t: Tables, country: str, city: str, start: str | dt.date,
                     days: int) -> DataFrame:
    """Sales of one city for each of ``days`` days from ``start``, zero when idle.

    Sales are reduced to one row per day before they meet the calendar, so
    the left join from the calendar is tiny whatever the order volume.
    """
    first = parse_day(start)
    last = first + dt.timedelta(days=days - 1)
    lines = order_lines(t, header_filter=day_range(F.col("order_ts"), first, last,
                                                   timestamp=True)).filter(
        (F.col("country") == country) & (F.col("primary_city") == city))
    per_day = lines.groupBy(to_day(F.col("order_ts")).alias("s_date")).agg(
        F.sum("price").alias("sales"))
    spine = date_spine(t.spark, first, days)
    return (spine.join(per_day, F.col("date") == F.col("s_date"), "left")
            .select("date", F.zeroifnull(F.col("sales")).cast("decimal(38,4)")
                    .alias("daily_sales"))
            .orderBy(*asc("date")))


def city_calendar(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Every (country, city) of the served-city table with every day first..last.

    Generated per city with ``sequence``; the city list is a small dimension.
    """
    cities = t.country.select("country", "city").distinct()
    return cities.select("country", "city", F.explode(
        F.sequence(F.lit(first), F.lit(last))).alias("date"))


def _city_day_sales(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    lines = order_lines(t).filter(day_range(F.col("order_ts"), first, last, timestamp=True))
    return lines.groupBy(F.col("country").alias("s_country"),
                         F.col("primary_city").alias("s_city"),
                         to_day(F.col("order_ts")).alias("s_date")).agg(
        F.sum("price").alias("sales"))


def _on_city_day():
    return ((F.col("country") == F.col("s_country")) & (F.col("city") == F.col("s_city"))
            & (F.col("date") == F.col("s_date")))


def zero_sales_days(t: Tables, start: str | dt.date = DATA_START,
                    end: str | dt.date = DATA_END) -> DataFrame:
    """Per served city, the days of start..end without any order line."""
    first, last = parse_day(start), parse_day(end)
    grid = city_calendar(t, first, last)
    sold = _city_day_sales(t, first, last).select("s_country", "s_city", "s_date")
    return (grid.join(sold, _on_city_day(), "left_anti")
            .orderBy(*asc("country", "city", "date")))


def dense_city_daily_sales(t: Tables, start: str | dt.date = DATA_START,
                           end: str | dt.date = DATA_END) -> DataFrame:
    """Gap-free daily sales of every served city, zero on days without sales."""
    first, last = parse_day(start), parse_day(end)
    grid = city_calendar(t, first, last)
    sales = _city_day_sales(t, first, last)
    return (grid.join(sales, _on_city_day(), "left")
            .select("country", "city", "date",
                    F.zeroifnull(F.col("sales")).cast("decimal(38,4)").alias("daily_sales"))
            .orderBy(*asc("country", "city", "date")))


def monthly_city_sales(t: Tables) -> DataFrame:
    lines = order_lines(t)
    return (lines.groupBy("country", "primary_city",
                          month_label(F.col("order_ts")).alias("month"))
            .agg(_sum0("price").cast("decimal(38,4)").alias("sales"),
                 F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def brand_daily_sales(t: Tables) -> DataFrame:
    lines = order_lines(t)
    return (lines.groupBy("truck_brand_name", to_day(F.col("order_ts")).alias("date"))
            .agg(_sum0("price").cast("decimal(38,4)").alias("sales"),
                 F.zeroifnull(F.sum(F.col("quantity").cast("bigint"))).alias("units")))


def _ranked(df: DataFrame, partition: list[str], order, k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_menu_items_by_city(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest revenue per city (ties: smaller id).

    Lines are summed per name first: the smallest of several texts needs sorted rows, which are few then.
    """
    item = ["country", "primary_city", "menu_item_id"]
    per_name = order_lines(t).groupBy(*item, "menu_item_name").agg(F.sum("price").alias("price"))
    per_item = per_name.groupBy(*item).agg(
        _sum0("price").cast("decimal(38,4)").alias("revenue"),
        F.min("menu_item_name").alias("menu_item_name"))
    ranked = _ranked(per_item, ["country", "primary_city"],
                     [*desc("revenue"), *asc("menu_item_id")], k)
    return ranked.select("country", "primary_city", F.col("rank").cast("int"),
                         "menu_item_id", "menu_item_name", "revenue")


def menu_item_margin(t: Tables) -> DataFrame:
    """Units, revenue, cost of goods and margin per menu item sold."""
    lines = order_lines(t, extra_menu_columns=("cost_of_goods_usd",))
    valid = (F.col("quantity").isNotNull() & F.col("price").isNotNull()
             & F.col("cost_of_goods_usd").isNotNull())

    def vsum(c):
        return F.zeroifnull(F.sum(F.when(valid, c)))
    per_item = lines.groupBy("menu_item_id").agg(
        vsum(F.col("quantity").cast("bigint")).alias("units"),
        vsum(F.col("price")).cast("decimal(38,4)").alias("revenue"),
        vsum(F.col("quantity") * F.col("cost_of_goods_usd")).cast("decimal(38,4)")
        .alias("cost"))
    return per_item.withColumn(
        "margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))


def franchise_sales(t: Tables) -> DataFrame:
    """Sales, orders and trucks per franchisee; lines are reduced to one row per order first.

    A franchisee with several names has every line under each of them, so each name has all its orders and trucks.
    """
    group = ["franchise_id", "franchise_flag"]
    named = [*group, "franchisee_first_name", "franchisee_last_name"]
    orders = order_lines(t).groupBy(*named, "truck_id", "order_id").agg(F.sum("price").alias("price"))
    per_name = orders.groupBy(*named).agg(
        F.sum("price").alias("price"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("truck_id").alias("trucks"))
    return per_name.groupBy(*group).agg(
        F.min("franchisee_first_name").alias("franchisee_first_name"),
        F.min("franchisee_last_name").alias("franchisee_last_name"),
        _sum0("price").cast("decimal(38,4)").alias("sales"),
        F.max("orders").alias("orders"),
        F.max("trucks").alias("trucks"))


def member_share_of_sales(t: Tables) -> DataFrame:
    lines = order_lines(t)
    agg = lines.groupBy("country", "primary_city",
                        month_label(F.col("order_ts")).alias("month")).agg(
        _sum0("price").cast("decimal(38,4)").alias("total_sales"),
        F.zeroifnull(F.sum(F.when(F.col("customer_id").isNotNull(), F.col("price"))))
        .cast("decimal(38,4)").alias("member_sales"))
    share = F.when(F.col("total_sales") != 0,
                   F.col("member_sales").cast("double") / F.col("total_sales").cast("double"))
    return agg.withColumn("member_share", share)


def truck_utilization(t: Tables) -> DataFrame:
    """Active days, orders and sales per truck; lines are reduced to one row per order first."""
    orders = order_lines(t).groupBy("truck_id", to_day(F.col("order_ts")).alias("day"), "order_id").agg(
        F.sum("price").alias("price"))
    agg = orders.groupBy("truck_id").agg(
        F.countDistinct("day").alias("active_days"),
        F.countDistinct("order_id").alias("orders"),
        _sum0("price").cast("decimal(38,4)").alias("sales"))
    return agg.withColumn(
        "sales_per_day", F.when(F.col("active_days") > 0, F.col("sales").cast("double")
                                / F.col("active_days").cast("double")))


def ev_fleet_sales(t: Tables) -> DataFrame:
    """Monthly sales of electric and fuel trucks per city.

    Each line counts once for every row of its truck.  Lines are summed per truck and month first, so
    only those few rows meet the truck table.
    """
    place = ["country", "primary_city"]
    sold = order_lines(t).groupBy(*place, "truck_id", month_label(F.col("order_ts")).alias("month")).agg(
        F.sum("price").alias("price"))
    flags = broadcast_bounded(t.truck.select("truck_id", "ev_flag"), t.rows("truck"))
    return sold.join(flags, "truck_id").groupBy(*place, "ev_flag", "month").agg(
        _sum0("price").cast("decimal(38,4)").alias("sales"),
        F.countDistinct("truck_id").alias("trucks"))


def month_over_month_city_sales(t: Tables) -> DataFrame:
    """Monthly sales per city over its full month range, with the change from the prior month."""
    lines = order_lines(t)
    monthly = lines.filter(F.col("order_ts").isNotNull()).groupBy(
        "country", "primary_city", F.trunc(F.col("order_ts").cast("date"), "month").alias("sold")).agg(
        F.sum("price").alias("sales_raw"))
    w = Window.partitionBy("country", "primary_city")
    # Each month with sales also stands for the empty months up to the next one.
    last = F.coalesce(F.add_months(F.lead("sold").over(w.orderBy("sold")), -1), F.col("sold"))
    x = monthly.withColumn("last", last).select(
        "country", "primary_city", "sold", "sales_raw",
        F.explode(F.sequence("sold", "last", F.expr("interval 1 month"))).alias("m"))
    sales = F.zeroifnull(F.when(F.col("m") == F.col("sold"), F.col("sales_raw")))
    x = x.select("country", "primary_city", "m", sales.cast("decimal(38,4)").alias("sales"))
    x = x.withColumn("prev_sales", F.lag("sales").over(w.orderBy("m")))
    change = F.when(F.col("prev_sales") != 0,
                    (F.col("sales").cast("double") - F.col("prev_sales").cast("double"))
                    / F.col("prev_sales").cast("double") * 100.0)
    return x.select("country", "primary_city", month_label(F.col("m")).alias("month"),
                    "sales", "prev_sales", change.alias("change_pct"))


def location_sales_ranking(t: Tables, k: int = 5) -> DataFrame:
    per_loc = order_lines(t).groupBy("country", "primary_city", "location_id").agg(
        _sum0("price").cast("decimal(38,4)").alias("sales"))
    ranked = _ranked(per_loc, ["country", "primary_city"],
                     [*desc("sales"), *asc("location_id")], k)
    return ranked.select("country", "primary_city", F.col("rank").cast("int"),
                         "location_id", "sales")


def order_size_distribution(t: Tables) -> DataFrame:
    """Number of orders per city by count of distinct lines in the order."""
    per_order = order_lines(t).groupBy("country", "primary_city", "order_id").agg(
        F.countDistinct("order_detail_id").alias("lines"))
    return (per_order.filter(F.col("lines") >= 1)
            .groupBy("country", "primary_city", "lines")
            .agg(F.count(F.lit(1)).alias("orders")))


def channel_mix(t: Tables) -> DataFrame:
    """Orders and sales per order channel and month over distinct header rows."""
    h = t.order_header.distinct()
    return h.groupBy("order_channel", month_label(F.col("order_ts")).alias("month")).agg(
        F.countDistinct("order_id").alias("orders"),
        _sum0("order_total").cast("decimal(38,4)").alias("sales"))


def shift_sales(t: Tables) -> DataFrame:
    """Orders and takings per truck shift over distinct header rows."""
    h = t.order_header.filter(F.col("shift_id").isNotNull()).distinct()
    return h.groupBy("shift_id", "truck_id").agg(
        F.min(to_day(F.col("order_ts"))).alias("shift_date"),
        F.min("shift_start_time").alias("shift_start_time"),
        F.min("shift_end_time").alias("shift_end_time"),
        F.countDistinct("order_id").alias("orders"),
        _sum0("order_amount").cast("decimal(38,4)").alias("amount"))
