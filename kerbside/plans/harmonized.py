"""Harmonized order lines and loyalty-member metrics.

Join strategy for the order-line view: every lookup keyed by a header column
(truck, franchise via truck, location, loyalty member) is applied to the
headers first, and the lines then meet the enriched headers in a single join on
``order_id``.  The big line table is therefore shuffled once, carrying only its
own narrow columns (the menu, a bounded dimension, is joined after), and the one
lookup that may grow past broadcast size (loyalty members) is joined against
headers rather than against the 2.7x more numerous lines.  Orders without a
member (nearly half of them) are spread over many tasks in that join instead
of landing in one NULL-key partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import to_day
from kerbside.operators.joins import (
    broadcast_bounded, left_join_spread_nulls, numeric_key_equals)
from kerbside.sources.tables import Tables

ORDER_LINE_COLUMNS = [
    "order_id", "truck_id", "order_ts", "order_detail_id", "line_number",
    "truck_brand_name", "menu_type", "primary_city", "region", "country",
    "franchise_flag", "franchise_id", "franchisee_first_name", "franchisee_last_name",
    "location_id", "customer_id", "first_name", "last_name", "e_mail", "phone_number",
    "children_count", "gender", "marital_status", "menu_item_id", "menu_item_name",
    "quantity", "unit_price", "price", "order_amount", "order_tax_amount",
    "order_discount_amount", "order_total"]

MEMBER_COLUMNS = ["first_name", "last_name", "e_mail", "phone_number", "children_count",
                  "gender", "marital_status"]


def enriched_headers(t: Tables, extra_truck_columns: tuple[str, ...] = (),
                     header_filter: Column | None = None,
                     extra_header_columns: tuple[str, ...] = ()) -> DataFrame:
    """Order headers with their truck, franchisee, location and member details.

    Inner joins to truck, franchise and location drop headers lacking any of
    them; the member lookup is a left join.  Repeated keys on either side
    multiply rows, as the join semantics require.
    """
    h = t.order_header if header_filter is None else t.order_header.filter(header_filter)
    h = h.select(
        "order_id", "truck_id", F.col("location_id").alias("header_location_id"),
        F.col("customer_id").alias("header_customer_id"), "order_ts", "order_amount",
        "order_tax_amount", "order_discount_amount", "order_total", *extra_header_columns)
    truck = t.truck.select(
        F.col("truck_id").alias("t_truck_id"), "primary_city", "region", "country",
        "franchise_flag", "franchise_id", *extra_truck_columns)
    franchise = t.franchise.select(
        F.col("franchise_id").alias("f_franchise_id"),
        F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"))
    loc = t.locations.select("location_id")
    loyalty = t.customer_loyalty.select("customer_id", *MEMBER_COLUMNS)
    truck = broadcast_bounded(truck, t.rows("truck"))
    franchise = broadcast_bounded(franchise, t.rows("franchise"))
    loc = broadcast_bounded(loc, t.rows("locations"))
    loyalty = broadcast_bounded(loyalty, t.rows("customer_loyalty"))

    x = h.join(truck, F.col("truck_id") == F.col("t_truck_id"), "inner").drop("t_truck_id")
    x = x.join(franchise, F.col("franchise_id") == F.col("f_franchise_id"), "inner") \
        .drop("f_franchise_id")
    x = x.join(loc, numeric_key_equals(F.col("header_location_id"), F.col("location_id")),
               "inner").drop("header_location_id")
    x = left_join_spread_nulls(
        x.withColumnRenamed("header_customer_id", "customer_key"),
        loyalty.withColumn("customer_key", F.col("customer_id")), "customer_key",
        spread_by=F.col("order_id"))
    return x.drop("customer_key")


def order_lines(t: Tables, extra_truck_columns: tuple[str, ...] = (),
                extra_menu_columns: tuple[str, ...] = (),
                header_filter: Column | None = None,
                extra_header_columns: tuple[str, ...] = (),
                extra_line_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per order line and match combination, 32 columns.

    Lines need a header, a truck, a menu item, a franchisee and a location;
    the loyalty member's details are NULL for non-members.  Extra truck, menu,
    header or line columns (of the very row each line joined) are appended on request.

    ``header_filter`` keeps only lines of headers passing it (for example a
    month of ``order_ts``).  The lines are then also restricted to the order-id
    range of those headers, a filter that loses no line but reaches the line
    scan: order ids rise with time, so Parquet statistics skip the row groups
    of other periods even though lines carry no date.
    """
    detail = t.order_detail
    if header_filter is not None:
        lo, hi = t.order_header.filter(header_filter).agg(
            F.min("order_id"), F.max("order_id")).first()
        detail = (detail.filter(F.col("order_id").between(lo, hi)) if lo is not None
                  else detail.limit(0))
    d = detail.select(
        "order_detail_id", F.col("order_id").alias("d_order_id"), "line_number",
        F.col("menu_item_id").alias("d_menu_item_id"), "quantity", "unit_price", "price",
        *extra_line_columns)
    menu = t.menu.select("menu_item_id", "truck_brand_name", "menu_type", "menu_item_name",
                         *extra_menu_columns)
    menu = broadcast_bounded(menu, t.rows("menu"))
    headers = enriched_headers(t, extra_truck_columns, header_filter, extra_header_columns)
    joined = d.join(headers, F.col("d_order_id") == F.col("order_id"), "inner")
    joined = joined.join(menu, F.col("d_menu_item_id") == F.col("menu_item_id"), "inner")
    return joined.select(*ORDER_LINE_COLUMNS, *extra_truck_columns, *extra_menu_columns,
                         *extra_header_columns, *extra_line_columns)


def analytics_orders(t: Tables) -> DataFrame:
    """Order lines with the calendar date of the order in front."""
    return dated(order_lines(t))


def dated(lines: DataFrame) -> DataFrame:
    return lines.select(to_day(F.col("order_ts")).alias("date"), *ORDER_LINE_COLUMNS)


LOYALTY_GROUP = ["customer_id", "city", "country", "first_name", "last_name",
                 "phone_number", "e_mail"]


def loyalty_metrics(t: Tables) -> DataFrame:
    """Per member version: total of order totals and distinct locations visited.

    Headers are reduced to one row per customer before meeting the member
    table (sum, non-NULL count, location set), so the heavy-tailed order
    frequency of members never reaches the join.  A member version that
    occurs ``k`` times joins each order ``k`` times, hence the ``* k``.
    """
    per_customer = (
        t.order_header.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("order_total_sum"),
             F.array_sort(F.collect_set("location_id")).alias("visited_location_ids_array")))
    versions = t.customer_loyalty.groupBy(*LOYALTY_GROUP).agg(F.count("*").alias("copies"))
    joined = versions.join(per_customer, "customer_id", "inner")
    return joined.select(
        *LOYALTY_GROUP,
        (F.col("order_total_sum") * F.col("copies")).cast("decimal(38,4)").alias("total_sales"),
        F.col("visited_location_ids_array").cast("array<double>")
        .alias("visited_location_ids_array"))


def orphan_order_lines(t: Tables) -> DataFrame:
    """Order lines that the order-line view drops, with the first missing link.

    Per order the header chain is checked once (header, truck, franchisee,
    location), so the line table is joined to one small flag row per order.
    """
    h = t.order_header.select("order_id", "truck_id", "location_id")
    truck = t.truck.select(F.col("truck_id").alias("t_truck_id"), "franchise_id",
                           F.lit(True).alias("truck_ok"))
    franchise = t.franchise.select(F.col("franchise_id").alias("f_franchise_id"),
                                   F.lit(True).alias("franchise_ok")).distinct()
    loc = t.locations.select(F.col("location_id").cast("double").alias("l_location_id"),
                             F.lit(True).alias("location_ok")).distinct()
    truck = broadcast_bounded(truck, t.rows("truck"))
    franchise = broadcast_bounded(franchise, t.rows("franchise"))
    loc = broadcast_bounded(loc, t.rows("locations"))
    chain = (h.join(truck, F.col("truck_id") == F.col("t_truck_id"), "left")
             .join(franchise, F.col("franchise_id") == F.col("f_franchise_id"), "left")
             .join(loc, F.col("location_id") == F.col("l_location_id"), "left"))
    franchise_ok = F.coalesce(F.col("truck_ok") & F.col("franchise_ok"), F.lit(False))
    full_ok = franchise_ok & F.coalesce(F.col("location_ok"), F.lit(False))
    flags = chain.groupBy(F.col("order_id").alias("h_order_id")).agg(
        F.max(F.coalesce(F.col("truck_ok"), F.lit(False))).alias("has_truck"),
        F.max(franchise_ok).alias("has_franchise"),
        F.max(full_ok).alias("has_chain"))
    menu_ids = t.menu.select(F.col("menu_item_id").alias("m_item"),
                             F.lit(True).alias("menu_ok")).distinct()
    menu_ids = broadcast_bounded(menu_ids, t.rows("menu"))
    d = t.order_detail.select("order_detail_id", "order_id", "menu_item_id", "price")
    x = (d.join(flags, F.col("order_id") == F.col("h_order_id"), "left")
         .join(menu_ids, F.col("menu_item_id") == F.col("m_item"), "left"))
    reason = (F.when(F.col("h_order_id").isNull(), "no_header")
              .when(~F.col("has_truck"), "no_truck")
              .when(F.col("menu_ok").isNull(), "no_menu_item")
              .when(~F.col("has_franchise"), "no_franchise")
              .when(~F.col("has_chain"), "no_location"))
    return (x.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_detail_id", "order_id", "menu_item_id", "price", "reason"))
