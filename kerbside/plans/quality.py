"""Data-quality checks on the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_bounded, left_join_spread_nulls
from kerbside.sources.json_text import json_value
from kerbside.sources.tables import TABLE_NAMES, Tables


def repeated_raw_rows(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats and first-column keys with versions.

    Rows are counted per distinct row, then per first-column value, then
    totalled: three aggregations that each shrink the data before a shuffle.
    """
    parts = []
    for name in tables:
        df = t.get(name)
        key = df.columns[0]
        per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_version.groupBy(key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        totals = per_key.agg(
            F.zeroifnull(F.sum("rows")).cast("bigint").alias("total_rows"),
            F.zeroifnull(F.sum("versions")).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("versions") > 1), 1))
            .alias("repeated_keys"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


def dedup_order_detail(t: Tables) -> DataFrame:
    """One row per distinct order line row."""
    return t.order_detail.distinct()


def order_amount_reconciliation(t: Tables) -> DataFrame:
    """Orders whose stated amount is NULL or differs from the sum of their line prices.

    Both tables are hash-partitioned by ``order_id`` once; that partitioning
    already satisfies the de-duplication, the per-order sums and the join, so
    no further shuffle follows.  Order ids are never hot (an order has a
    handful of lines), so the partitioning stays balanced.
    """
    headers = (t.order_header.filter(F.col("order_id").isNotNull())
               .repartition("order_id").distinct()
               .select("order_id", "order_amount").distinct())
    lines = (t.order_detail.filter(F.col("order_id").isNotNull())
             .repartition("order_id").distinct())
    per_order = lines.groupBy(F.col("order_id").alias("l_order_id")).agg(
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"))
    x = headers.join(per_order, F.col("order_id") == F.col("l_order_id"), "left")
    line_total = F.zeroifnull(F.col("price_sum")).cast("decimal(38,4)")
    x = x.select("order_id", "order_amount", line_total.alias("line_total"),
                 F.zeroifnull(F.col("lines")).alias("lines"),
                 F.zeroifnull(F.col("null_prices")).alias("null_prices"))
    x = x.filter(F.col("order_amount").isNull() | (F.col("order_amount") != F.col("line_total")))
    return x.select("order_id", "order_amount", "line_total",
                    (F.col("order_amount") - F.col("line_total")).cast("decimal(38,4)")
                    .alias("difference"), "lines", "null_prices")


# Letters whose Unicode case folding is longer than one letter (ß, ligatures), or differs from lower case (ς).
LETTERS = [chr(code) for code in range(0x20000)]
LONG_FOLDS = {c: c.casefold() for c in LETTERS if len(c.casefold()) > 1}
OTHER_FOLDS = {c: c.casefold() for c in LETTERS if len(c.casefold()) == 1 and c.casefold() != c.lower()}


def _fold(c):
    """Trim Unicode white space and fold case as Unicode's default folding does."""
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    folds = F.create_map(*[F.lit(text) for pair in LONG_FOLDS.items() for text in pair])
    spelled = F.array_join(F.transform(
        F.split(trimmed, ""), lambda letter: F.coalesce(F.try_element_at(folds, letter), letter)), "")
    return F.translate(F.lower(spelled), "".join(OTHER_FOLDS), "".join(OTHER_FOLDS.values()))


def unmatched_truck_cities(t: Tables) -> DataFrame:
    """Trucks whose (country, city) spelling matches no served city exactly."""
    served = t.country.select(F.col("country").alias("c_country"),
                              F.col("city").alias("c_city")).distinct()
    trucks = t.truck.select("truck_id", "country", "primary_city")
    served = broadcast_bounded(served, t.rows("country"))
    unmatched = trucks.join(served, (F.col("country") == F.col("c_country"))
                            & (F.col("primary_city") == F.col("c_city")), "left_anti")
    folded = served.select(_fold(F.col("c_country")).alias("f_country"),
                           _fold(F.col("c_city")).alias("f_city"),
                           F.lit(True).alias("near")).distinct()
    folded = broadcast_bounded(folded, t.rows("country"))
    x = unmatched.join(folded, (_fold(F.col("country")) == F.col("f_country"))
                       & (_fold(F.col("primary_city")) == F.col("f_city")), "left")
    return x.select("truck_id", "country", "primary_city",
                    F.coalesce(F.col("near"), F.lit(False)).alias("near_match"))


VALIDATION_CHECKS = [
    "header_repeated_rows", "detail_repeated_rows", "header_unknown_truck",
    "header_null_location", "header_unknown_location", "header_unknown_member",
    "header_bad_currency", "detail_unknown_order", "detail_null_menu_item",
    "detail_unknown_menu_item", "detail_null_price", "detail_price_mismatch"]


def validate_raw_orders(t: Tables) -> DataFrame:
    """Counts of each defect kind in the raw order tables; all checks always present.

    Each order table is hash-partitioned by ``order_id`` once and reduced to
    its distinct rows with a copy count.  That one shuffle serves all counts of
    the table; the known order ids for the lines come from a second scan that
    reads only the id column.  Lookups of trucks, locations, members
    and menu items are joins against distinct key sets, and every count is a
    sum of copies, so rows count as stored.
    """
    h = t.order_header
    d = t.order_detail
    hv = h.repartition("order_id").groupBy(*h.columns).agg(F.count(F.lit(1)).alias("copies"))
    dv = d.repartition("order_id").groupBy(*d.columns).agg(F.count(F.lit(1)).alias("copies"))

    def n(cond):
        return F.zeroifnull(F.sum(F.when(cond, F.col("copies"))))

    repeated = F.zeroifnull(F.sum("copies")) - F.count(F.lit(1))
    truck_ids = broadcast_bounded(t.truck.select(
        F.col("truck_id").alias("k_truck"), F.lit(True).alias("truck_known")).distinct(),
        t.rows("truck"))
    loc_ids = broadcast_bounded(t.locations.select(
        F.col("location_id").cast("double").alias("k_loc"),
        F.lit(True).alias("loc_known")).distinct(), t.rows("locations"))
    member_ids = broadcast_bounded(t.customer_loyalty.select(
        F.col("customer_id").alias("k_member"), F.lit(True).alias("member_known")).distinct(),
        t.rows("customer_loyalty"))
    hx = (hv.join(truck_ids, F.col("truck_id") == F.col("k_truck"), "left")
          .join(loc_ids, F.col("location_id") == F.col("k_loc"), "left"))
    hx = left_join_spread_nulls(hx.withColumn("member_key", F.col("customer_id")), member_ids,
                                "member_key", spread_by=F.col("order_id"),
                                right_key="k_member")
    good_currency = F.coalesce(F.col("order_currency").rlike("^[A-Z]{3}$"), F.lit(False))
    h_counts = hx.agg(
        repeated.alias("header_repeated_rows"),
        n(F.col("truck_known").isNull()).alias("header_unknown_truck"),
        n(F.col("location_id").isNull()).alias("header_null_location"),
        n(F.col("location_id").isNotNull() & F.col("loc_known").isNull())
        .alias("header_unknown_location"),
        n(F.col("customer_id").isNotNull() & F.col("member_known").isNull())
        .alias("header_unknown_member"),
        n(~good_currency).alias("header_bad_currency"))
    order_ids = h.select(F.col("order_id").alias("k_order"),
                          F.lit(True).alias("order_known")).distinct()
    menu_ids = broadcast_bounded(t.menu.select(
        F.col("menu_item_id").alias("k_item"), F.lit(True).alias("item_known")).distinct(),
        t.rows("menu"))
    dx = (dv.join(order_ids, F.col("order_id") == F.col("k_order"), "left")
          .join(menu_ids, F.col("menu_item_id") == F.col("k_item"), "left"))
    mismatch = (F.col("price").isNotNull() & F.col("unit_price").isNotNull()
                & F.col("quantity").isNotNull()
                & (F.col("price") != F.col("unit_price") * F.col("quantity")))
    d_counts = dx.agg(
        repeated.alias("detail_repeated_rows"),
        n(F.col("order_known").isNull()).alias("detail_unknown_order"),
        n(F.col("menu_item_id").isNull()).alias("detail_null_menu_item"),
        n(F.col("menu_item_id").isNotNull() & F.col("item_known").isNull())
        .alias("detail_unknown_menu_item"),
        n(F.col("price").isNull()).alias("detail_null_price"),
        n(mismatch).alias("detail_price_mismatch"))
    long = (h_counts.unpivot([], h_counts.columns, "check", "violations")
            .unionByName(d_counts.unpivot([], d_counts.columns, "check", "violations")))
    return long.select("check", F.col("violations").cast("bigint"))


def parse_menu_health_metrics(t: Tables) -> DataFrame:
    """Each menu row's health-metrics text as a semi-structured value, with a validity flag."""
    text = F.col("menu_item_health_metrics_obj")
    value, valid = json_value(text)
    return t.menu.select(
        "menu_item_id", value.alias("health_metrics"),
        F.when(text.isNotNull(), valid).alias("is_valid"))
