"""Which menu items are bought together, and what to suggest to members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_bounded, semi_join
from kerbside.sources.tables import Tables

SUGGESTIONS = 5


def pair_counts(sets: DataFrame) -> DataFrame:
    """item_a, item_b and how many of the sets (items, orders) hold both, item_a being the smaller."""
    first = sets.select("items", "orders", F.posexplode("items").alias("at", "item_a"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    return first.select("item_a", F.explode(rest).alias("item_b"), "orders").groupBy("item_a", "item_b").agg(
        F.sum("orders").alias("orders_both"))


def items_bought_together(t: Tables) -> DataFrame:
    """Pairs of items that some order contains together, and how much more often than chance.

    Orders become sets of items, and equal sets are counted before pairs are formed: a set is at most as
    long as the menu, however many lines its order has, and popular sets cost one row.
    """
    sold = t.order_detail.filter("order_id IS NOT NULL").select("order_id", "menu_item_id")
    menu = broadcast_bounded(t.menu.select("menu_item_id").distinct(), t.rows("menu"))
    orders = semi_join(sold, menu, "menu_item_id").groupBy("order_id").agg(
        F.sort_array(F.collect_set("menu_item_id")).alias("items"))
    sets = orders.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    single = sets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    total = sets.agg(F.sum("orders")).first()[0] or 0
    pairs = pair_counts(sets)
    for side in ("a", "b"):
        counts = single.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(broadcast_bounded(counts, t.rows("menu")), f"item_{side}")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def recommend_menu_items(t: Tables, suggestions: int = SUGGESTIONS) -> DataFrame:
    """For every buying member, the menu items not bought yet that fit their purchases best.

    Two items are alike by the cosine of the members who bought them, and an item's score is the sum of its
    likeness to all that the member bought.  Members with equal purchases get equal suggestions, so each set of
    items is scored once.  Items that no one bought along with the member's own aren't suggested; of equal
    scores the smaller menu_item_id comes first.
    """
    members = broadcast_bounded(t.customer_loyalty.select("customer_id").distinct(), t.rows("customer_loyalty"))
    menu = broadcast_bounded(t.menu.select("menu_item_id").distinct(), t.rows("menu"))
    orders = semi_join(t.order_header.select("order_id", "customer_id"), members, "customer_id")
    sold = semi_join(t.order_detail.select("order_id", "menu_item_id"), menu, "menu_item_id")
    bought = orders.join(sold, "order_id").groupBy("customer_id").agg(F.sort_array(F.collect_set("menu_item_id")).alias("items"))
    sets = bought.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))

    buyers = sets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("buyers"))
    pairs = pair_counts(sets)
    for side in ("a", "b"):
        counts = buyers.select(F.col("item").alias(f"item_{side}"), F.col("buyers").alias(f"buyers_{side}"))
        pairs = pairs.join(broadcast_bounded(counts, t.rows("menu")), f"item_{side}")
    pairs = pairs.withColumn("likeness", F.col("orders_both") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b")))
    alike = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("menu_item_id"), "likeness").unionByName(
        pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("menu_item_id"), "likeness"))

    scored = sets.select("items", F.explode("items").alias("item")).join(alike, "item").filter(
        ~F.array_contains("items", F.col("menu_item_id"))).groupBy("items", "menu_item_id").agg(
        F.round(F.sum("likeness"), 9).alias("score"))  # sums in another order must not change ranks
    best = Window.partitionBy("items").orderBy(F.desc("score"), "menu_item_id")
    chosen = scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= suggestions)
    return bought.join(chosen, "items").select("customer_id", "place", "menu_item_id", "score")
