"""Units sold per ingredient, for purchasing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.plans.harmonized import order_lines
from kerbside.sources.json_text import json_value
from kerbside.sources.tables import Tables


def listed_ingredients(text: Column) -> Column:
    """The distinct ingredients that a menu item's health metrics list, empty if there are none.

    They are the strings in ``ingredients`` of every object in the array ``health``.
    """
    def elements(value: Column, path: str) -> Column:
        return F.coalesce(F.try_variant_get(value, path, "array<variant>"), F.array().cast("array<variant>"))
    found = F.flatten(F.transform(elements(json_value(text)[0], "$.health"), lambda entry: elements(entry, "$.ingredients")))
    strings = F.filter(found, lambda v: F.schema_of_variant(v) == "STRING")
    return F.array_sort(F.array_distinct(F.transform(strings, lambda v: F.try_variant_get(v, "$", "string"))))


def ingredient_demand(t: Tables) -> DataFrame:
    """Units and menu items sold per city, month and ingredient.

    Texts are read once for each menu row, and lines are summed per menu item before they spread over its
    ingredients.  Lines without a known ingredient count under a NULL one.
    """
    menu = t.menu.withColumn("ingredients", listed_ingredients(F.col("menu_item_health_metrics_obj")))
    lines = order_lines(t.with_frames(menu=menu), extra_menu_columns=("ingredients",))
    place = ["country", "primary_city", "month"]
    sold = lines.withColumn("month", F.date_format("order_ts", "yyyy-MM")).groupBy(
        *place, "menu_item_id", "ingredients").agg(F.sum("quantity").alias("units"))
    return sold.withColumn("ingredient", F.explode_outer("ingredients")).groupBy(*place, "ingredient").agg(
        F.zeroifnull(F.sum("units")).cast("bigint").alias("units"), F.count_distinct("menu_item_id").alias("items"))
