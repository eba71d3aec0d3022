"""Simulated order arrivals: copy existing orders under new ids, and remove them again.

Parents are picked once, in key order, and both the header copies and the
line copies are derived from that one pick through a semi-join, so every
copied line keeps its copied order.  Ids that would collide with stored ids
refuse the whole clone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import ntz
from kerbside.operators.joins import anti_join, semi_join
from kerbside.operators.rows import asc, delete_where, top_k


class IdCollision(RuntimeError):
    """A cloned id already exists in the target table."""


def pick_parent_orders(header: DataFrame, n: int, offset: int) -> DataFrame:
    """The ``n`` smallest distinct order ids below ``offset``."""
    ids = header.filter(F.col("order_id") < offset).select("order_id").distinct()
    return top_k(ids, asc("order_id"), n)


def cloned_rows(header: DataFrame, detail: DataFrame, n: int, offset: int,
                now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Header and line copies of the ``n`` parent orders, re-keyed by ``offset``."""
    parents = F.broadcast(pick_parent_orders(header, n, offset))
    new_headers = semi_join(header, parents, "order_id").select(*[
        (F.col("order_id") + F.lit(offset)).alias("order_id") if c == "order_id"
        else ntz(now).alias("order_ts") if c == "order_ts"
        else F.col(c) for c in header.columns])
    new_lines = semi_join(detail, parents, "order_id").select(*[
        (F.col(c) + F.lit(offset)).alias(c) if c in ("order_id", "order_detail_id")
        else F.col(c) for c in detail.columns])
    return new_headers, new_lines


def check_no_collision(existing: DataFrame, new_rows: DataFrame, key: str,
                       lowest: int | None = None) -> None:
    """Raise when any of ``new_rows``' keys is already in ``existing``.

    ``lowest`` (the clone offset) bounds the new keys from below; as a pushed
    filter it lets the scan of ``existing`` skip everything under it.
    """
    if lowest is not None:
        existing = existing.filter(F.col(key) >= lowest)
    clash = existing.select(key).join(new_rows.select(key).distinct(), key, "left_semi") \
        .limit(1).collect()
    if clash:
        raise IdCollision(f"{key} {clash[0][0]} already exists")


def purge_simulated(header: DataFrame, detail: DataFrame,
                    offset: int) -> tuple[DataFrame, DataFrame]:
    """Tables without rows at or above ``offset`` (headers by order id, lines by line id)."""
    return (delete_where(header, F.col("order_id") >= offset),
            delete_where(detail, F.col("order_detail_id") >= offset))


def simulated_remaining(header: DataFrame, detail: DataFrame, offset: int) -> DataFrame:
    """Audit: rows still at or above ``offset`` per table."""
    h = header.agg(F.count(F.when(F.col("order_id") >= offset, 1))
                   .alias("simulated_records_remaining")) \
        .select(F.lit("order_header").alias("table_name"), "simulated_records_remaining")
    d = detail.agg(F.count(F.when(F.col("order_detail_id") >= offset, 1))
                   .alias("simulated_records_remaining")) \
        .select(F.lit("order_detail").alias("table_name"), "simulated_records_remaining")
    return h.unionByName(d)


def orphaned_clone_lines(header: DataFrame, detail: DataFrame, offset: int) -> DataFrame:
    """Lines at or above ``offset`` whose order id matches no header."""
    lines = detail.filter(F.col("order_detail_id") >= offset)
    ids = header.select(F.col("order_id").alias("h_order_id"))
    return (anti_join(lines, ids, F.col("order_id") == F.col("h_order_id"))
            .select("order_detail_id", "order_id", "menu_item_id", "price"))
