"""Loyalty-member analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import month_label, to_day
from kerbside.operators.joins import broadcast_bounded
from kerbside.operators.ranks import score, score_bounds
from kerbside.plans.harmonized import order_lines
from kerbside.session import work_root
from kerbside.sources.tables import Tables


def _member_headers(t: Tables) -> DataFrame:
    """Distinct header rows that carry a member's id."""
    ids = broadcast_bounded(t.customer_loyalty.select("customer_id").distinct(),
                            t.rows("customer_loyalty"))
    h = t.order_header.filter(F.col("customer_id").isNotNull())
    return h.join(ids, "customer_id", "left_semi").distinct()


def customer_order_history(t: Tables) -> DataFrame:
    """First and last order day, order count and spend per member."""
    return _member_headers(t).groupBy("customer_id").agg(
        F.min(to_day(F.col("order_ts"))).alias("first_order"),
        F.max(to_day(F.col("order_ts"))).alias("last_order"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("order_total").cast("decimal(38,4)").alias("spent"))


def loyalty_signup_cohorts(t: Tables) -> DataFrame:
    """Members, active members and spend per sign-up month.

    Spend is reduced to one row per member before the member join.
    """
    members = (t.customer_loyalty.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(month_label(F.min("sign_up_date")).alias("signup_month")))
    spend = _member_headers(t).groupBy("customer_id").agg(
        F.sum("order_total").alias("spent_raw"), F.lit(True).alias("active"))
    x = members.join(spend, "customer_id", "left")
    return x.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("active").alias("active_members"),
        F.zeroifnull(F.sum("spent_raw")).cast("decimal(38,4)").alias("spent"))


LOYALTY_COLUMNS = [
    "customer_id", "first_name", "last_name", "city", "country", "postal_code",
    "preferred_language", "gender", "favourite_brand", "marital_status", "children_count",
    "sign_up_date", "birthday_date", "e_mail", "phone_number"]


def conflicting_loyalty_members(t: Tables) -> DataFrame:
    """Member ids stored with two or more distinct detail sets, and the differing columns.

    A column differs when its minimum and maximum disagree or when it is NULL
    on some versions only; one pass of min/max per column avoids a distinct
    count per column.
    """
    versions = t.customer_loyalty.filter(F.col("customer_id").isNotNull()).distinct()
    others = [c for c in LOYALTY_COLUMNS if c != "customer_id"]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"),
                 F.count(c).alias(f"n_{c}")]
    g = versions.groupBy("customer_id").agg(*aggs).filter(F.col("versions") >= 2)
    flags = []
    for c in sorted(others):
        differs = ((F.col(f"lo_{c}") != F.col(f"hi_{c}"))
                   | ((F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("versions"))))
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select("customer_id", "versions", differing.alias("differing_columns"))


def approx_distinct_members_by_city_month(t: Tables, lg_entries: int = 14) -> DataFrame:
    """Lines and an estimate of distinct members per city and month (theta sketch).

    The sketch is exact up to 2**lg_entries members, so small groups have no error.
    """
    return order_lines(t).groupBy(
        "country", "primary_city", month_label(F.col("order_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("double").alias("approx_members"))


def member_retention_by_month(t: Tables) -> DataFrame:
    """Per sign-up cohort and order month: cohort size, members ordering, retention share.

    Member-months are de-duplicated before the cohort join, so a member's
    order frequency never reaches the final aggregation.
    """
    cohorts = (t.customer_loyalty.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(month_label(F.min("sign_up_date")).alias("signup_month")))
    sizes = cohorts.groupBy(F.col("signup_month").alias("c_month")).agg(
        F.count(F.lit(1)).alias("members"))
    active = (_member_headers(t).select("customer_id",
                                        month_label(F.col("order_ts")).alias("order_month"))
              .filter(F.col("order_month").isNotNull()).distinct())
    per_month = (active.join(cohorts, "customer_id")
                 .groupBy("signup_month", "order_month")
                 .agg(F.count(F.lit(1)).alias("active_members")))
    x = per_month.join(sizes, F.col("signup_month").eqNullSafe(F.col("c_month")))
    return x.select("signup_month", "order_month", "members", "active_members",
                    (F.col("active_members").cast("double") / F.col("members").cast("double"))
                    .alias("retention"))


def member_segments(t: Tables) -> DataFrame:
    """Buying members scored 1 to 5 on how recently, how often and for how much they bought."""
    work_root(t.spark)
    history = customer_order_history(t).select("customer_id", "last_order", "orders", "spent").checkpoint()
    names = {"recency_score": "last_order", "frequency_score": "orders", "monetary_score": "spent"}
    kinds = dict(history.dtypes)
    return history.select("*", *[score(F.col(c), score_bounds(history, c, 5), kinds[c]).alias(name)
                                 for name, c in names.items()])
