"""How many customers wait at a city's trucks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_bounded
from kerbside.sources.tables import Tables

SERVED_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def served_time(text: Column) -> Column:
    """The time that the text states, NULL if it isn't a date and time without zone."""
    return F.when(text.rlike(SERVED_FORMAT), text.try_cast("timestamp_ntz"))


def waits(t: Tables) -> DataFrame:
    """country, primary_city, date, begin and finish of every order's wait, equal order rows once."""
    truck = t.truck.select("truck_id", "country", "primary_city").distinct()
    orders = t.order_header.distinct().select("truck_id", F.col("order_ts").alias("begin"),
                                              served_time(F.col("served_ts")).alias("finish"))
    return orders.filter("finish > begin").join(broadcast_bounded(truck, t.rows("truck")), "truck_id").select(
        "country", "primary_city", F.to_date("begin").alias("date"), "begin", "finish")


def city_rush_peaks(t: Tables) -> DataFrame:
    """Per city and day: orders, the most that wait at one moment, the first such moment, and the mean wait.

    An order adds one when it is placed and takes one off when it is served.  These changes are summed per
    moment, then run up within each hour on top of what the hours before left waiting, so that a busy city's
    day is spread over many tasks.
    """
    day = ["country", "primary_city", "date"]
    change = F.explode(F.array(F.struct(F.col("begin").alias("moment"), F.lit(1).alias("step")),
                               F.struct(F.col("finish").alias("moment"), F.lit(-1).alias("step"))))
    waiting = waits(t)
    moments = waiting.select(*day, change.alias("c")).groupBy(*day, "c.moment").agg(F.sum("c.step").alias("step"))
    moments = moments.withColumn("hour", F.date_format("moment", "yyyy-MM-dd HH"))
    earlier = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*day, "hour").agg(F.sum("step").alias("step")).select(
        *(F.col(c).alias(f"h_{c}") for c in [*day, "hour"]), F.zeroifnull(F.sum("step").over(earlier)).alias("left_over"))
    within = Window.partitionBy(*day, "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    run = moments.withColumn("run", F.sum("step").over(within))
    same_hour = [F.col(c).eqNullSafe(F.col(f"h_{c}")) for c in [*day, "hour"]]
    # Fewer waiting sorts later, and of equal numbers the earliest moment comes first.
    peak = F.min(F.struct((-F.col("run") - F.col("left_over")).alias("fewer"), "moment")).alias("peak")
    peaks = run.join(hours, same_hour).groupBy(*day).agg(peak).select(
        *(F.col(c).alias(f"p_{c}") for c in day), "peak")
    wait = F.timestamp_diff("MICROSECOND", F.col("begin"), F.col("finish"))
    totals = waiting.groupBy(*day).agg(F.count(F.lit(1)).alias("orders"), (F.avg(wait) / 1e6).alias("mean_wait_seconds"))
    return totals.join(peaks, [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in day]).select(
        *day, "orders", (-F.col("peak.fewer")).cast("bigint").alias("most_waiting"),
        F.col("peak.moment").alias("peak_start"), "mean_wait_seconds")
