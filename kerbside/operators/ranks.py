"""Equal-share scores over a whole table, without sorting it into one partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import work_root


def score_bounds(df: DataFrame, column: str, scores: int) -> list:
    """The smallest values that reach score 2, 3, ... ``scores``; None where no value does.

    With N rows of which L have a smaller value, a row's score is 1 + floor(scores * L / N).  Rows are first
    counted per value.  The counts are dealt out by ranges of values; each range's total, one number per
    task, then tells the next where its running count begins.
    """
    work_root(df.sparkSession)
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    # Kept, since drawing the ranges again might move them.
    dealt = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = sorted(map(tuple, dealt.groupBy("part").agg(F.sum("rows")).collect()))
    if not totals:
        return [None] * (scores - 1)
    starts = dict(zip((part for part, _ in totals), accumulate((rows for _, rows in totals), initial=0)))
    n = sum(rows for _, rows in totals)
    begin = df.sparkSession.createDataFrame(list(starts.items()), "part int, start bigint")
    earlier = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = dealt.withColumn("within", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(
        F.broadcast(begin), "part").select("value", (F.col("start") + F.col("within")).alias("smaller"))
    return list(smaller.agg(*[F.min(F.when(F.col("smaller") * scores >= F.lit(k * n), F.col("value"))).alias(f"b{k}")
                              for k in range(1, scores)]).first())


def score(value: Column, bounds: list, kind: str) -> Column:
    """The score of a value by the bounds of its column; NULL, smaller than any value, scores 1."""
    reached = [F.coalesce(value >= F.lit(bound).cast(kind), F.lit(False)).cast("int") for bound in bounds if bound is not None]
    return sum(reached, F.lit(1))
