"""Join helpers.

Broadcasts need a proven size.  Dimension tables do not grow with orders but
do grow with the business (trucks, locations, loyalty members), so a dimension
side is broadcast only after its table's row count (read from Parquet
footers) is checked against ``BROADCAST_MAX_ROWS``; beyond it the join stays
sort-merge, with adaptive execution free to switch once a stage's measured
output proves small, and to split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 64

# Largest dimension (in rows of its source table) that is broadcast to every task;
# with the few projected columns of a lookup this stays within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


def broadcast_bounded(side: DataFrame, source_rows: int,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` with a broadcast hint when its source table has at most ``max_rows`` rows.

    ``side`` must derive from that table by filters, projections or
    aggregation, so the table's row count bounds it.
    """
    return F.broadcast(side) if source_rows <= max_rows else side


def numeric_key_equals(double_key: Column, integer_key: Column) -> Column:
    """A double key equals an integer key as numbers (3.5 never matches 3)."""
    return double_key == integer_key.cast("double")


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str,
                           spread_by: Column, buckets: int = NULL_KEY_SPREAD,
                           right_key: str | None = None) -> DataFrame:
    """Left join on ``key`` that spreads left rows with a NULL key over many tasks.

    NULL keys never match, but a sort-merge join still hashes them all to one
    partition; with nearly half the orders lacking a member that task would
    hold half the data.  Left rows get a salt (0 for real keys, 1..buckets for
    NULL keys, derived from ``spread_by`` so that a retried task recomputes the
    same value) and the right side carries salt 0, so matching is unchanged.
    The result keeps the left columns and the right side's non-key columns.
    """
    right_key = right_key or key
    salt_l = "__salt_l"
    salt_r = "__salt_r"
    rk = "__rkey"
    lhs = left.withColumn(
        salt_l,
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(buckets)) + 1)
        .otherwise(F.lit(0)).cast("int"))
    rhs = right.withColumnRenamed(right_key, rk).withColumn(salt_r, F.lit(0))
    joined = lhs.join(rhs, (F.col(key) == F.col(rk)) & (F.col(salt_l) == F.col(salt_r)),
                      "left")
    return joined.drop(salt_l, salt_r, rk)


def semi_join(child: DataFrame, parents: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``child`` with a matching key in ``parents`` (each child row once)."""
    return child.join(parents, on, "left_semi")


def anti_join(child: DataFrame, parents: DataFrame, on) -> DataFrame:
    """Rows of ``child`` without a matching key in ``parents``."""
    return child.join(parents, on, "left_anti")
