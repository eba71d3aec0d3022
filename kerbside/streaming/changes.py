"""Row changes between two states of a table, as a change feed would report them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def net_changes(signed: DataFrame, change: str = "change") -> DataFrame:
    """Signed row occurrences summed per distinct row; rows that come to nothing vanish.

    NULL equals NULL.  The sums are partial before the shuffle.
    """
    cols = [c for c in signed.columns if c != change]
    return signed.groupBy(*cols).agg(F.sum(change).alias(change)).filter(F.col(change) != 0)


def as_actions(net: DataFrame, key: str, change: str = "change") -> DataFrame:
    """Net changes as rows: ``k`` more occurrences give ``k`` INSERT rows, fewer give DELETE rows.

    ``is_update`` marks rows whose non-NULL ``key`` has both.
    """
    cols = [c for c in net.columns if c != change]
    action = F.when(F.col(change) > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    # Rows without a key are never updates; their hash spreads them over the tasks.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*cols))
    w = Window.partitionBy(F.col(key), spread)
    both = F.col(key).isNotNull() & (F.min("action").over(w) != F.max("action").over(w))
    marked = net.withColumn("action", action).withColumn("is_update", both)
    copies = F.explode(F.sequence(F.lit(1), F.abs(F.col(change)))).alias("__copy")
    return marked.select(*cols, "action", "is_update", copies).drop("__copy")


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Inserted and deleted row occurrences between ``old`` and ``new``, compared on all columns."""
    cols = old.columns
    tagged = (old.select(*cols, F.lit(-1).alias("__n"))
              .unionByName(new.select(*cols, F.lit(1).alias("__n"))))
    return as_actions(net_changes(tagged, "__n"), key, "__n")
