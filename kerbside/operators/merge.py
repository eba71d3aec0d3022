"""Key-based upsert of one DataFrame into another, written as a new table state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKey(ValueError):
    """The merge source holds a key more than once."""


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail when any key (NULL parts compared as values) occurs twice.

    The check aggregates per key and fetches at most one offending key.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"merge source repeats key {dup[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 matched: dict[str, Column], inserted: dict[str, Column],
                 columns: list[str]) -> DataFrame:
    """Full outer join of ``target`` (prefix ``t_``) and ``source`` (prefix ``s_``).

    Rows match when every key part is equal and non-NULL.  ``matched`` and
    ``inserted`` give the expression of each output column for matched rows
    and for source-only rows, written over ``t_<col>`` / ``s_<col>``; target-only
    rows keep their values.  Presence flags, not key NULL tests, tell the three
    cases apart, so NULL key parts never collapse rows.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns],
                      F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns],
                      F.lit(True).alias("__in_s"))
    cond = None
    for k in keys:
        part = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = part if cond is None else cond & part
    x = t.join(s, cond, "full_outer")
    in_t = F.col("__in_t").isNotNull()
    in_s = F.col("__in_s").isNotNull()
    out = []
    for c in columns:
        expr = (F.when(in_t & in_s, matched.get(c, F.col(f"t_{c}")))
                .when(in_s, inserted.get(c, F.col(f"s_{c}")))
                .otherwise(F.col(f"t_{c}")))
        out.append(expr.alias(c))
    return x.select(*out)
