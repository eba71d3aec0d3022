"""Row-level utilities: exact-duplicate handling, deletion, ordered limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (NULL keeps the row)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered)."""
    return df.orderBy(*order).limit(k)


def asc(*cols: str) -> list[Column]:
    """Ascending keys with NULL sorting highest (last)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc(*cols: str) -> list[Column]:
    """Descending keys with NULL sorting highest (first)."""
    return [F.col(c).desc_nulls_first() for c in cols]


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal all the given values (exact; NULL never equals)."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def filter_recent(df: DataFrame, column: str, days: int, today) -> DataFrame:
    """Rows whose ``column`` is on or after ``today - days``."""
    return df.filter(F.col(column) >= F.date_sub(F.lit(today), days))
