"""Wide-to-long reshaping and value relabelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], values: list[str], variable: str = "variable",
         value: str = "value") -> DataFrame:
    """One row per id row and value column; NULL values are kept."""
    return df.unpivot(ids, values, variable, value)


def relabel(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace the listed values of ``column``; other values pass through."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)
