"""Rounding of exact decimal measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_2dp(x: Column) -> Column:
    """Mean of the non-NULL values, rounded to 6 places, then to 2, as decimal(38,2)."""
    return F.round(F.round(F.avg(x), 6), 2).cast("decimal(38,2)")
