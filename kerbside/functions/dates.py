"""Calendar helpers: days of timestamps, month labels and ranges, date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal, built from text so no zone ever applies."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_day(ts: Column) -> Column:
    """Calendar date of a timestamp without time zone (no zone shift)."""
    return ts.cast("date")


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def parse_day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_bounds(label: str) -> tuple[dt.date, dt.date]:
    """First day of month ``label`` ('YYYY-MM') and first day of the next month.

    Filters are emitted as half-open ranges on the raw column so that they
    reach the Parquet scan as pushed filters.
    """
    year, month = (int(p) for p in label.split("-"))
    first = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    return first, nxt


def in_month(c: Column, label: str, timestamp: bool = False) -> Column:
    """``c`` lies in month ``label``; a range, so it pushes down."""
    first, nxt = month_bounds(label)
    if timestamp:
        return (c >= ntz(first)) & (c < ntz(nxt))
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def day_range(c: Column, first: dt.date, last: dt.date, timestamp: bool = False) -> Column:
    """``c`` falls on a day from ``first`` to ``last`` inclusive, as a range."""
    if timestamp:
        return (c >= ntz(first)) & (c < ntz(last + dt.timedelta(days=1)))
    return (c >= F.lit(first)) & (c <= F.lit(last))


def date_spine(spark: SparkSession, start: str | dt.date, days: int,
               name: str = "date") -> DataFrame:
    """One row per consecutive date from ``start``, ``days`` rows."""
    first = parse_day(start)
    return spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
