"""What the text operators share: words, lines and lineage cuts.

A word is a maximal run of characters other than space and the control characters tab to
carriage return; ``bytes.split()`` cuts UTF-8 text at the same places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import work_root

WHITE = " \t\n\x0b\x0c\r"
WHITE_RE = "[ \\t-\\r]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(text, upper, upper.lower())


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_RE + "+")).otherwise(
        F.array().cast("array<string>"))


def windows(items: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` successive items, in order."""
    def hashed(w: Column) -> Column:
        n = F.size(w)
        shifted = [F.slice(w, k + 1, F.greatest(n - size + 1, F.lit(0))) for k in range(size)]
        return F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(x))
    return let(items, hashed)
