"""Table access by name below a base folder of Parquet datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schemas import RAW_TABLE_DDL, WEATHER_TABLE_DDL, struct

DECLARED = {**RAW_TABLE_DDL, **WEATHER_TABLE_DDL}

# Tables used as lookups, whose sizes decide broadcasts; counted together.
LOOKUP_TABLES = ("country", "franchise", "locations", "menu", "truck", "customer_loyalty",
                 "postal_codes")

TABLE_NAMES = (
    "country", "franchise", "locations", "menu", "truck", "order_header",
    "order_detail", "customer_loyalty", "postal_codes", "history_day")

def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files).

    Declared tables are read with their schema, so no job is spent inferring
    it.  Selecting columns here only documents intent: Catalyst prunes the
    scan to the columns a plan uses either way.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(struct(DECLARED[name]))
    df = reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df

class Tables:
    """Lazily opened input tables of one base folder.

    Any attribute may be replaced by a DataFrame (``Tables.of(...)``), which is
    how tests and incremental steps feed hand-built or changed inputs.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 **frames: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, **frames)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.base_dir, **merged)
        out.__dict__["_rows"] = {k: v for k, v in self.__dict__.get("_rows", {}).items()
                                 if k not in frames}
        return out

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def rows(self, name: str) -> int:
        """Row count of a table (Parquet footers only).

        The first call counts every lookup table in one job.  Counts of file
        tables are remembered for the session under their file listing, which
        Spark obtains without a job; files never change in place, so the same
        listing means the same rows.
        """
        counts = self.__dict__.setdefault("_rows", {})
        if name in counts:
            return counts[name]
        wanted = [n for n in dict.fromkeys((name, *LOOKUP_TABLES))
                  if n not in counts and (n == name or n in self._frames
                                          or self.base_dir is not None)]
        keys = {n: _listing_key(self.spark, self.get(n)) for n in wanted}
        todo = []
        for n in wanted:
            if keys[n] is not None and keys[n] in _SESSION_COUNTS:
                counts[n] = _SESSION_COUNTS[keys[n]]
            else:
                todo.append(n)
        if todo:
            parts = [self.get(n).select(F.lit(n).alias("t")) for n in todo]
            found = {r.t: r["count"] for r in
                     reduce(DataFrame.unionByName, parts).groupBy("t").count().collect()}
            for n in todo:
                counts[n] = found.get(n, 0)
                if keys[n] is not None:
                    _SESSION_COUNTS[keys[n]] = counts[n]
        return counts[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


_SESSION_COUNTS: dict[tuple, int] = {}


def _listing_key(spark: SparkSession, df: DataFrame) -> tuple | None:
    """(application, files) of a plain file scan, or None for other frames."""
    files = df.inputFiles()
    if not files:
        return None
    return (spark.sparkContext.applicationId, tuple(sorted(files)))
