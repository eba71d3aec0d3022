"""The stored weather-and-sales table: seed, additive merge and views over it.

The table holds one row per (date, city_name, country_desc), so it stays
small whatever the order volume.  Every change writes a complete new state
to a fresh ``version=<n>`` folder; readers take the highest version.  A
replayed streaming batch rewrites its own version from the same predecessor,
which makes the additive merge safe to repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.dates import ntz
from kerbside.operators.merge import assert_unique_keys, merge_upsert
from kerbside.operators.rows import asc, desc, top_k
from kerbside.plans.weather import weather_sales
from kerbside.schemas import WEATHER_MEASURES, WEATHER_SALES_DDL, WEATHER_SALES_KEY, columns
from kerbside.session import work_root
from kerbside.sources.tables import Tables

STORED_COLUMNS = columns(WEATHER_SALES_DDL)


def _ts(now: dt.datetime):
    return ntz(now)


def computed_unique(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, into the checkpoint folder, and refused if a day's key repeats."""
    work_root(rows.sparkSession)
    rows = rows.checkpoint()
    assert_unique_keys(rows, WEATHER_SALES_KEY)
    return rows


def to_stored(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Weather-and-sales rows at 2 places, stamped ``now``."""
    return rows.select(
        "date", "city_name", "country_desc",
        F.round(F.col("daily_sales"), 2).cast("decimal(38,2)").alias("daily_sales"),
        *[F.round(F.col(c), 2).cast("decimal(38,2)").alias(c) for c in WEATHER_MEASURES],
        _ts(now).alias("last_updated"))


def seed_rows(t: Tables, country: str, city: str, month: str, now: dt.datetime) -> DataFrame:
    """The seed state: the fan-out weather-and-sales rows, stamped ``now``."""
    return to_stored(weather_sales(t, country, city, month, sales_mode="fanout"), now)


def merge_weather_sales(target: DataFrame, source: DataFrame, now: dt.datetime,
                        check_keys: bool = True) -> DataFrame:
    """Upsert per-day rows: add sales, replace weather, stamp touched rows, insert new days."""
    if check_keys:
        source = computed_unique(source)
    matched = {
        "daily_sales": F.round(F.col("t_daily_sales") + F.col("s_daily_sales"), 2),
        "last_updated": _ts(now),
        **{c: F.col(f"s_{c}") for c in WEATHER_MEASURES}}
    inserted = {
        "daily_sales": F.round(F.col("s_daily_sales"), 2),
        "last_updated": _ts(now),
        **{c: F.round(F.col(f"s_{c}"), 2) for c in WEATHER_MEASURES}}
    merged = merge_upsert(target, source, WEATHER_SALES_KEY, matched, inserted,
                          STORED_COLUMNS)
    return merged.select(*[
        F.col(c).cast("decimal(38,2)").alias(c) if c in ("daily_sales", *WEATHER_MEASURES)
        else F.col(c) for c in STORED_COLUMNS])


class WeatherSalesStore:
    """Versioned folder of complete states of the weather-and-sales table.

    ``ddl`` may name further columns that a job keeps with each day.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str = WEATHER_SALES_DDL):
        self.spark = spark
        self.ddl = ddl
        self.path = path.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def write(self, df: DataFrame, version: int) -> None:
        """Write a complete state as ``version`` (replacing an earlier try of it).

        A one-row commit marker is written after the state, so a state whose
        write did not finish is never read.
        """
        df.select(*columns(self.ddl)).coalesce(1).write.mode("overwrite").parquet(
            self.version_path(version))
        self.spark.createDataFrame([(version,)], "version bigint").write.mode(
            "overwrite").parquet(f"{self.path}/_commits/commit={version}")

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/_commits").select("version").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return []
            raise
        return sorted(r.version for r in rows)

    def latest_version(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        """The state of ``version`` (default: the latest)."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no state stored in {self.path}")
        return self.spark.read.schema(self.ddl).parquet(self.version_path(version))

    def seed(self, rows: DataFrame) -> DataFrame:
        """Replace the table by ``rows`` as version 0."""
        self.write(computed_unique(rows), 0)
        return self.read(0)


def first_days(stored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the smallest date (ties: city_name, country_desc)."""
    return top_k(stored, asc("date", "city_name", "country_desc"), k)


def recently_updated(stored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently updated rows (ties: date, city_name, country_desc)."""
    return top_k(stored, [*desc("last_updated"), *asc("date", "city_name", "country_desc")], k)
