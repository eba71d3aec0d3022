"""Append feeds of the order header and order line tables.

Each order table is its base dataset plus a landing folder that new rows are
appended to (one set of files per append).  The landing folders start empty
when the feeds open, so a feed holds exactly the rows appended since.  A
Structured Streaming query over both landing folders consumes them; every
micro-batch records which files it took (the consumption log), which lets
pending rows be counted by a plain batch read without consuming anything.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.staging import FILE_STREAM_OPTIONS
from kerbside.schemas import RAW_TABLE_DDL, columns, struct

HEADER = "order_header"
DETAIL = "order_detail"
SIDES = (HEADER, DETAIL)
STREAM_NAMES = {HEADER: "order_header_stream", DETAIL: "order_detail_stream"}
CONSUMED_DDL = "side string, file_path string, refreshed boolean"


class OrderFeeds:
    """Base tables, landing folders and consumption log below one root folder."""

    def __init__(self, spark: SparkSession, root: str, header_base: list[str],
                 detail_base: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {HEADER: list(header_base), DETAIL: list(detail_base)}

    # -- layout -----------------------------------------------------------
    def landing(self, side: str) -> str:
        return f"{self.root}/landing/{side}"

    @property
    def consumed_path(self) -> str:
        return f"{self.root}/consumed"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def schema(self, side: str) -> str:
        return RAW_TABLE_DDL[side]

    def open(self) -> "OrderFeeds":
        """Create empty landing folders; the feeds start empty."""
        for side in SIDES:
            self.spark.createDataFrame([], self.schema(side)).write.mode("ignore").parquet(
                self.landing(side))
        return self

    # -- tables -----------------------------------------------------------
    def table(self, side: str) -> DataFrame:
        """The whole table: base rows and every appended row."""
        paths = self.base[side] + [self.landing(side)]
        return self.spark.read.schema(self.schema(side)).parquet(*paths)

    def base_table(self, side: str) -> DataFrame:
        return self.spark.read.schema(self.schema(side)).parquet(*self.base[side])

    def append(self, side: str, rows: DataFrame) -> None:
        """Append rows to a table (and so to its feed), as new files."""
        rows.select(*columns(self.schema(side))).write.mode("append").parquet(
            self.landing(side))

    def landed(self, side: str) -> DataFrame:
        """Appended rows with the file each one came in."""
        return (self.spark.read.schema(self.schema(side)).parquet(self.landing(side))
                .withColumn("file_path", F.col("_metadata.file_path")))

    # -- consumption log ----------------------------------------------------
    def record_consumed(self, batch_id: int, files: DataFrame, refreshed: bool) -> None:
        """Record the files of one micro-batch (rewritten as a whole on replay)."""
        files.select("side", "file_path", F.lit(refreshed).alias("refreshed")).distinct() \
            .coalesce(1).write.mode("overwrite").parquet(f"{self.consumed_path}/batch={batch_id}")

    def consumed(self) -> DataFrame:
        """Consumption log: (side, file_path, refreshed, batch)."""
        try:
            return self.spark.read.parquet(self.consumed_path).select(
                "side", "file_path", "refreshed", F.col("batch").cast("long"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return self.spark.createDataFrame([], CONSUMED_DDL + ", batch long")

    def files_consumed(self, first_batch: int | None, last_batch: int | None,
                       side: str) -> list[str]:
        """Files of ``side`` taken by batches first_batch..last_batch (inclusive)."""
        log = self.consumed().filter(F.col("side") == side)
        if first_batch is not None:
            log = log.filter(F.col("batch") >= first_batch)
        if last_batch is not None:
            log = log.filter(F.col("batch") <= last_batch)
        return sorted(r.file_path for r in log.select("file_path").distinct().collect())

    def last_refresh(self, before: int | None = None) -> int | None:
        """Id of the latest micro-batch that ran a refresh (below ``before``)."""
        log = self.consumed().filter(F.col("refreshed"))
        if before is not None:
            log = log.filter(F.col("batch") < before)
        row = log.agg(F.max("batch").alias("b")).collect()[0]
        return row.b

    def read_files(self, side: str, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema(side))
        return self.spark.read.schema(self.schema(side)).parquet(*files)

    # -- pending counts -------------------------------------------------------
    def pending_counts(self) -> DataFrame:
        """(stream_name, records): appended rows not yet consumed by a refresh.

        Lines taken by a micro-batch without headers wait for the next
        refresh and so still count as pending.  Only file listings and the
        consumption log are compared; rows are counted from the pending files
        alone (Parquet footers).  Reading consumes nothing.
        """
        last = self.last_refresh()
        done = self.consumed()
        if last is None:
            taken = set()
        else:
            taken = {(r.side, same_file(r.file_path)) for r in
                     done.filter(F.col("batch") <= last).select("side", "file_path")
                     .distinct().collect()}
        rows = []
        for side in SIDES:
            listed = self.spark.read.schema(self.schema(side)).parquet(
                self.landing(side)).inputFiles()
            pending = [f for f in listed if (side, same_file(f)) not in taken]
            count = self.read_files(side, pending).count() if pending else 0
            rows.append((STREAM_NAMES[side], count))
        return self.spark.createDataFrame(rows, "stream_name string, records bigint")

    # -- the stream -------------------------------------------------------------
    def stream(self) -> DataFrame:
        """Both feeds as one stream: side tag, header struct, line struct, file path.

        One query over both sources keeps one checkpoint, so a refresh always
        advances both feeds together.
        """
        hcols = columns(self.schema(HEADER))
        dcols = columns(self.schema(DETAIL))
        source = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        h = source.schema(self.schema(HEADER)).parquet(self.landing(HEADER))
        source = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        d = source.schema(self.schema(DETAIL)).parquet(self.landing(DETAIL))
        h = h.select(F.lit(HEADER).alias("side"), F.struct(*hcols).alias("h"),
                     F.lit(None).cast(struct(self.schema(DETAIL))).alias("d"),
                     F.col("_metadata.file_path").alias("file_path"))
        d = d.select(F.lit(DETAIL).alias("side"),
                     F.lit(None).cast(struct(self.schema(HEADER))).alias("h"),
                     F.struct(*dcols).alias("d"),
                     F.col("_metadata.file_path").alias("file_path"))
        return h.unionByName(d)


def same_file(path: str) -> tuple[str, str, str]:
    """A file URI in one spelling ('file:/x', 'file:///x' and '/x' agree)."""
    parsed = urlparse(path)
    return (parsed.scheme or "file", parsed.netloc, unquote(parsed.path))
