"""A stored table of dated order lines that grows as header and line files land, in any order.

Each refresh loads what has landed and joins only what that adds: new headers with every line known by then,
and earlier headers with the new lines.  Every pair is thus written once, in the refresh that brings its later
half; a line without a header waits in the loaded line table.  The big side of each join is first narrowed to
the new rows' range of order ids, which Parquet statistics turn into skipped files.

A refresh writes its own folder, split by month, and then a marker with the loads that it included.  Rows
count only with their marker, so a refresh that was cut short is done again from the same point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.dates import month_label
from kerbside.plans.harmonized import dated, order_lines
from kerbside.sources.staging import StageLoader
from kerbside.sources.tables import Tables
from kerbside.streaming.feeds import DETAIL, HEADER
from kerbside.streaming.refresh import within_ids

MARK_DDL = "refresh bigint, header_load bigint, detail_load bigint"


class OrderLinesTable:
    """The rows of ``analytics_orders`` over all loaded headers and lines, stored by month."""

    def __init__(self, loader: StageLoader, path: str, t: Tables):
        self.loader = loader
        self.spark = loader.spark
        self.path = path.rstrip("/")
        self.t = t

    def progress(self) -> tuple[int, int, int]:
        """(refresh, header load, line load) that the stored table has reached; -1 before the first."""
        try:
            marks = self.spark.read.schema(MARK_DDL).parquet(f"{self.path}/_marks")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return -1, -1, -1
        return tuple(marks.agg(F.max(F.struct("refresh", "header_load", "detail_load"))).first()[0])

    def _new_lines(self, since: tuple[int, int], upto: tuple[int, int]) -> DataFrame:
        """Order lines of every header and line pair that became complete between two points."""
        read = self.loader.read_loads
        new_headers, new_lines = read(HEADER, since[0], upto[0]), read(DETAIL, since[1], upto[1])
        by_header = self.t.with_frames(order_header=new_headers,
                                       order_detail=within_ids(read(DETAIL, -1, upto[1]), new_headers))
        by_line = self.t.with_frames(order_header=within_ids(read(HEADER, -1, since[0]), new_lines),
                                     order_detail=new_lines)
        return dated(order_lines(by_header)).unionByName(dated(order_lines(by_line)))

    def refresh(self) -> int:
        """Load landed files and add the order lines that they complete; returns the refresh's number."""
        for side in (HEADER, DETAIL):
            result = self.loader.copy_into(side)
            if result.status != "LOADED":
                raise RuntimeError(result.error)
        last, *since = self.progress()
        upto = self.loader.last_load(HEADER), self.loader.last_load(DETAIL)
        if upto == tuple(since):
            return last
        added = self._new_lines(since, upto).withColumn("month", month_label(F.col("date")))
        number = last + 1
        # Written as joined: gathering the wide rows by month would shuffle more than all the joins.  Adaptive
        # execution sizes the join's tasks, so a small refresh still leaves few files.
        added.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/refresh={number}")
        self.spark.createDataFrame([(number, *upto)], MARK_DDL).write.mode("overwrite").parquet(
            f"{self.path}/_marks/at={number}")
        return number

    def read(self, month: str | None = None) -> DataFrame:
        """The stored order lines, or those of one month ('YYYY-MM'), whose folders alone are read."""
        lines = self.spark.read.option("basePath", self.path).parquet(f"{self.path}/refresh=*").filter(
            F.col("refresh") <= self.progress()[0])
        if month is not None:
            lines = lines.filter(F.col("month") == month)
        return lines.drop("refresh", "month")
