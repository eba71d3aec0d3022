"""Inserts, updates and deletes on the order tables, kept as signed rows beside the base tables.

The base tables are never rewritten.  Every change batch writes the row occurrences that it takes away
(-1) and adds (+1), as a new folder, then a marker that makes it count; a batch that failed half-way is
written anew under the same number.  The state of a table after any batch is its base plus the signed
rows up to there.  Only rows whose key occurs in the log need to be netted, so reading a state costs one
scan of the base and a shuffle of what changed.

Consumers remember the last batch that they took.  What is pending for one is the net change since then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schemas import RAW_TABLE_DDL, columns, struct
from kerbside.streaming.changes import as_actions, net_changes
from kerbside.streaming.feeds import DETAIL, HEADER, SIDES, STREAM_NAMES

ROW_KEYS = {HEADER: "order_id", DETAIL: "order_detail_id"}

Narrowing = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


class OrderChanges:
    """The change log of both order tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, header_base: str, detail_base: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {HEADER: header_base, DETAIL: detail_base}

    def open(self) -> "OrderChanges":
        """Start an empty log (batch 0); a log that exists goes on as it is."""
        for side in SIDES:
            empty = self.spark.createDataFrame([], RAW_TABLE_DDL[side]).withColumn("change", F.lit(1).cast("long"))
            empty.write.mode("ignore").parquet(f"{self.root}/{side}/batch=0")
        self._mark("batches", 0)
        return self

    def _mark(self, name: str, batch: int) -> None:
        self.spark.createDataFrame([(batch,)], "n bigint").write.mode("overwrite").parquet(
            f"{self.root}/_{name}/at={batch}")

    def _marked(self, name: str) -> int:
        return self.spark.read.schema("n bigint").parquet(f"{self.root}/_{name}").agg(F.max("n")).first()[0]

    def last_batch(self) -> int:
        return self._marked("batches")

    # -- states ---------------------------------------------------------------
    def _log(self, side: str, after: int, upto: int) -> DataFrame:
        schema = struct(RAW_TABLE_DDL[side]).add("change", "long").add("batch", "long")
        return (self.spark.read.schema(schema).parquet(f"{self.root}/{side}")
                .filter((F.col("batch") > after) & (F.col("batch") <= upto)).drop("batch"))

    def changes(self, side: str, after: int, upto: int | None = None, only: Narrowing = _all_rows) -> DataFrame:
        """Net signed rows of the batches after ``after``: the table's columns and ``change``.

        ``only`` picks rows by their own values.  It is applied before equal rows are brought together, so
        the rest of the log isn't shuffled.
        """
        return net_changes(only(self._log(side, after, self.last_batch() if upto is None else upto)))

    def counted_rows(self, side: str, upto: int | None = None, only: Narrowing = _all_rows) -> DataFrame:
        """The table after batch ``upto`` (default: now), with the occurrences of each row in ``change``.

        ``only`` picks rows as in ``changes``, here from the base table too.
        """
        log = only(self._log(side, -1, self.last_batch() if upto is None else upto))
        base = only(self.spark.read.schema(RAW_TABLE_DDL[side]).parquet(self.base[side]).withColumn(
            "change", F.lit(1).cast("long")))
        keys = log.select(F.col(ROW_KEYS[side]).alias("__key")).distinct()
        changed = F.col(ROW_KEYS[side]).eqNullSafe(F.col("__key"))
        touched = base.join(keys, changed, "left_semi").unionByName(log)
        return base.join(keys, changed, "left_anti").unionByName(net_changes(touched))

    def rows(self, side: str, upto: int | None = None) -> DataFrame:
        """The table after batch ``upto`` (default: now), repeated rows repeated."""
        copies = F.explode(F.sequence(F.lit(1), F.col("change").cast("int"))).alias("__copy")
        return self.counted_rows(side, upto).select(*columns(RAW_TABLE_DDL[side]), copies).drop("__copy")

    # -- changes --------------------------------------------------------------
    def _record(self, side: str, signed: DataFrame) -> int:
        batch = self.last_batch() + 1
        net_changes(signed).write.mode("overwrite").parquet(f"{self.root}/{side}/batch={batch}")
        self._mark("batches", batch)
        return batch

    def insert(self, side: str, rows: DataFrame) -> int:
        """Add rows; returns the number of the change batch."""
        return self._record(side, rows.select(*columns(RAW_TABLE_DDL[side]), F.lit(1).cast("long").alias("change")))

    def delete(self, side: str, where: Column) -> int:
        """Remove the rows for which ``where`` is true."""
        return self._record(side, self.counted_rows(side).filter(where).withColumn("change", -F.col("change")))

    def update(self, side: str, where: Column, **values: Column) -> int:
        """Give new values to the rows for which ``where`` is true; rows that stay equal aren't recorded."""
        old = self.counted_rows(side).filter(where)
        new = old.select(*[values[c].cast(old.schema[c].dataType).alias(c) if c in values else F.col(c)
                           for c in old.columns])
        return self._record(side, old.withColumn("change", -F.col("change")).unionByName(new))

    # -- consumers --------------------------------------------------------------
    def position(self, consumer: str) -> int:
        """The last batch that ``consumer`` took; a new consumer starts at the opening of the log."""
        try:
            return self._marked(f"taken_by_{consumer}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return 0

    def pending(self, side: str, consumer: str, upto: int | None = None) -> DataFrame:
        """What changed since ``consumer`` last took the feed: all columns, action and is_update."""
        return as_actions(self.changes(side, self.position(consumer), upto), ROW_KEYS[side])

    def consume(self, consumer: str, process: Callable[[DataFrame, DataFrame], None]) -> None:
        """Hand the pending header and line changes to ``process``; they stay pending if it fails."""
        upto = self.last_batch()
        process(self.pending(HEADER, consumer, upto), self.pending(DETAIL, consumer, upto))
        self._mark(f"taken_by_{consumer}", upto)

    def pending_amounts(self, consumer: str) -> DataFrame:
        """Both feeds' pending rows in short: stream, row id, amount, action and is_update."""
        amounts = {HEADER: "order_amount", DETAIL: "price"}
        parts = [self.pending(side, consumer).select(
            F.lit(STREAM_NAMES[side]).alias("stream_name"), F.col(ROW_KEYS[side]).alias("row_id"),
            F.col(amounts[side]).alias("amount"), "action", "is_update") for side in SIDES]
        return parts[0].unionByName(parts[1])
