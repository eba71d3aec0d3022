"""Staged CSV files: the shared dialect, typed reads and exactly-once loads.

Staged files carry no header and bind to the declared columns by position.
Dialect: comma separator, double-quote quoting with a doubled quote inside
quotes, an unquoted empty field or ``\\N`` is NULL, a quoted empty field is an
empty string, white space around fields is data, every file below the prefix
is read.  Any field that does not
convert to its declared type fails the read (FAILFAST), and so does text longer
than a varchar limit or health-metrics text that is not JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schemas import RAW_TABLE_DDL, VARCHAR_LIMITS, VARIANT_COLUMNS, struct
from kerbside.sources.json_text import json_value
from kerbside.sources.records import conversions, file_records, store_records

REJECTED_DDL = "file_name string, line_number bigint, failing_column string, record string"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

READ_OPTIONS = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N",
    "mode": "FAILFAST", "recursiveFileLookup": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N",
    "emptyValue": '""', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


# File streams forget files older than this compared with the newest one: a late file with an old
# date would never load, and an old one would load again when touched.  So no file is ever too old;
# the stream's log keeps one entry per file.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}

# Spark's error conditions for content that does not fit the declared table.
CONTENT_ERRORS = ("MALFORMED_RECORD", "MALFORMED_CSV", "MALFORMED_VARIANT", "CAST_INVALID_INPUT",
                  "CAST_OVERFLOW", "NUMERIC_VALUE_OUT_OF_RANGE", "USER_RAISED_EXCEPTION")


def read_stage_csv(spark: SparkSession, path: str, ddl: str, streaming: bool = False) -> DataFrame:
    """All CSV files below ``path`` with the declared schema, by position."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    return reader.schema(struct(ddl)).options(**READ_OPTIONS).csv(path)


def read_stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below ``path`` as a stream: file_name, block (its start in the file), record."""
    lines = spark.readStream.options(**FILE_STREAM_OPTIONS).options(lineSep="\n", recursiveFileLookup="true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("record"))


def write_stage_csv(df: DataFrame, path: str, mode: str = "error", compression: str = "none") -> None:
    """Write ``df`` in the staging dialect (no header, columns in table order).

    Loads recognize compressed files by their name.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path, compression=compression)


def _checked_length(c: Column, name: str, limit: int) -> Column:
    ok = c.isNull() | (F.length(c) <= limit)
    return F.when(F.assert_true(ok, F.lit(f"{name} longer than {limit}")).isNull(), c)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Fit rows to a declared raw table: types, varchar lengths, semi-structured text.

    Columns bind by position.  A violated length or invalid JSON raises when
    the rows are computed, so a load fails as a whole.
    """
    schema = struct(RAW_TABLE_DDL[table])
    limits = VARCHAR_LIMITS.get(table, {})
    variants = set(VARIANT_COLUMNS.get(table, []))
    out = []
    for field, src in zip(schema.fields, df.columns):
        c = F.col(src).cast(field.dataType)
        if field.name in limits:
            c = _checked_length(c, field.name, limits[field.name])
        if field.name in variants:
            value, valid = json_value(c)
            checked = F.assert_true(c.isNull() | valid, F.lit(f"{field.name} is not JSON"))
            c = F.when(checked.isNull(), value)
        out.append(c.alias(field.name))
    return df.select(*out)


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_loaded: int
    error: str | None = None


class StageLoader:
    """Loads staged files into typed raw tables, each file exactly once.

    Tables named in ``multiline`` may have line breaks inside quoted text; by default every line is a
    record.  With ``quarantine`` on, records that don't convert are stored apart (``read_quarantine``) and the
    rest of their file loads; by default such a record fails the load.

    A streaming file source over the table's prefix remembers, in its
    checkpoint, which files it has taken; ``trigger(availableNow=True)`` turns
    it into a bulk load of everything new.  Each micro-batch is written as its
    own ``load_id=<batch>`` folder of the table, so a replayed batch replaces
    its own folder and never duplicates rows.
    """

    def __init__(self, spark: SparkSession, stage_root: str, warehouse_root: str,
                 multiline: tuple[str, ...] = (), quarantine: bool = False):
        self.spark = spark
        self.multiline = multiline
        self.quarantine = quarantine
        self.stage_root = stage_root.rstrip("/")
        self.warehouse_root = warehouse_root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.warehouse_root}/{table}"

    def checkpoint(self, table: str) -> str:
        return f"{self.warehouse_root}/_loads/{table}"

    def read_table(self, table: str) -> DataFrame:
        """The loaded table (empty before the first load)."""
        loaded = self._loaded(table)
        if loaded is None:
            return conform(self.spark.createDataFrame([], RAW_TABLE_DDL[table]), table)
        return loaded.drop("load_id")

    def _loaded(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.table_path(table))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return None

    def last_load(self, table: str) -> int:
        """The number of the latest load of ``table``, or -1 before the first."""
        loaded = self._loaded(table)
        return -1 if loaded is None else loaded.agg(F.coalesce(F.max("load_id"), F.lit(-1))).first()[0]

    def read_loads(self, table: str, after: int, upto: int) -> DataFrame:
        """Rows of the loads numbered ``after`` + 1 to ``upto``."""
        loaded = self._loaded(table)
        if loaded is None:
            return self.read_table(table)
        return loaded.filter((F.col("load_id") > after) & (F.col("load_id") <= upto)).drop("load_id")

    def quarantine_path(self, table: str) -> str:
        return f"{self.warehouse_root}/_quarantine/{table}"

    def read_quarantine(self, table: str) -> DataFrame:
        """Records kept out of ``table``: file_name, line_number, failing_column, record."""
        return self.spark.read.schema(REJECTED_DDL).parquet(self.quarantine_path(table))

    def _as_records(self, table: str) -> bool:
        return self.quarantine or table in self.multiline

    def _write_batch(self, table: str, counts: list[int]):
        def write(batch: DataFrame, batch_id: int) -> None:
            target = f"{self.table_path(table)}/load_id={batch_id}"
            if self._as_records(table):
                records = file_records(batch, quoted_breaks=table in self.multiline)
                if self.quarantine:
                    store_records(records, table, target, f"{self.quarantine_path(table)}/load_id={batch_id}")
                else:
                    found = conversions(records, table)
                    why = F.concat(F.lit("record does not convert: "), F.col("file_name"), F.lit(" line "),
                                   F.col("line_number").cast("string"))
                    # Not a filter: Spark could apply that to single lines, before records are joined.
                    checked = F.when(F.assert_true(F.col("loads"), why).isNull(), F.col("row"))
                    found.select(checked.alias("row")).select("row.*").write.mode("overwrite").parquet(target)
            else:
                conform(batch, table).write.mode("overwrite").parquet(target)
            counts.append(self.spark.read.parquet(target).count())
        return write

    def _start(self, table: str, prefix: str | None, counts: list[int],
               trigger: dict | None = None):
        source = f"{self.stage_root}/{prefix or table}"
        stream = (read_stage_lines(self.spark, source) if self._as_records(table) else
                  read_stage_csv(self.spark, source, RAW_TABLE_DDL[table], streaming=True))
        return (stream.writeStream.foreachBatch(self._write_batch(table, counts))
                .option("checkpointLocation", self.checkpoint(table))
                .trigger(**(trigger or {"availableNow": True}))
                .queryName(f"load_{table}").start())

    def start_continuous(self, table: str, interval: str = "1 minute",
                         prefix: str | None = None):
        """Keep ``table`` current: load newly landed files every ``interval``.

        Returns the running ``StreamingQuery``; stopping and starting again
        resumes from the checkpoint, so files that landed meanwhile load once.
        """
        return self._start(table, prefix, [], {"processingTime": interval})

    @staticmethod
    def _finish(table: str, query, counts: list[int]) -> LoadResult:
        try:
            query.awaitTermination()
        except Exception as exc:
            if not any(condition in str(exc) for condition in CONTENT_ERRORS):
                raise
            return LoadResult(table, "FAILED", 0, str(exc).splitlines()[0][:300])
        return LoadResult(table, "LOADED", sum(counts))

    def copy_into(self, table: str, prefix: str | None = None) -> LoadResult:
        """Load every not yet loaded file below ``<stage_root>/<prefix>`` into ``table``."""
        counts: list[int] = []
        return self._finish(table, self._start(table, prefix, counts), counts)

    def copy_into_all(self, tables: list[str]) -> list[LoadResult]:
        """Load several tables at once: one streaming query per table, run together."""
        started = []
        for table in tables:
            counts: list[int] = []
            started.append((table, self._start(table, None, counts), counts))
        return [self._finish(table, query, counts) for table, query, counts in started]


def load_results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.status, r.rows_loaded) for r in results],
        "table_name string, status string, rows_loaded bigint")
