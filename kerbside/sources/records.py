"""Records of staged CSV files as text: where they begin and end, their fields, and whether those convert.

A line break within quotes belongs to the text, one outside always ends a record.  Whether a line begins
within quotes depends on every quote before it in its file, so quotes are first counted per file block;
running totals of these few counts then tell each block how it begins.  A large file is thus split over many
tasks like a small one.  Only the lines of records that span several are grouped again.

A record loads if it splits into as many fields as its table has columns and each field converts:
integers are digits with an optional minus, other numbers may have a point and more digits, dates and
times must exist, text must keep to its column's length and JSON columns must hold JSON.  NULL always
converts; a quoted empty field is an empty string, which only a text column takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, StringType, TimestampNTZType

from kerbside.schemas import RAW_TABLE_DDL, VARCHAR_LIMITS, VARIANT_COLUMNS, struct
from kerbside.sources.json_text import json_value

# Stands for a comma outside quotes while a record is cut; MARK itself is written MARK + "m" meanwhile.
MARK = "\ufdd0"

INTEGER = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _quotes(text: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit('"'), F.lit("")))


def file_records(lines: DataFrame, quoted_breaks: bool = True) -> DataFrame:
    """(file_name, line_number, record) of text lines with the columns file_name, block and record.

    ``lines`` must come straight from the file scan, whose tasks keep the order of lines.  Without
    ``quoted_breaks`` every line is a record.
    """
    lines = lines.select("file_name", "block", "record", (_quotes("record") if quoted_breaks else F.lit(0)).alias("quotes"),
                         F.monotonically_increasing_id().alias("place"))
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
                           F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"))
    within = Window.partitionBy("file_name", "block").orderBy("place")
    lines = lines.withColumn("nth", F.row_number().over(within)).withColumn("seen", F.sum("quotes").over(within))
    after = F.col("quotes_before") + F.col("seen")
    lines = lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("lines_before") + F.col("nth")).alias("line_number"), "record",
        ((after - F.col("quotes")) % 2 == 1).alias("continues"), (after % 2 == 1).alias("open"))
    whole = lines.filter(~F.col("continues") & ~F.col("open")).select("file_name", "line_number", "record")
    order = Window.partitionBy("file_name").orderBy("line_number")
    parts = lines.filter(F.col("continues") | F.col("open")).withColumn(
        "nth", F.sum((~F.col("continues")).cast("int")).over(order))
    joined = parts.groupBy("file_name", "nth").agg(
        F.min("line_number").alias("line_number"),
        F.sort_array(F.collect_list(F.struct("line_number", "record"))).alias("parts"))
    joined = joined.select("file_name", "line_number", F.array_join(F.col("parts.record"), "\n").alias("record"))
    return whole.unionByName(joined).filter(F.col("record") != "")


def split_fields(record: Column) -> Column:
    """The record's fields as written, or NULL if a quote never closes."""
    pieces = F.split(F.replace(record, F.lit(MARK), F.lit(MARK + "m")), '"')
    # Every second piece lies within quotes; commas elsewhere separate fields.
    marked = F.transform(pieces, lambda piece, n: F.when(
        n % 2 == 0, F.replace(piece, F.lit(","), F.lit(MARK + ","))).otherwise(piece))
    fields = F.split(F.array_join(marked, '"'), MARK + ",")
    return F.when(F.size(pieces) % 2 == 1, F.transform(fields, lambda f: F.replace(f, F.lit(MARK + "m"), F.lit(MARK))))


def field_text(field: Column) -> Column:
    """A field's text without its quotes; NULL for an empty field or ``\\N`` without quotes."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, inner).when(~field.isin("", "\\N"), field)


def convert(text: Column, kind: DataType) -> Column:
    """The text as a value of the declared type, or NULL if it isn't written as one."""
    if isinstance(kind, StringType):
        return text
    pattern = {DecimalType: NUMBER, DoubleType: NUMBER, DateType: DAY, TimestampNTZType: TIME}.get(type(kind), INTEGER)
    value = F.when(text.rlike(pattern), text.try_cast(kind))
    return F.when(F.abs(value) < float("inf"), value) if isinstance(kind, DoubleType) else value


def conversions(records: DataFrame, table: str) -> DataFrame:
    """``records`` with ``row`` (the typed row of ``table``) and whether and where a record fails.

    ``loads`` tells whether it converts.  ``failing_column`` names the first column that doesn't; it is NULL
    if the record splits into too few or too many fields.
    """
    declared = struct(RAW_TABLE_DDL[table]).fields
    limits, variants = VARCHAR_LIMITS.get(table, {}), VARIANT_COLUMNS.get(table, [])
    found = records.withColumn("__fields", split_fields(F.col("record")))
    fits = F.coalesce(F.size("__fields") == len(declared), F.lit(False))
    found = found.withColumn("__fits", fits).withColumn(
        "__texts", F.when(fits, F.transform("__fields", field_text)))
    values, faults = [], []
    for place, field in enumerate(declared):
        text = F.get("__texts", F.lit(place))
        value = convert(text, field.dataType)
        fault = text.isNotNull() & value.isNull()
        if field.name in limits:
            fault = F.length(text) > limits[field.name]
        if field.name in variants:
            value, valid = json_value(text)
            fault = text.isNotNull() & ~valid
        values.append(value.alias(field.name))
        faults.append(F.when(fault, F.lit(field.name)))
    failing = F.coalesce(*faults)
    found = found.withColumn("failing_column", failing)
    return found.withColumn("loads", F.col("__fits") & F.col("failing_column").isNull()).withColumn(
        "row", F.struct(*values)).drop("__fields", "__fits", "__texts")


def store_records(records: DataFrame, table: str, rows_path: str, rejected_path: str) -> None:
    """Write the typed rows of all records that convert, and the others with their failing column."""
    found = conversions(records, table)
    found.filter("loads").select("row.*").write.mode("overwrite").parquet(rows_path)
    found.filter("NOT loads").select(
        *[c for c in records.columns if c != "record"], "failing_column", "record").write.mode(
        "overwrite").parquet(rejected_path)
