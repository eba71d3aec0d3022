"""Records of staged files: boundaries, fields and conversions, against Python's own csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.schemas import RAW_TABLE_DDL, struct
from kerbside.sources.records import conversions, file_records, split_fields
from kerbside.sources.staging import StageLoader

COUNTRY = "1,Valdoria,XAD,XA,10,Porto Vel,1000"


def first_fault(record: str):
    """(loads, failing column) of an order header record, field by field in Python."""
    if record.count('"') % 2:
        return False, None
    parts, texts, inside = [""], [], False
    for c in record:
        inside ^= c == '"'
        if c == "," and not inside:
            parts.append("")
        else:
            parts[-1] += c
    fields = struct(RAW_TABLE_DDL["order_header"]).fields
    if len(parts) != len(fields):
        return False, None
    texts = next(csv.reader(io.StringIO(record, newline="")))
    for field, part, text in zip(fields, parts, texts):
        kind = field.dataType.simpleString()
        if part in ("", "\\N") or kind == "string":
            ok = field.name != "order_currency" or part in ("", "\\N") or len(text) <= 3
        elif kind == "bigint":
            ok = bool(re.fullmatch("-?[0-9]+", text)) and -2 ** 63 <= int(text) < 2 ** 63
        elif kind == "timestamp_ntz":
            ok = bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", text))
            try:
                dt.datetime.fromisoformat(text[:19])
            except ValueError:
                ok = False
        else:
            ok = bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)) and (kind == "double" or abs(Decimal(text)) < 10 ** 34)
        if not ok:
            return False, field.name
    return True, None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_equals_field_by_field_checks(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    got = Counter(map(tuple, jobs.quarantine_raw_rows(spark, tables_dir).collect()))
    want = Counter()
    for r in spark.read.parquet(f"{tables_dir}/staged_order_header.parquet").collect():
        loads, column = first_fault(r.record)
        if not loads:
            want[r.record_id, r.file_name, r.line_number, column, r.record] += 1
    assert got == want and len({column for _, _, _, column, _ in want}) > 3


def test_fields_and_odd_values(spark):
    # Made-up records, deliberately broken.
    rows = {'a,"b,c","d""e",,\\N,""': ["a", '"b,c"', '"d""e"', "", "\\N", '""'], 'a"b': None, "": [""], "﷐m,﷐": ["﷐m", "﷐"]}
    got = spark.createDataFrame([(r,) for r in rows], "record string").select("record", split_fields(F.col("record")).alias("f"))
    assert {r.record: r.f for r in got.collect()} == rows
    records = [COUNTRY, COUNTRY + ",", COUNTRY.replace("10", "10\n", 1), COUNTRY.replace("XAD", "XADX"), COUNTRY.replace("10,", '"",'),
               COUNTRY.replace("1,", "99999999999999999999,", 1), COUNTRY.replace("1,", "+1,", 1), COUNTRY.replace("1,", "١,", 1)]
    found = conversions(spark.createDataFrame([(r,) for r in records], "record string"), "country")
    assert [(r.loads, r.failing_column) for r in found.collect()] == [
        (True, None), (False, None), (False, "city_id"), (False, "iso_currency"), (False, "city_id"), *[(False, "country_id")] * 3]


def test_records_span_lines_and_blocks(spark, tmp_path):
    text = "".join(f'{i},"one\n\ntwo, {i}\n"\n' if i % 3 else f"{i},plain\r\n" for i in range(4000))
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(text, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = spark.read.option("lineSep", "\n").text(str(tmp_path)).select(
            F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("record"))
        assert lines.select("block").distinct().count() > 5
        got = sorted(map(tuple, file_records(lines).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, at = [], 1
    for i in range(4000):
        record = f'{i},"one\n\ntwo, {i}\n"' if i % 3 else f"{i},plain\r"
        want.append((at, record))
        at += record.count("\n") + 1
    assert got == [(name, *r) for name in ("a.csv", "b.csv") for r in want]


def test_loader_keeps_breaks_and_sets_bad_records_aside(spark, tmp_path):
    folder = tmp_path / "stage" / "country"
    os.makedirs(folder)
    (folder / "a.csv").write_text(COUNTRY.replace("Porto Vel", '"\nPorto\r\n ""Vel"""') + "\n" + COUNTRY + "\n")
    plain = StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/plain")
    assert plain.copy_into("country").status == "FAILED"
    whole = StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/whole", multiline=("country",))
    assert [whole.copy_into("country").rows_loaded for _ in range(2)] == [2, 0]
    assert {r.city for r in whole.read_table("country").collect()} == {"Porto Vel", '\nPorto\r\n "Vel"'}
    (folder / "b.csv").write_text("x" + COUNTRY + "\n" + COUNTRY + "\n")
    assert whole.copy_into("country").status == "FAILED"
    apart = StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/apart", multiline=("country",), quarantine=True)
    assert apart.copy_into("country").rows_loaded == 3
    bad, = apart.read_quarantine("country").collect()
    assert (os.path.basename(bad.file_name), bad.line_number, bad.failing_column, bad.record) == ("b.csv", 1, "country_id", "x" + COUNTRY)


def test_menu_loads_its_valid_rows(spark, tmp_path):
    folder = tmp_path / "stage" / "menu"
    os.makedirs(folder)
    row = '{},1,Tacos,Tide,100,Taco,Main,Hot,1.5,5,"{}"\n'
    (folder / "a.csv").write_text(row.format(1, '{""a"": 1}') + row.format(2, '{""a"": ') + row.format(3, '1,""end""] x'))
    loader = StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/wh", quarantine=True)
    assert loader.copy_into("menu").rows_loaded == 1
    assert loader.read_table("menu").select(F.to_json("menu_item_health_metrics_obj")).first()[0] == '{"a":1}'
    assert [(r.line_number, r.failing_column) for r in loader.read_quarantine("menu").orderBy("line_number").collect()] == [
        (2, "menu_item_health_metrics_obj"), (3, "menu_item_health_metrics_obj")]
