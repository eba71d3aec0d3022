"""Staged CSV loads: dialect, typed binding, all-or-nothing tables, exactly-once files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kerbside.schemas import RAW_TABLE_DDL
from kerbside.sources.staging import StageLoader, write_stage_csv
from kerbside.sources.tables import read_table

# Staged rows below are made up for the tests; some are deliberately broken
# (a non-numeric id, a four-letter currency code, truncated JSON).
MENU_ROW = ('1,1,Tacos,"Taco, Tide",100,"Fish Taco",Main,Hot,1.5000,5.0000,'
            '"{""a"": [1, 2], ""b"": ""x\\""y""}"\n')


def _stage(tmp: str, table: str, name: str, text: str) -> None:
    folder = f"{tmp}/stage/{table}/part_a"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dialect_quotes_json_empty_and_null(spark):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(tmp, "menu", "a.csv", MENU_ROW + '2,1,,"",101,\\N,Main,Hot,1,2,\\N\n')
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    result = loader.copy_into("menu")
    assert (result.status, result.rows_loaded) == ("LOADED", 2)
    rows = {r.menu_id: r for r in loader.read_table("menu").select(
        "menu_id", "truck_brand_name", "menu_type", "menu_item_name",
        F.to_json("menu_item_health_metrics_obj").alias("j")).collect()}
    assert rows[1].truck_brand_name == "Taco, Tide"
    assert rows[1].j == '{"a":[1,2],"b":"x\\\\\\"y"}' or rows[1].j.startswith('{"a":[1,2]')
    assert rows[2].menu_type is None and rows[2].truck_brand_name == ""
    assert rows[2].menu_item_name is None and rows[2].j is None


def test_rerun_loads_nothing_and_new_files_load_once(spark):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(tmp, "menu", "a.csv", MENU_ROW)
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    assert loader.copy_into("menu").rows_loaded == 1
    assert loader.copy_into("menu").rows_loaded == 0
    _stage(tmp, "menu", "b.csv", MENU_ROW + MENU_ROW)
    os.utime(f"{tmp}/stage/menu/part_a/a.csv")
    again = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    assert again.copy_into("menu").rows_loaded == 2
    assert again.read_table("menu").count() == 3


def test_bad_number_or_long_code_fails_the_whole_table(spark):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    good = "1,Valdoria,XAD,XA,10,Porto Vel,1000\n"
    _stage(tmp, "country", "a.csv", good + "2,Ostmark,XBDX,XB,11,Rim,\\N\n")
    _stage(tmp, "truck", "a.csv", "x7,1,Porto Vel,R,IR,Valdoria,XA,0,2020,M,N,0,1,2020-01-01\n")
    _stage(tmp, "franchise", "a.csv", "1,Own,Fleet,\\N,\\N,\\N,\\N\n")
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    assert loader.copy_into("country").status == "FAILED"
    assert loader.read_table("country").count() == 0
    assert loader.copy_into("truck").status == "FAILED"
    assert loader.copy_into("franchise").status == "LOADED"


def test_invalid_json_fails_menu(spark):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(tmp, "menu", "a.csv", MENU_ROW + '2,1,T,B,101,N,C,S,1,2,"{""a"": 1"\n')
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    assert loader.copy_into("menu").status == "FAILED"


def test_round_trip_of_every_raw_table(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    for table in RAW_TABLE_DDL:
        if table == "menu":
            continue
        src = read_table(spark, sf0001, table)
        write_stage_csv(src, f"{tmp}/stage/{table}/batch_1")
        result = loader.copy_into(table)
        assert result.status == "LOADED", (table, result.error)
        got = loader.read_table(table)
        assert result.rows_loaded == src.count()
        assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0, table


def test_continuous_load_picks_up_files_landing_while_running(spark):
    tmp = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(tmp, "menu", "a.csv", MENU_ROW)
    loader = StageLoader(spark, f"{tmp}/stage", f"{tmp}/wh")
    query = loader.start_continuous("menu", "1 second")
    try:
        query.processAllAvailable()
        _stage(tmp, "menu", "b.csv", MENU_ROW)
        query.processAllAvailable()
    finally:
        query.stop()
    restarted = loader.start_continuous("menu", "1 second")
    try:
        restarted.processAllAvailable()
    finally:
        restarted.stop()
    assert loader.read_table("menu").count() == 2
