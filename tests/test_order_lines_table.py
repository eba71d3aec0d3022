"""The stored order lines equal the full join, whatever lands first and wherever the job stops."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from kerbside.plans.harmonized import analytics_orders
from kerbside.sources.staging import StageLoader, write_stage_csv
from kerbside.streaming.order_lines import OrderLinesTable
from tests.builders import frame, header, line, small_world

HEADERS = [header(1, "2022-01-31"), header(2, "2022-02-01"), header(2, "2022-02-01"), header(3, "2022-02-02", truck_id=99)]
LINES = [line(1, 1, "1"), line(2, 2, "2"), line(2, 2, "2"), line(3, 3, "3"), line(4, 4, "4"), line(5, None, "5")]


@pytest.mark.parametrize("steps", [[("d", 0, 3), ("h", 0, 2), ("d", 3, 6), ("h", 2, 4)], [("h", 1, 4), ("d", 0, 6), ("h", 0, 1)]])
def test_pairs_appear_once_when_complete(spark, tmp_path, steps, monkeypatch):
    t = small_world(spark, order_header=HEADERS, order_detail=LINES)

    def table():
        return OrderLinesTable(StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/raw"), f"{tmp_path}/lines", t)
    for side in ("order_header", "order_detail"):
        os.makedirs(f"{tmp_path}/stage/{side}")
    for n, (side, start, end) in enumerate(steps):
        name, rows = ("order_header", HEADERS) if side == "h" else ("order_detail", LINES)
        write_stage_csv(frame(spark, name, rows[start:end]).coalesce(1), f"{tmp_path}/stage/{name}/{n}")
        if n == 1:
            # A refresh that stops before its mark is written leaves nothing behind that counts.
            cut = table()
            with monkeypatch.context() as m:
                m.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    cut.refresh()
        table().refresh()
    done = table().refresh()
    stored, full = table().read(), analytics_orders(t)
    assert stored.columns == full.columns and Counter(stored.collect()) == Counter(full.collect())
    os.utime(next(p for p in (tmp_path / "stage" / "order_header").rglob("*.csv")))
    assert table().refresh() == done
    january = table().read("2022-01")
    assert [r.order_id for r in january.collect()] == [1]
    plan = january._jdf.queryExecution().toString()
    assert "month" in plan.rpartition("PartitionFilters: [")[2].partition("]")[0]


def test_refresh_shuffles_for_its_joins_only(spark, tmp_path, monkeypatch):
    t = small_world(spark, order_header=HEADERS, order_detail=LINES)
    for side, rows in (("order_header", HEADERS), ("order_detail", LINES)):
        write_stage_csv(frame(spark, side, rows), f"{tmp_path}/stage/{side}/0", compression="gzip")
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().toString()
        write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    table = OrderLinesTable(StageLoader(spark, f"{tmp_path}/stage", f"{tmp_path}/raw"), f"{tmp_path}/lines", t)
    number = table.refresh()
    assert Counter(table.read().collect()) == Counter(analytics_orders(t).collect())
    assert "Repartition" not in plans[f"{tmp_path}/lines/refresh={number}"]
