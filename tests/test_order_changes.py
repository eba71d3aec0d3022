"""Deletes, updates and inserts of orders: the log, its consumers and the table kept right by them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.streaming.changelog import OrderChanges
from kerbside.streaming.corrections import WeatherSalesCorrections
from kerbside.streaming.feeds import DETAIL, HEADER
from kerbside.streaming.refresh import delta_weather_sales, join_order_deltas
from tests.builders import frame, header, line, small_world, weather as wrow

SEEDED, LATER = dt.datetime(2022, 3, 1, 8), dt.datetime(2022, 3, 1, 9)


@pytest.fixture
def world(spark, tmp_path):
    """Two weather rows a day; order 1 has two lines, order 2 is stored twice, line 4 has no order."""
    t = small_world(
        spark, order_header=[header(1, "2022-02-01"), header(2, "2022-02-02"), header(2, "2022-02-02")],
        order_detail=[line(1, 1, "1.005"), line(2, 1, "2"), line(3, 2, "4"), line(4, None, "8")],
        history_day=[wrow(p, f"2022-02-0{d}", temp_f="40") for p in ("00001", "00002") for d in (1, 2, 3)])
    t.order_header.write.parquet(f"{tmp_path}/header")
    t.order_detail.write.parquet(f"{tmp_path}/detail")
    log = OrderChanges(spark, f"{tmp_path}/log", f"{tmp_path}/header", f"{tmp_path}/detail").open()
    return log, WeatherSalesCorrections(log, f"{tmp_path}/table", t), t


def table(df):
    return {r.date.day: (r.daily_sales, r.last_updated) for r in df.collect()}


def test_sales_follow_every_kind_of_change(world):
    log, kept, _ = world
    start = {1: (Decimal("6.01"), SEEDED), 2: (Decimal(16), SEEDED), 3: (Decimal(0), SEEDED)}
    assert table(kept.seed("Valdoria", "Porto Vel", "2022-02", SEEDED)) == start
    assert table(kept.refresh(LATER)) == start
    log.update(DETAIL, F.col("order_detail_id") == 1, price=F.lit("1.0075"))
    log.update(HEADER, F.col("order_id") == 1, order_channel=F.lit("Kiosk"))
    assert table(kept.refresh(LATER)) == start | {1: (Decimal("6.02"), LATER)}
    last = LATER + dt.timedelta(hours=1)
    log.update(HEADER, F.col("order_id") == 2, order_ts=F.expr("order_ts + INTERVAL 1 DAY"))
    log.delete(DETAIL, F.col("order_id") == 1)
    moved = {1: (Decimal(0), last), 2: (Decimal(0), last), 3: (Decimal(16), last)}
    assert table(kept.refresh(last)) == moved
    assert table(kept.refresh(last + dt.timedelta(hours=1))) == moved


def test_refresh_leaves_out_orders_of_other_days(spark, world):
    log, kept, _ = world
    kept.seed("Valdoria", "Porto Vel", "2022-02", SEEDED)
    log.insert(HEADER, frame(spark, HEADER, [header(8, "2022-02-03"), header(9, "2022-04-03"), header(10, "2022-02-03", truck_id=99)]))
    log.insert(DETAIL, frame(spark, DETAIL, [line(n, n, "5") for n in (8, 9, 10)]))
    assert [(r.s_date.day, r.s_date.month, r.more) for r in kept.changed_days(0, 2).collect()] == [(3, 2, Decimal(5))]


def test_log_nets_rows_and_keeps_failed_consumers_waiting(spark, world):
    log, _, _ = world
    log.delete(HEADER, F.col("order_id") == 2)
    log.insert(HEADER, frame(spark, HEADER, [header(2, "2022-02-02"), header(9, "2022-02-03")]))
    log.update(DETAIL, F.col("order_id").isNull(), quantity=F.lit(1))
    assert sorted(r.order_id for r in log.rows(HEADER).collect()) == [1, 2, 9]
    pending = sorted((r.order_id, r.action, r.is_update) for r in log.pending(HEADER, "c").collect())
    assert pending == [(2, "DELETE", False), (9, "INSERT", False)] and log.pending(DETAIL, "c").count() == 0

    def fails(headers, lines):
        raise ValueError("stopped")
    with pytest.raises(ValueError):
        log.consume("c", fails)
    assert log.pending(HEADER, "c").count() == 2
    seen = []
    log.consume("c", lambda headers, lines: seen.append(headers.count()))
    assert seen == [2] and log.pending(HEADER, "c").count() == 0 and log.pending(HEADER, "other").count() == 2


def test_scheduled_pairing_takes_only_inserted_headers(spark, world):
    log, _, t = world
    log.delete(HEADER, F.col("order_id") == 1)
    log.insert(HEADER, frame(spark, HEADER, [header(9, "2022-02-03")]))
    log.insert(DETAIL, frame(spark, DETAIL, [line(9, 9, "3"), line(10, 1, "5")]))
    found = []
    log.consume("refresh", lambda headers, lines: found.extend(
        delta_weather_sales(join_order_deltas(headers, lines), t, "Valdoria", "Porto Vel").collect()))
    assert [(r.date.day, r.daily_sales) for r in found] == [(3, Decimal(6))]
