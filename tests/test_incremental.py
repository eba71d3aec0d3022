"""Merge, simulated orders, change feeds and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.operators.merge import DuplicateSourceKey
from kerbside.plans import simulate, store
from kerbside.schemas import WEATHER_SALES_DDL, struct
from kerbside.streaming.changes import table_changes
from kerbside.streaming.feeds import DETAIL, HEADER, OrderFeeds
from kerbside.streaming.refresh import WeatherSalesRefresh, join_order_deltas
from tests.builders import frame, header, line, small_world, weather as wrow

CITY = ("Valdoria", "Porto Vel")
T0 = dt.datetime(2022, 3, 1, 8, 0)
T1 = dt.datetime(2022, 3, 1, 9, 0)


def stored(spark, rows):
    return spark.createDataFrame(rows, struct(WEATHER_SALES_DDL))


def ws_row(day, city, sales, temp="10.00", ts=T0):
    return (dt.date.fromisoformat(day), city, "Valdoria", Decimal(sales), Decimal(temp),
            Decimal("1.00"), Decimal("0.10"), Decimal("2.54"), Decimal("5.00"), ts)


def delta_rows(spark, rows):
    cols = ("date date, city_name string, country_desc string, daily_sales decimal(38,4), "
            "avg_temperature_fahrenheit decimal(38,2), avg_temperature_celsius decimal(38,2), "
            "avg_precipitation_inches decimal(38,2), avg_precipitation_millimeters decimal(38,2), "
            "max_wind_speed_100m_mph decimal(38,2)")
    return spark.createDataFrame(rows, cols)


def test_merge_adds_sales_replaces_weather_and_inserts(spark):
    target = stored(spark, [ws_row("2022-02-01", "Porto Vel", "100.00"),
                            ws_row("2022-02-02", "Porto Vel", "7.00"),
                            ws_row("2022-02-03", None, "1.00")])
    d = (Decimal("25.0049"), Decimal("20.00"), Decimal("-6.67"), Decimal("0.50"),
         Decimal("12.70"), Decimal("40.00"))
    source = delta_rows(spark, [(dt.date(2022, 2, 1), "Porto Vel", "Valdoria", *d),
                                (dt.date(2022, 2, 3), None, "Valdoria", *d),
                                (dt.date(2022, 2, 5), "Porto Vel", "Valdoria", *d)])
    merged = store.merge_weather_sales(target, source, T1).collect()
    out = {(r.date.day, r.city_name): r for r in merged}
    assert out[(1, "Porto Vel")].daily_sales == Decimal("125.00")
    assert out[(1, "Porto Vel")].avg_temperature_fahrenheit == Decimal("20.00")
    assert out[(1, "Porto Vel")].last_updated == T1
    assert out[(2, "Porto Vel")].last_updated == T0
    assert out[(2, "Porto Vel")].daily_sales == Decimal("7.00")
    assert out[(5, "Porto Vel")].daily_sales == Decimal("25.00")
    assert len(merged) == 5 and sum(r.city_name is None for r in merged) == 2, \
        "NULL key parts never match: the target's and the source's NULL-city rows both stay"


def test_merge_rejects_repeated_source_keys(spark):
    target = stored(spark, [ws_row("2022-02-01", "Porto Vel", "1.00")])
    d = (Decimal("1"), None, None, None, None, None)
    source = delta_rows(spark, [(dt.date(2022, 2, 1), "Porto Vel", "Valdoria", *d)] * 2)
    with pytest.raises(DuplicateSourceKey):
        store.merge_weather_sales(target, source, T1)


def test_seed_and_merge_compute_their_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    rows = stored(spark, [ws_row("2022-02-01", "Porto Vel", "100.00")])
    rows = rows.mapInArrow(counted, rows.schema)
    ws = store.WeatherSalesStore(spark, str(tmp_path / "ws"))
    assert ws.seed(rows).count() == 1 and seen.value == 1
    assert store.merge_weather_sales(ws.read(), rows, T1).count() == 1 and seen.value == 2


def test_store_versions_make_replays_idempotent(spark):
    ws = store.WeatherSalesStore(spark, tempfile.mkdtemp(prefix="ws-", dir="/tmp"))
    ws.seed(stored(spark, [ws_row("2022-02-01", "Porto Vel", "100.00")]))
    d = (Decimal("25"), None, None, None, None, None)
    source = delta_rows(spark, [(dt.date(2022, 2, 1), "Porto Vel", "Valdoria", *d)])
    for _ in range(2):
        base = ws.latest_version(below=1)
        ws.write(store.merge_weather_sales(ws.read(base), source, T1), 1)
    assert ws.read().first().daily_sales == Decimal("125.00")


def test_clone_takes_every_line_and_refuses_collisions(spark):
    h = frame(spark, "order_header", [header(i, "2022-02-01") for i in (1, 2, 3)])
    d = frame(spark, "order_detail", [line(10 + i, i, "1") for i in (1, 2, 3)]
              + [line(20, 3, "2")])
    nh, nd = simulate.cloned_rows(h, d, 5, 1000, T1)
    assert sorted(r.order_id for r in nh.collect()) == [1001, 1002, 1003]
    assert {r.order_ts for r in nh.collect()} == {T1}
    assert sorted((r.order_detail_id, r.order_id) for r in nd.collect()) == [
        (1011, 1001), (1012, 1002), (1013, 1003), (1020, 1003)]
    h2, d2 = h.unionByName(nh), d.unionByName(nd)
    assert simulate.orphaned_clone_lines(h2, d2, 1000).count() == 0
    nh2, nd2 = simulate.cloned_rows(h2, d2, 5, 1000, T1)
    with pytest.raises(simulate.IdCollision):
        simulate.check_no_collision(h2, nh2, "order_id")
    ph, pd_ = simulate.purge_simulated(h2, d2, 1000)
    assert sorted(ph.collect()) == sorted(h.collect())
    assert sorted(pd_.collect()) == sorted(d.collect())
    audit = {r.table_name: r.simulated_records_remaining
             for r in simulate.simulated_remaining(ph, pd_, 1000).collect()}
    assert audit == {"order_header": 0, "order_detail": 0}


def test_table_changes_as_multisets(spark):
    old = frame(spark, "order_header", [header(1, "2022-02-01"), header(1, "2022-02-01"),
                                        header(2, "2022-02-01"), header(3, "2022-02-01")])
    new = frame(spark, "order_header", [header(1, "2022-02-01"),
                                        header(2, "2022-02-01", order_channel="Kiosk"),
                                        header(3, "2022-02-01"), header(4, "2022-02-02")])
    ch = table_changes(old, new, "order_id").collect()
    got = sorted((r.order_id, r.action, r.is_update, r.order_channel) for r in ch)
    assert got == [(1, "DELETE", False, None), (2, "DELETE", True, None),
                   (2, "INSERT", True, "Kiosk"), (4, "INSERT", False, None)]


def test_deleted_headers_never_pair(spark):
    hs = frame(spark, "order_header", [header(1, "2022-02-01"), header(2, "2022-02-01")])
    hs = hs.withColumn("action", F.when(F.col("order_id") == 1, "INSERT").otherwise("DELETE"))
    ls = frame(spark, "order_detail", [line(1, 1, "1"), line(2, 2, "1"), line(3, None, "1")])
    assert [r.order_id for r in join_order_deltas(hs, ls).collect()] == [1]


def _refresh_world(spark, tmp, mode):
    """Starting tables in ``tmp``, feeds opened, a seeded store and the refresh job."""
    t = small_world(spark, history_day=[wrow("00001", "2022-02-01", temp_f="40"),
                                        wrow("00002", "2022-02-01", temp_f="42"),
                                        wrow("00001", "2022-02-02", temp_f="41")])
    t.order_header.write.parquet(f"{tmp}/start/order_header")
    t.order_detail.write.parquet(f"{tmp}/start/order_detail")
    feeds = OrderFeeds(spark, f"{tmp}/feeds", [f"{tmp}/start/order_header"],
                       [f"{tmp}/start/order_detail"]).open()
    ws = store.WeatherSalesStore(spark, f"{tmp}/ws")
    ws.seed(store.seed_rows(t, *CITY, "2022-02", T0))
    clock = iter(T0 + dt.timedelta(minutes=5 * i) for i in range(1, 100))
    return feeds, ws, WeatherSalesRefresh(feeds, ws, t, *CITY, mode, clock=lambda: next(clock))


def _sales(ws):
    return {r.date.day: r.daily_sales for r in ws.read().collect()}


@pytest.mark.parametrize("mode,expected", [("batch_local", Decimal("0.00")),
                                           ("complete", Decimal("20.00"))])
def test_header_then_line_in_later_refresh(spark, mode, expected):
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, mode)
    assert {r.records for r in feeds.pending_counts().collect()} == {0}
    feeds.append(HEADER, frame(spark, "order_header", [header(1, "2022-02-01")]))
    refresh.run_once()
    feeds.append(DETAIL, frame(spark, "order_detail", [line(1, 1, "10")]))
    counts = {r.stream_name: r.records for r in feeds.pending_counts().collect()}
    assert counts == {"order_header_stream": 0, "order_detail_stream": 1}
    refresh.run_once()
    assert _sales(ws)[1] == Decimal("0.00"), "no header pending: the line waits"
    feeds.append(HEADER, frame(spark, "order_header", [header(2, "2022-02-02")]))
    refresh.run_once()
    assert {r.records for r in feeds.pending_counts().collect()} == {0}
    assert _sales(ws)[1] == expected
    feeds.append(HEADER, frame(spark, "order_header", [header(3, "2022-02-02")]))
    refresh.run_once()
    assert _sales(ws)[1] == expected, "a later refresh does not count the line again"


@pytest.mark.parametrize("mode", ["batch_local", "complete"])
def test_line_waits_for_its_header(spark, mode):
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, mode)
    feeds.append(DETAIL, frame(spark, "order_detail", [line(1, 1, "10")]))
    refresh.run_once()
    assert ws.latest_version() == 0, "no header pending: no refresh"
    counts = {r.stream_name: r.records for r in feeds.pending_counts().collect()}
    assert counts == {"order_header_stream": 0, "order_detail_stream": 1}
    feeds.append(HEADER, frame(spark, "order_header", [header(1, "2022-02-02")]))
    refresh.run_once()
    assert _sales(ws)[2] == Decimal("10.00")
    refresh.run_once()
    assert _sales(ws)[2] == Decimal("10.00"), "rerun with nothing pending changes nothing"


def test_order_on_day_without_weather_is_consumed_without_row(spark):
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, "batch_local")
    before = sorted(ws.read().collect())
    feeds.append(HEADER, frame(spark, "order_header", [header(1, "2022-02-09")]))
    feeds.append(DETAIL, frame(spark, "order_detail", [line(1, 1, "10")]))
    refresh.run_once()
    assert sorted(ws.read().collect()) == before
    assert {r.records for r in feeds.pending_counts().collect()} == {0}


def test_new_day_rows_are_created_and_fanned_out(spark):
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, "batch_local")
    ws.seed(stored(spark, []))
    feeds.append(HEADER, frame(spark, "order_header", [header(1, "2022-02-01")]))
    feeds.append(DETAIL, frame(spark, "order_detail", [line(1, 1, "10")]))
    out = refresh.run_once().collect()
    assert [(r.date.day, r.daily_sales, r.avg_temperature_fahrenheit) for r in out] == [
        (1, Decimal("20.00"), Decimal("41.00"))]
    assert out[0].last_updated > T0


def test_null_key_spreading_matches_plain_left_join(spark):
    from kerbside.operators.joins import left_join_spread_nulls
    left = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(200)],
                                 "order_id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(4)] + [(1, "dup")],
                                  "k long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        spread = left_join_spread_nulls(left, right, "k", spread_by=F.col("order_id"))
        got = sorted(spread.select("order_id", "k", "v").collect())
        plain = sorted(left.join(right, "k", "left").select("order_id", "k", "v").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
    assert got == plain


def test_replayed_micro_batch_is_applied_once(spark):
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, "batch_local")
    h = frame(spark, "order_header", [header(1, "2022-02-01")])
    d = frame(spark, "order_detail", [line(1, 1, "10")])
    batch = (h.select(F.lit(HEADER).alias("side"), F.struct(*h.columns).alias("h"),
                      F.lit(None).cast(d.schema).alias("d"), F.lit("f1").alias("file_path"))
             .unionByName(d.select(F.lit(DETAIL).alias("side"),
                                   F.lit(None).cast(h.schema).alias("h"),
                                   F.struct(*d.columns).alias("d"),
                                   F.lit("f2").alias("file_path"))))
    refresh.process_batch(batch, 0)
    first = _sales(ws)
    refresh.process_batch(batch, 0)
    assert _sales(ws) == first and first[1] == Decimal("20.00")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=3, max_size=3),
       st.integers(0, 1))
def test_complete_mode_total_independent_of_arrival_split(spark, plan, extra_header_batch):
    """Three orders (two lines each) on a weather day; each order's header and lines land
    in the refresh numbered by ``plan``; every pair is counted once in the end."""
    tmp = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    feeds, ws, refresh = _refresh_world(spark, tmp, "complete")
    batches = [[] for _ in range(4)]
    for order, (h_at, l_at) in enumerate(plan, start=1):
        batches[h_at].append((HEADER, [header(order, "2022-02-01")]))
        batches[l_at].append((DETAIL, [line(10 * order, order, "1"),
                                       line(10 * order + 1, order, "2")]))
    batches[3].append((HEADER, [header(99, "2022-02-02")]))
    for step, landed in enumerate(batches):
        for side, rows in landed:
            feeds.append(side, frame(spark, side, rows))
        if landed or step == extra_header_batch:
            refresh.run_once()
    assert _sales(ws)[1] == Decimal("18.00"), "3 orders x 3.00 x 2 weather rows"


def test_parent_pick_handles_heavily_repeated_ids(spark):
    rows = [header(1, "2022-02-01")] * 50 + [header(i, "2022-02-01") for i in (5, 3, 9, 3)]
    h = frame(spark, "order_header", rows)
    assert [r.order_id for r in simulate.pick_parent_orders(h, 3, 1000).collect()] == [1, 3, 5]
    assert simulate.pick_parent_orders(h, 10, 4).count() == 2
