"""Hand-sized cases for the semantic traps of the sales and weather datasets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.functions.conversions import (
    fahrenheit_to_celsius, inch_to_millimeter, register_conversion_functions)
from kerbside.plans import harmonized, sales, series, weather
from tests.builders import header, line, small_world, weather as wrow

CITY = ("Valdoria", "Porto Vel")


def test_sales_counted_once_per_weather_row_only_in_fanout(spark):
    t = small_world(
        spark,
        order_header=[header(1, "2022-02-03")],
        order_detail=[line(1, 1, "10"), line(2, 1, "5")],
        history_day=[wrow("00001", "2022-02-03", temp_f="32", precip="1", wind="10"),
                     wrow("00002", "2022-02-03", temp_f="50", precip="0", wind="30")])
    fan = weather.weather_sales(t, *CITY, "2022-02", "fanout").collect()
    once = weather.weather_sales(t, *CITY, "2022-02", "once").collect()
    assert fan[0].daily_sales == Decimal("30.0000")
    assert once[0].daily_sales == Decimal("15.0000")
    assert once[0].avg_temperature_fahrenheit == Decimal("41.00")
    assert once[0].avg_temperature_celsius == Decimal("5.00")
    assert once[0].avg_precipitation_millimeters == Decimal("12.70")
    assert once[0].max_wind_speed_100m_mph == Decimal("30.00")


def test_unit_conversions(spark):
    df = spark.createDataFrame([("212",), ("32",), ("-40",), (None,)], "f string").select(
        fahrenheit_to_celsius(F.col("f").cast("decimal(10,2)")).alias("c"))
    assert [r.c for r in df.collect()] == [Decimal("100.0001"), Decimal("0.0000"),
                                           Decimal("-40.0000"), None]
    mm = spark.range(1).select(inch_to_millimeter(F.lit(1)).alias("mm")).collect()[0].mm
    assert mm == Decimal("25.4000")
    register_conversion_functions(spark)
    row = spark.sql("SELECT fahrenheit_to_celsius(212) AS c, inch_to_millimeter(1) AS m").first()
    assert (row.c, row.m) == (Decimal("100.0001"), Decimal("25.4000"))


def test_non_members_kept_in_lines_and_absent_from_metrics(spark):
    t = small_world(
        spark,
        order_header=[header(1, "2022-02-01", customer_id=1, location_id=2.0, total="3"),
                      header(2, "2022-02-01", customer_id=1, location_id=1.0, total="4"),
                      header(3, "2022-02-02", customer_id=1, location_id=2.0, total="5"),
                      header(4, "2022-02-02", customer_id=1, location_id=None),
                      header(5, "2022-02-02", customer_id=99, total="8")],
        order_detail=[line(1, 1, "3"), line(2, 5, "8")])
    lines = harmonized.order_lines(t).collect()
    assert {(r.order_id, r.customer_id) for r in lines} == {(1, 1), (5, None)}
    metrics = harmonized.loyalty_metrics(t).collect()
    assert len(metrics) == 1
    assert metrics[0].visited_location_ids_array == [1.0, 2.0]
    assert metrics[0].total_sales == Decimal("12.0000")


def test_fractional_location_matches_nothing(spark):
    t = small_world(spark, order_header=[header(1, "2022-02-01", location_id=1.5)],
                    order_detail=[line(1, 1, "3")])
    assert harmonized.order_lines(t).count() == 0
    reasons = [r.reason for r in harmonized.orphan_order_lines(t).collect()]
    assert reasons == ["no_location"]


def test_repeated_member_versions_multiply_lines(spark):
    member = {"customer_id": 1, "first_name": "Ana", "e_mail": "a@example.test"}
    changed = dict(member, e_mail="b@example.test")
    t = small_world(spark, customer_loyalty=[member, changed],
                    order_header=[header(1, "2022-02-01", customer_id=1, total="2")],
                    order_detail=[line(1, 1, "2")])
    assert harmonized.order_lines(t).count() == 2
    totals = sorted(r.total_sales for r in harmonized.loyalty_metrics(t).collect())
    assert totals == [Decimal("2.0000"), Decimal("2.0000")]


def test_days_without_sales_and_days_without_weather(spark):
    t = small_world(
        spark,
        order_header=[header(1, "2022-02-02")],
        order_detail=[line(1, 1, "7")],
        history_day=[wrow("00001", "2022-02-01", temp_f="40")])
    days = sales.city_daily_sales(t, *CITY, "2022-02-01", 3).collect()
    assert [(r.date.day, r.daily_sales) for r in days] == [
        (1, Decimal("0.0000")), (2, Decimal("7.0000")), (3, Decimal("0.0000"))]
    ws = weather.weather_sales(t, *CITY, "2022-02", "fanout").collect()
    assert [(r.date.day, r.daily_sales) for r in ws] == [(1, Decimal("0.0000"))]


def test_zero_sales_days_counts_null_priced_lines_as_sales(spark):
    t = small_world(spark, order_header=[header(1, "2022-02-02")],
                    order_detail=[line(1, 1, None)])
    zero = sales.zero_sales_days(t, "2022-02-01", "2022-02-03").collect()
    assert [r.date.day for r in zero] == [1, 3]
    dense = sales.dense_city_daily_sales(t, "2022-02-01", "2022-02-03").collect()
    assert [r.daily_sales for r in dense] == [Decimal("0.0000")] * 3


def test_chart_series_keeps_null_measures(spark):
    t = small_world(spark, order_header=[header(1, "2022-02-01")],
                    order_detail=[line(1, 1, "2500000")],
                    history_day=[wrow("00001", "2022-02-01", temp_f="40", wind="12")])
    rows = series.chart_series(weather.weather_sales(t, *CITY, "2022-02")).collect()
    got = {r.Measure: r.Value for r in rows}
    assert got == {"Daily Sales ($ millions)": 2.5, "Avg Temperature (°F)": 40.0,
                   "Avg Precipitation (in)": None, "Max Wind Speed (mph)": 12.0}
    axes = series.chart_axes(series.chart_series(weather.weather_sales(t, *CITY, "2022-02")))
    assert {r.Measure: r.axis for r in axes.collect()}["Daily Sales ($ millions)"] == "sales"


def test_chart_series_recent_window(spark):
    t = small_world(spark, history_day=[wrow("00001", "2022-02-01", temp_f="40"),
                                        wrow("00001", "2022-02-20", temp_f="41")])
    rows = series.chart_series(weather.weather_sales(t, *CITY, "2022-02"),
                               dt.date(2022, 3, 10), 30).collect()
    assert {r.DATE for r in rows} == {dt.date(2022, 2, 20)}


def test_month_over_month_fills_missing_months(spark):
    t = small_world(spark,
                    order_header=[header(1, "2022-01-10"), header(2, "2022-03-05")],
                    order_detail=[line(1, 1, "10"), line(2, 2, "20")])
    rows = sales.month_over_month_city_sales(t).orderBy("month").collect()
    assert [(r.month, r.sales, r.prev_sales, r.change_pct) for r in rows] == [
        ("2022-01", Decimal("10.0000"), None, None),
        ("2022-02", Decimal("0.0000"), Decimal("10.0000"), -100.0),
        ("2022-03", Decimal("20.0000"), Decimal("0.0000"), None)]


@pytest.mark.parametrize("mode", ["fanout", "once"])
def test_weather_sales_rejects_unknown_mode(spark, mode):
    t = small_world(spark)
    weather.weather_sales(t, *CITY, "2022-02", mode)
    with pytest.raises(ValueError):
        weather.weather_sales(t, *CITY, "2022-02", "twice")


def test_conflicting_member_versions_name_the_differing_columns(spark):
    from kerbside.plans import members
    # Made-up member records.
    a = {"customer_id": 1, "first_name": "Ana", "city": "Porto Vel", "e_mail": "a@example.test"}
    t = small_world(spark, customer_loyalty=[
        a, dict(a), dict(a, e_mail="b@example.test", city=None),
        {"customer_id": 2, "first_name": "Bo"}, {"customer_id": 2, "first_name": "Bo"}])
    rows = members.conflicting_loyalty_members(t).collect()
    assert [(r.customer_id, r.versions, r.differing_columns) for r in rows] == [
        (1, 2, ["city", "e_mail"])]


def test_health_metrics_parse_and_flag(spark):
    from kerbside.plans import quality
    # Made-up health-metrics text, one deliberately truncated.
    base = {"menu_id": 1, "menu_type_id": 1, "menu_item_id": 100}
    t = small_world(spark, menu=[
        dict(base, menu_item_health_metrics_obj='{"a": [1, 2], "b": "\\u00e9\\"x"}'),
        dict(base, menu_id=2, menu_item_id=101, menu_item_health_metrics_obj='{"a": 1'),
        dict(base, menu_id=3, menu_item_id=102, menu_item_health_metrics_obj=None)])
    rows = quality.parse_menu_health_metrics(t).select(
        "menu_item_id", F.to_json("health_metrics").alias("j"), "is_valid").collect()
    got = {r.menu_item_id: (r.j, r.is_valid) for r in rows}
    assert got[100] == ('{"a":[1,2],"b":"é\\"x"}', True)
    assert got[101] == (None, False) and got[102] == (None, None)


def test_truck_city_near_match(spark):
    from kerbside.plans import quality
    trucks = [{"truck_id": 1, "country": "Valdoria", "primary_city": "Porto Vel"},
              {"truck_id": 2, "country": "Valdoria", "primary_city": "PORTO VEL "},
              {"truck_id": 3, "country": "Valdoria", "primary_city": "Elsewhere"},
              {"truck_id": 4, "country": None, "primary_city": "Porto Vel"}]
    t = small_world(spark, truck=trucks)
    got = sorted((r.truck_id, r.near_match) for r in quality.unmatched_truck_cities(t).collect())
    assert got == [(2, True), (3, False), (4, False)]


def test_day_windows_do_not_depend_on_the_session_zone(spark):
    t = small_world(spark, order_header=[header(1, "2022-02-01"), header(2, "2022-02-03")],
                    order_detail=[line(1, 1, "4"), line(2, 2, "6")])
    utc = sales.city_daily_sales(t, *CITY, "2022-02-01", 3).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        far = sales.city_daily_sales(t, *CITY, "2022-02-01", 3).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert far == utc
    assert [r.daily_sales for r in utc] == [Decimal("4.0000"), Decimal("0.0000"),
                                            Decimal("6.0000")]


def test_order_line_columns_worked_out_by_hand(spark):
    t = small_world(
        spark,
        order_header=[header(1, "2022-02-01", customer_id=1, total="9"), header(2, "2022-02-01", truck_id=8),
                      header(3, "2022-02-01"), header(3, "2022-02-01")],
        order_detail=[line(11, 1, "4", quantity=2, line_number=0), line(12, 1, "5", menu_item_id=999),
                      line(13, 2, "6"), line(14, 3, "7"), line(15, None, "8"), line(16, 4, "1")])
    rows = harmonized.analytics_orders(t).collect()
    assert sorted(r.order_detail_id for r in rows) == [11, 14, 14]
    first, = (r.asDict() for r in rows if r.order_detail_id == 11)
    assert first == {
        "date": dt.date(2022, 2, 1), "order_id": 1, "truck_id": 7, "order_ts": dt.datetime(2022, 2, 1, 12),
        "order_detail_id": 11, "line_number": 0, "truck_brand_name": "Taco Tide", "menu_type": "Tacos",
        "primary_city": "Porto Vel", "region": None, "country": "Valdoria", "franchise_flag": 0,
        "franchise_id": 1, "franchisee_first_name": "Own", "franchisee_last_name": "Fleet", "location_id": 1,
        "customer_id": 1, "first_name": "Ana", "last_name": "Sol", "e_mail": "ana@example.test",
        "phone_number": None, "children_count": None, "gender": None, "marital_status": None,
        "menu_item_id": 100, "menu_item_name": "Fish Taco", "quantity": 2, "unit_price": Decimal(4),
        "price": Decimal(4), "order_amount": Decimal(9), "order_tax_amount": None,
        "order_discount_amount": None, "order_total": Decimal(9)}


def test_daily_weather_worked_out_by_hand(spark):
    t = small_world(
        spark,
        postal_codes=[{"postal_code": "00001", "country": "XA", "city_name": "Porto"},
                      {"postal_code": "00001", "country": "XB", "city_name": "Elsewhere"}],
        history_day=[wrow("00001", "2022-02-01", temp_f="40"), wrow("00001", "2022-02-01", city="Inland"),
                     wrow("00009", "2022-02-01"), wrow("00001", "2022-03-01", wind="5")])
    rows = weather.daily_weather(t).collect()
    assert sorted((r.date_valid_std, r.city_name, r.city, r.country_desc, r.yyyy_mm, r.avg_temperature_air_2m_f)
                  for r in rows) == [
        (dt.date(2022, 2, 1), "Porto Vel", "Porto", "Valdoria", "2022-02", Decimal(40)),
        (dt.date(2022, 3, 1), "Porto Vel", "Porto", "Valdoria", "2022-03", None)]


def test_repeated_truck_rows_count_each_line_per_row(spark):
    truck = {"truck_id": 7, "menu_type_id": 1, "primary_city": "Porto Vel", "country": "Valdoria",
             "franchise_flag": 0, "franchise_id": 1, "ev_flag": 1}
    t = small_world(spark, truck=[truck, dict(truck, ev_flag=0)], order_header=[header(1, "2022-02-01")],
                    order_detail=[line(1, 1, "3")])
    # The order line itself is doubled by the two truck rows, then counted for either flag.
    assert {r.ev_flag: r.sales for r in sales.ev_fleet_sales(t).collect()} == {0: Decimal(6), 1: Decimal(6)}
