"""Physical plans: pushed-down date ranges, no Cartesian products, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.session import apply_settings
from kerbside.sources.tables import Tables
from kerbside.streaming.changes import table_changes

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

PLAN_JOBS = ["order_lines", "loyalty_metrics", "orphan_order_lines", "city_daily_sales",
             "daily_weather", "city_daily_temperature", "weather_sales_fanout",
             "weather_sales_all_cities", "zero_sales_days", "dense_city_daily_sales",
             "monthly_city_sales", "top_menu_items_by_city", "menu_item_margin",
             "month_over_month_city_sales", "validate_raw_orders", "repeated_raw_rows",
             "conflicting_loyalty_members", "sales_weather_regression",
             "weather_sales_correlation", "approx_order_total_quantiles", "chart_series",
             "customer_order_history", "loyalty_signup_cohorts", "unmatched_truck_cities"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_cartesian_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_month_filter_reaches_header_and_weather_scans(spark, sf0001):
    text = plan_text(jobs.weather_sales_fanout(spark, sf0001))
    assert "GreaterThanOrEqual(order_ts,2022-02-01T00:00)" in text
    assert "LessThan(order_ts,2022-03-01T00:00)" in text
    assert "GreaterThanOrEqual(date_valid_std,2022-02-01)" in text
    assert "EqualTo(country,Valdoria)" in text


def test_order_lines_prunes_columns_and_shuffles_lines_once(spark, sf0001):
    text = plan_text(jobs.order_lines(spark, sf0001))
    scan = [ln for ln in text.splitlines() if ln.startswith("ReadSchema: struct<order_detail_id")]
    assert scan and "order_item_discount_amount" not in scan[0]
    detail_exchanges = [ln for ln in text.splitlines()
                        if "hashpartitioning(d_order_id" in ln]
    assert len(detail_exchanges) <= 1


def test_daily_sales_prunes_to_needed_columns(spark, sf0001):
    text = plan_text(jobs.city_daily_sales(spark, sf0001))
    header_scan = [ln for ln in text.splitlines() if ln.startswith("ReadSchema: struct<order_id")]
    assert header_scan and "served_ts" not in header_scan[0]


def test_month_window_prunes_the_line_scan_by_order_id(spark, sf0001):
    text = plan_text(jobs.weather_sales_fanout(spark, sf0001))
    line_scans = [ln for ln in text.splitlines()
                  if ln.startswith("PushedFilters:") and "menu_item_id" in ln]
    assert any("GreaterThanOrEqual(order_id," in ln and "LessThanOrEqual(order_id," in ln
               for ln in line_scans)


def scans(df, table: str) -> int:
    return sum(ln.startswith("Location:") and f"/{table}.parquet" in ln for ln in plan_text(df).splitlines())


def test_monthly_changes_read_each_order_table_once(spark, sf0001):
    df = jobs.month_over_month_city_sales(spark, sf0001)
    assert (scans(df, "order_header"), scans(df, "order_detail")) == (1, 1)


def test_row_changes_read_each_state_once(spark, sf0001):
    header = Tables(spark, sf0001).order_header
    assert scans(table_changes(header, header.where("order_id > 10"), "order_id"), "order_header") == 2


@pytest.mark.parametrize("name", ["franchise_sales", "truck_utilization"])
def test_distinct_counts_expand_orders_not_lines(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    below = text[text.index("Expand ("):text.index("Join")]
    assert "HashAggregate (" in below, "lines are reduced between the joins and the expansion"


@pytest.mark.parametrize("name", ["top_menu_items_by_city", "franchise_sales"])
def test_smallest_names_do_not_sort_lines(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    above = text[:text.index("Join")]
    assert above.rindex("HashAggregate") > above.rfind("SortAggregate"), "lines are summed before names are compared"


def test_defect_counts_read_whole_order_rows_once(spark, sf0001):
    df = jobs.validate_raw_orders(spark, sf0001)
    assert (scans(df, "order_header"), scans(df, "order_detail")) == (2, 1)
    assert plan_text(df).count("ReadSchema: struct<order_id:bigint>") == 1, "the second header scan reads ids only"


def test_large_shuffles_are_read_by_small_tasks(spark):
    apply_settings(spark)
    keys = spark.range(8_000_000).groupBy(F.xxhash64("id").alias("key")).count()
    assert keys.select(F.spark_partition_id()).distinct().count() > 6, "about 100 MB, at most 16 MB a task"


def test_truck_utilization_keeps_tasks_small_in_any_session(spark, sf0001):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64MB")
    jobs.truck_utilization(spark, sf0001)
    assert spark.conf.get(size) == "16MB"


def test_order_line_tasks_do_not_grow_with_few_session_partitions(spark, sf0001):
    parts = "spark.sql.shuffle.partitions"
    before = spark.conf.get(parts)
    spark.conf.set(parts, "2")
    try:
        text = plan_text(jobs.truck_utilization(spark, sf0001))
    finally:
        spark.conf.set(parts, before)
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\)", text)
    assert shuffles and min(map(int, shuffles)) >= 200
