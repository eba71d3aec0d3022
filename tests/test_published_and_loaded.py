"""Published views equal their jobs, and staged files, JSON texts, cities and statistics keep their edge cases."""

from __future__ import annotations

from collections import Counter

import os

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import quality, stats
from kerbside.session import new_run_dir
from kerbside.sources.json_text import json_value
from kerbside.sources.staging import StageLoader


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _land(path: str, order_id: int, age_days: int) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(",".join([str(order_id)] + ["\\N"] * 15) + "\n")
    _age(path, age_days)
    return path


def _age(path: str, days: int) -> None:
    then = os.stat(path).st_ctime - 86400 * days
    os.utime(path, (then, then))


def test_old_and_touched_files_load_exactly_once(spark):
    root = new_run_dir(spark, "aged_files").removeprefix("file:")
    loader = StageLoader(spark, f"{root}/stage", f"{root}/warehouse")
    old = _land(f"{root}/stage/order_header/a.csv", 1, 30)
    assert loader.copy_into("order_header").rows_loaded == 1
    _land(f"{root}/stage/order_header/b.csv", 2, 0)
    assert loader.copy_into("order_header").rows_loaded == 1
    _land(f"{root}/stage/order_header/c.csv", 3, 9)
    _age(old, 8)
    assert loader.copy_into("order_header").rows_loaded == 1
    assert sorted(r.order_id for r in loader.read_table("order_header").collect()) == [1, 2, 3]


def test_json_is_valid_only_as_one_whole_value(spark):
    cases = {'{"a":1}': True, '{"a":1} x': False, '{"a":1}}': False, "1 2": False, '1,"end"] x': False, "1,2": False, "": False,
             '"x","end"': False, "null": True, "[1,2]": True, '{"a":': False, None: False}
    value, valid = json_value(F.col("text"))
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select(
        "text", valid.alias("ok"), value.isNotNull().alias("some")).collect()
    assert {r.text: r.ok for r in rows} == cases
    assert all(r.some == r.ok for r in rows)


def test_folding_joins_spellings_that_differ_in_case(spark):
    same = [("Straße", "STRASSE"), ("ÉVRY ", "évry"), ("ΝΆΞΟΣ", "νάξοσ"), ("νάξος", "νάξοσ"), ("ﬁrenze", "FIRENZE"), ("GROẞ", "gross")]
    apart = [("İzmir", "izmir"), ("Ilgaz", "ılgaz"), ("ılgaz", "ilgaz"), ("Evry", "évry")]
    df = spark.createDataFrame(same + apart, "a string, b string")
    equal = df.where(quality._fold(F.col("a")) == quality._fold(F.col("b"))).select("a", "b")
    assert set(map(tuple, equal.collect())) == set(same)


def test_regression_has_no_coefficients_for_a_constant_measure(spark):
    rows = [("V", "H", 100.0 + 7 * d % 13, 50.0 + d * 1.1, 0.10, 10.0 + d * d % 5) for d in range(23)]
    names = [*stats.CITY, "daily_sales", *stats.REGRESSORS]
    out = stats.sales_weather_regression(spark.createDataFrame(rows, names)).first()
    assert out.days == 23 and out.coef_precipitation is None and out.coef_temperature is None


def test_approximate_members_are_close_in_every_small_group(spark, sf001):
    exact = jobs.order_lines(spark, sf001).groupBy(
        "country", "primary_city", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact"))
    both = jobs.approx_distinct_members_by_city_month(spark, sf001).join(exact, ["country", "primary_city", "month"])
    assert both.count() > 100
    assert both.where("abs(approx_members - exact) > 0.05 * exact").isEmpty()


def test_clones_take_another_offset(spark, sf0001):
    added = {r.table_name: r.rows_added for r in jobs.clone_orders(spark, sf0001, count=5, offset=10**12).collect()}
    assert sorted(added.values())[0] == 5


def test_weather_views_keep_reading_their_own_folder(spark, sf0001, odd):
    counts = {r.view_name: r.row_count for r in jobs.publish_weather_views(spark, sf0001).collect()}
    wanted = {"daily_weather_v": jobs.daily_weather, "city_wind_v": jobs.city_wind_history, "weather_sales_v": jobs.weather_sales_fanout}
    for name, job in wanted.items():
        rows = Counter(spark.table(f"harmonized.{name}").collect())
        assert rows == Counter(job(spark, sf0001).collect()) and counts[name] == sum(rows.values())
    sales = spark.table("harmonized.weather_sales_v").collect()
    jobs.order_lines(spark, odd).count()
    assert spark.table("harmonized.weather_sales_v").collect() == sales
    assert "postal code" in spark.sql("DESCRIBE TABLE EXTENDED harmonized.daily_weather_v").where("col_name = 'Comment'").first().data_type
