"""Sales drops, forecasts, baskets and member scores against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.operators.ranks import score, score_bounds
from kerbside.plans import demand
from kerbside.sources.tables import Tables
from tests.builders import D
from tests.compare import norm


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def mean(values):
    values = [float(v) for v in values if v is not None]
    return sum(values) / len(values) if values else None


def plain_episodes(days):
    cities = defaultdict(list)
    for r in days:
        cities[r.country, r.city].append(r)
    for (country, city), own in cities.items():
        own.sort(key=lambda r: r.date)
        low = [n for n in range(28, len(own)) if own[n].daily_sales * 56 < sum(r.daily_sales for r in own[n - 28:n])]
        runs = []
        for n in low:
            if runs and runs[-1][-1] == n - 1:
                runs[-1].append(n)
            else:
                runs.append([n])
        for run in runs:
            during, before = [own[n] for n in run], own[run[0] - 28:run[0]]
            yield (country, city, during[0].date, during[-1].date, len(run), sum(r.daily_sales for r in during),
                   mean(r.daily_sales for r in before), mean(r.wind for r in during), mean(r.wind for r in before),
                   mean(r.rain for r in during), mean(r.rain for r in before))


def test_drops_equal_a_walk_over_the_days(spark, folder):
    days = demand.sales_with_weather(Tables(spark, folder)).collect()
    got = jobs.sales_drop_episodes(spark, folder).collect()
    assert Counter(tuple(map(norm, r)) for r in got) == Counter(tuple(map(norm, r)) for r in plain_episodes(days)) and got


def test_half_the_usual_sales_is_not_low(spark):
    sales = [10] * 28 + [5] + [10] * 28 + [4] + [4]
    rows = [("V", "P", dt.date(2022, 1, 1) + dt.timedelta(n), D(s), None, None) for n, s in enumerate(sales)]
    days = spark.createDataFrame(rows, "country string, city string, date date, daily_sales decimal(38,4), wind double, rain double")
    found, = demand.sales_drop_episodes(days).collect()
    assert (found.first_day, found.days, found.wind_before) == (dt.date(2022, 1, 1) + dt.timedelta(57), 2, None)


def test_forecast_beats_weekday_means_and_ignores_later_sales(spark, folder):
    days = demand.sales_with_weather(Tables(spark, folder)).cache()
    first = jobs.FORECAST_START
    got = {(r.country, r.city, r.date): r for r in demand.forecast_city_sales(days, first).collect()}
    past, error, plain = defaultdict(list), 0.0, 0.0
    rows = days.collect()
    for r in rows:
        if r.date < first:
            past[r.country, r.city, r.date.weekday()].append(r.daily_sales)
    ahead = [r for r in rows if r.date >= first]
    assert len(got) == len(ahead)
    for r in ahead:
        forecast = got[r.country, r.city, r.date].forecast_sales
        assert 0 <= forecast < float("inf") and got[r.country, r.city, r.date].actual_sales == r.daily_sales
        error += (forecast - float(r.daily_sales)) ** 2
        plain += (mean(past[r.country, r.city, r.date.weekday()]) - float(r.daily_sales)) ** 2
    assert error < plain
    changed = days.withColumn("daily_sales", F.when(F.col("date") >= first, F.lit(7)).otherwise(F.col("daily_sales")).cast("decimal(38,4)"))
    again = demand.forecast_city_sales(changed.repartition(7), first).collect()
    assert all(got[r.country, r.city, r.date].forecast_sales == r.forecast_sales for r in again)
    idle = demand.forecast_city_sales(days.withColumn("daily_sales", F.lit(0).cast("decimal(38,4)")), first)
    assert {r.forecast_sales for r in idle.collect()} == {0.0}


def test_baskets_equal_counting_pairs(spark, folder):
    t = Tables(spark, folder)
    menu = {r.menu_item_id for r in t.menu.collect()} - {None}
    orders = defaultdict(set)
    for r in t.order_detail.collect():
        if r.order_id is not None and r.menu_item_id in menu:
            orders[r.order_id].add(r.menu_item_id)
    single = Counter(i for items in orders.values() for i in items)
    both = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    want = {(a, b): (n, single[a], single[b], norm(n * len(orders) / (single[a] * single[b]))) for (a, b), n in both.items()}
    got = jobs.items_bought_together(spark, folder).collect()
    assert len(got) == len(want) and {(r[0], r[1]): (*r[2:5], norm(r[5])) for r in got} == want


def test_scores_equal_counting_smaller_values(spark, folder):
    rows = jobs.member_segments(spark, folder).collect()
    assert rows
    for value, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spent", "monetary_score")):
        keys = [(r[value] is not None, r[value] or 0) if r[value] is not None else (False, 0) for r in rows]
        counts, smaller, below = Counter(keys), {}, 0
        for key in sorted(counts, key=lambda k: (k[0], k[1]) if k[0] else (False,)):
            smaller[key], below = below, below + counts[key]
        assert [r[name] for r in rows] == [1 + 5 * smaller[k] // len(rows) for k in keys]


def test_scores_with_nulls_ties_and_no_rows(spark):
    df = spark.createDataFrame([(v,) for v in [None, None, 1, 1, 1, 2, 3, 3, 9, 10]], "v int")
    bounds = score_bounds(df, "v", 5)
    assert [r[0] for r in df.select(score(F.col("v"), bounds, "int")).collect()] == [1, 1, 2, 2, 2, 3, 4, 4, 5, 5]
    assert score_bounds(df.limit(0), "v", 5) == [None] * 4


def test_suggestions_equal_scores_over_all_members(spark, folder):
    t = Tables(spark, folder)
    members, menu = ({r[0] for r in df.collect()} - {None} for df in (
        t.customer_loyalty.select("customer_id"), t.menu.select("menu_item_id")))
    buyers = defaultdict(set)
    for r in t.order_header.collect():
        if r.customer_id in members and r.order_id is not None:
            buyers[r.order_id].add(r.customer_id)
    bought, fans = defaultdict(set), defaultdict(set)
    for r in t.order_detail.collect():
        for member in buyers.get(r.order_id, ()) if r.menu_item_id in menu else ():
            bought[member].add(r.menu_item_id)
            fans[r.menu_item_id].add(member)
    alike = {(a, b): len(fans[a] & fans[b]) / (len(fans[a]) * len(fans[b])) ** 0.5 for a in fans for b in fans if a != b}
    want = {}
    for member, own in bought.items():
        scores = [(-round(sum(alike[a, b] for a in own), 9), b) for b in fans.keys() - own]
        for place, (score, item) in enumerate(sorted(s for s in scores if s[0] < 0)[:5], 1):
            want[member, place] = item, -score
    got = {(r.customer_id, r.place): (r.menu_item_id, r.score) for r in jobs.recommend_menu_items(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    assert all(item not in bought[member] for (member, _), (item, _) in got.items())
    assert [s for _, s in got.values()] == pytest.approx([want[k][1] for k in got], abs=2e-9)
