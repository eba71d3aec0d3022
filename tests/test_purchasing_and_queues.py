"""Ingredient demand and waiting customers against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from kerbside import jobs
from kerbside.plans import harmonized, ingredients, queues
from kerbside.sources.tables import Tables
from tests.builders import header, line, small_world


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_ingredients(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {None}
    health = value.get("health") if isinstance(value, dict) else None
    lists = [h.get("ingredients") for h in health if isinstance(h, dict)] if isinstance(health, list) else []
    return {i for found in lists if isinstance(found, list) for i in found if isinstance(i, str)} or {None}


def test_ingredient_demand_equals_a_walk_over_the_lines(spark, folder):
    units, items = Counter(), defaultdict(set)
    for r in harmonized.order_lines(Tables(spark, folder), extra_menu_columns=("menu_item_health_metrics_obj",)).collect():
        for name in plain_ingredients(r.menu_item_health_metrics_obj):
            key = r.country, r.primary_city, r.order_ts and r.order_ts.strftime("%Y-%m"), name
            units[key] += r.quantity or 0
            items[key].add(r.menu_item_id)
    got = jobs.ingredient_demand(spark, folder).collect()
    assert len(got) == len(units) > 0
    assert {tuple(r[:4]): (r.units, r["items"]) for r in got} == {k: (n, len(items[k])) for k, n in units.items()}


def test_odd_health_metrics_lose_no_sale(spark):
    texts = [None, "", "{", "[1]", '{"health": 3}', '{"health": [4, {"ingredients": "rice"}, {"ingredients": [1, null, "1"]}]}',
             '{"health": [{"ingredients": ["rice", "rice"]}, {"ingredients": ["Rice"]}]}']
    menu = [{"menu_id": n, "menu_item_id": n, "menu_item_health_metrics_obj": text} for n, text in enumerate(texts)]
    lines = [line(n, 1, "1", menu_item_id=n, quantity=10 ** n) for n in range(len(texts))]
    t = small_world(spark, menu=menu, order_header=[header(1, "2022-02-03")], order_detail=lines)
    got = {r.ingredient: (r.units, r["items"]) for r in ingredients.ingredient_demand(t).collect()}
    assert got == {None: (11111, 5), "1": (100000, 1), "rice": (1000000, 1), "Rice": (1000000, 1)}


def test_rush_peaks_equal_a_count_at_every_order(spark, folder):
    t = Tables(spark, folder)
    trucks = {r.truck_id: (r.country, r.primary_city) for r in t.truck.collect()}
    days = defaultdict(list)
    for r in set(t.order_header.collect()):
        if r.truck_id in trucks and r.order_ts and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", r.served_ts or ""):
            served = dt.datetime.fromisoformat(r.served_ts)
            if served > r.order_ts:
                days[*trucks[r.truck_id], r.order_ts.date()].append((r.order_ts, served))
    got = {tuple(r[:3]): r for r in jobs.city_rush_peaks(spark, folder).collect()}
    assert got.keys() == days.keys() and got
    for key, own in days.items():
        at = {a: sum(b <= a < c for b, c in own) for a, _ in own}
        most = max(at.values())
        want = len(own), most, min(a for a, n in at.items() if n == most)
        assert (got[key].orders, got[key].most_waiting, got[key].peak_start) == want
        assert got[key].mean_wait_seconds == pytest.approx(sum((c - b).total_seconds() for b, c in own) / len(own))


def test_waits_across_hours_and_unreadable_times(spark):
    served = ["2022-02-03 14:30:00", "2022-02-03 12:00:00.5", "2022-02-03 12:00:00", "2022-02-03T13:00:00", "2022-02-30 13:00:00",
              "2022-02-03 13:00:00Z", "2022-02-03 13:00:00\n", None]
    orders = [header(n, "2022-02-03", served_ts=text) for n, text in enumerate(served)]
    late = header(90, "2022-02-03", served_ts="2022-02-04 01:00:00") | {"order_ts": dt.datetime(2022, 2, 3, 14, 0)}
    last = header(91, "2022-02-03", served_ts="2022-02-03 15:00:00") | {"order_ts": dt.datetime(2022, 2, 3, 14, 30)}
    found, = queues.city_rush_peaks(small_world(spark, order_header=[*orders, orders[0], late, last])).collect()
    assert (found.orders, found.most_waiting, found.peak_start) == (4, 2, dt.datetime(2022, 2, 3, 12, 0))
