"""Small hand-built tables with the declared schemas; unlisted columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import RAW_TABLE_DDL, WEATHER_TABLE_DDL, columns, struct
from kerbside.sources.tables import Tables

DDL = {**RAW_TABLE_DDL, **WEATHER_TABLE_DDL}


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    cols = columns(DDL[table])
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 struct(DDL[table]))


def D(x) -> Decimal:
    return Decimal(str(x))


def small_world(spark: SparkSession, **overrides: list[dict]) -> Tables:
    """One served city (Porto Vel, Valdoria) with one truck, franchisee, location,
    menu item and member; tests add orders, lines and weather.

    Every name, address and value here is made up for the tests.
    """
    base = {
        "country": [{"country_id": 1, "country": "Valdoria", "iso_currency": "XAD",
                     "iso_country": "XA", "city_id": 10, "city": "Porto Vel"}],
        "franchise": [{"franchise_id": 1, "first_name": "Own", "last_name": "Fleet"}],
        "locations": [{"location_id": 1, "location": "Quay", "city": "Porto Vel"},
                      {"location_id": 2, "location": "Market", "city": "Porto Vel"}],
        "menu": [{"menu_id": 1, "menu_type_id": 1, "menu_type": "Tacos",
                  "truck_brand_name": "Taco Tide", "menu_item_id": 100,
                  "menu_item_name": "Fish Taco", "cost_of_goods_usd": D("1.5000"),
                  "sale_price_usd": D("5.0000")}],
        "truck": [{"truck_id": 7, "menu_type_id": 1, "primary_city": "Porto Vel",
                   "country": "Valdoria", "franchise_flag": 0, "franchise_id": 1,
                   "ev_flag": 1}],
        "customer_loyalty": [{"customer_id": 1, "first_name": "Ana", "last_name": "Sol",
                              "city": "Porto Vel", "country": "Valdoria",
                              "e_mail": "ana@example.test"}],
        "postal_codes": [{"postal_code": "00001", "country": "XA", "city_name": "Porto Vel"},
                         {"postal_code": "00002", "country": "XA", "city_name": "Porto Vel"}],
        "order_header": [], "order_detail": [], "history_day": [],
    }
    base.update(overrides)
    return Tables.of(spark, **{name: frame(spark, name, rows) for name, rows in base.items()})


def header(order_id, day, truck_id=7, location_id=1.0, customer_id=None, total="0", **kw):
    ts = dt.datetime.combine(dt.date.fromisoformat(day), dt.time(12, 0))
    return {"order_id": order_id, "truck_id": truck_id, "location_id": location_id,
            "customer_id": customer_id, "order_ts": ts, "order_total": D(total),
            "order_amount": D(total), "order_currency": "XAD", **kw}


def line(detail_id, order_id, price, menu_item_id=100, quantity=1, **kw):
    p = None if price is None else D(price)
    return {"order_detail_id": detail_id, "order_id": order_id, "menu_item_id": menu_item_id,
            "quantity": quantity, "unit_price": p, "price": p, **kw}


def weather(postal, day, temp_f=None, precip=None, wind=None, city="Porto Vel"):
    return {"postal_code": postal, "country": "XA", "city_name": city,
            "date_valid_std": dt.date.fromisoformat(day),
            "avg_temperature_air_2m_f": None if temp_f is None else D(temp_f),
            "tot_precipitation_in": None if precip is None else D(precip),
            "max_wind_speed_100m_mph": None if wind is None else D(wind)}
