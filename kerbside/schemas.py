"""Declared schemas of the raw tables and of the stored weather-and-sales table.

Column order matters: staged files carry no header and bind by position.
The length limits of the ISO code columns are checked on load.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType)

# Raw point-of-sale and loyalty tables, in load order, as Spark DDL.
RAW_TABLE_DDL = {
    "country": (
        "country_id bigint, country string, iso_currency string, iso_country string, "
        "city_id bigint, city string, city_population string"),
    "franchise": (
        "franchise_id bigint, first_name string, last_name string, city string, "
        "country string, e_mail string, phone_number string"),
    "locations": (
        "location_id bigint, placekey string, location string, city string, "
        "region string, iso_country_code string, country string"),
    "menu": (
        "menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string, "
        "menu_item_id bigint, menu_item_name string, item_category string, "
        "item_subcategory string, cost_of_goods_usd decimal(38,4), "
        "sale_price_usd decimal(38,4), menu_item_health_metrics_obj string"),
    "truck": (
        "truck_id bigint, menu_type_id bigint, primary_city string, region string, "
        "iso_region string, country string, iso_country_code string, "
        "franchise_flag bigint, year bigint, make string, model string, ev_flag bigint, "
        "franchise_id bigint, truck_opening_date date"),
    "order_header": (
        "order_id bigint, truck_id bigint, location_id double, customer_id bigint, "
        "discount_id string, shift_id bigint, shift_start_time string, "
        "shift_end_time string, order_channel string, order_ts timestamp_ntz, "
        "served_ts string, order_currency string, order_amount decimal(38,4), "
        "order_tax_amount string, order_discount_amount string, order_total decimal(38,4)"),
    "order_detail": (
        "order_detail_id bigint, order_id bigint, menu_item_id bigint, discount_id string, "
        "line_number bigint, quantity int, unit_price decimal(38,4), price decimal(38,4), "
        "order_item_discount_amount string"),
    "customer_loyalty": (
        "customer_id bigint, first_name string, last_name string, city string, "
        "country string, postal_code string, preferred_language string, gender string, "
        "favourite_brand string, marital_status string, children_count string, "
        "sign_up_date date, birthday_date date, e_mail string, phone_number string"),
}

# Weather history inputs (supplied as datasets, never loaded from the stage).
WEATHER_TABLE_DDL = {
    "postal_codes": "postal_code string, country string, city_name string",
    "history_day": (
        "postal_code string, country string, city_name string, date_valid_std date, "
        "avg_temperature_air_2m_f decimal(10,2), tot_precipitation_in decimal(10,4), "
        "max_wind_speed_100m_mph decimal(10,2), min_temperature_air_2m_f decimal(10,2), "
        "avg_humidity_relative_2m_pct decimal(10,2), tot_snowfall_in decimal(10,4)"),
}

# Maximum text length of columns declared varchar(n).
VARCHAR_LIMITS = {
    "country": {"iso_currency": 3, "iso_country": 2},
    "order_header": {"order_currency": 3},
}

# Columns parsed from JSON text into a semi-structured value on load.
VARIANT_COLUMNS = {"menu": ["menu_item_health_metrics_obj"]}

# The stored weather-and-sales table kept current by the incremental refresh.
WEATHER_SALES_DDL = (
    "date date, city_name string, country_desc string, daily_sales decimal(38,2), "
    "avg_temperature_fahrenheit decimal(38,2), avg_temperature_celsius decimal(38,2), "
    "avg_precipitation_inches decimal(38,2), avg_precipitation_millimeters decimal(38,2), "
    "max_wind_speed_100m_mph decimal(38,2), last_updated timestamp_ntz")

WEATHER_SALES_KEY = ["date", "city_name", "country_desc"]
WEATHER_MEASURES = [
    "avg_temperature_fahrenheit", "avg_temperature_celsius", "avg_precipitation_inches",
    "avg_precipitation_millimeters", "max_wind_speed_100m_mph"]


_SIMPLE_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "double": DoubleType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def _fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a 'name type, name type' list as written in this module."""
    return [tuple(part.strip().split(" ", 1)) for part in re.split(r",\s+", ddl.strip())]


def struct(ddl: str) -> StructType:
    """StructType of a column list written in this module (all fields nullable)."""
    return StructType([StructField(n, _type(t), True) for n, t in _fields(ddl)])


def raw_schema(table: str) -> StructType:
    return struct(RAW_TABLE_DDL[table])


def columns(ddl: str) -> list[str]:
    return [n for n, _ in _fields(ddl)]
