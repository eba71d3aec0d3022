"""Runnable jobs: one function per dataset, each taking (spark, tables_dir).

``tables_dir`` holds one Parquet dataset per input table
(``<tables_dir>/<table>.parquet``).  Parameterized datasets run with the
focus of the sales-drop analysis: the busiest city (Havholm, Valdoria) in
February 2022, whose sales collapse while storms pass.  Jobs that write
tables take a fresh folder below the shared work root on every call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import baskets, demand, harmonized, ingredients, members, quality, queues, sales, series
from kerbside.plans import simulate, stats, store, views, weather
from kerbside.session import TABLE_PARTITIONS, apply_settings, new_run_dir
from kerbside.sources.records import store_records
from kerbside.sources.tables import Tables
from kerbside.streaming.feeds import DETAIL, HEADER, OrderFeeds
from kerbside.streaming.refresh import WeatherSalesRefresh

FOCUS_COUNTRY = "Valdoria"
FOCUS_CITY = "Havholm"
FOCUS_MONTH = "2022-02"
FOCUS_YEAR, FOCUS_MONTH_NUMBER = 2022, 2
FOCUS_WINDOW_START = dt.date(2022, 2, 1)
FOCUS_WINDOW_DAYS = 28
# Demonstration clock: the seed load, then simulated orders arriving later
# that day (a day with weather, just after the focus month).
SEED_TIME = dt.datetime(2022, 3, 1, 8, 0, 0)
CLONE_TIME = dt.datetime(2022, 3, 1, 12, 0, 0)
REFRESH_TIME = dt.datetime(2022, 3, 1, 12, 5, 0)
CHART_TODAY = dt.date(2022, 3, 15)
CHART_RECENT_DAYS = 30
CLONE_COUNT = 100
FORECAST_START = dt.date(2022, 12, 4)
CLONE_OFFSET = 10_000_000


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_settings(spark, TABLE_PARTITIONS)
    return Tables(spark, tables_dir)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines; also published as view harmonized.orders_v."""
    views.publish_views(spark, tables_dir, [("harmonized", "orders_v")])
    return harmonized.order_lines(_tables(spark, tables_dir))


def analytics_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated order lines; also published as view analytics.orders_v."""
    views.publish_views(spark, tables_dir, [("harmonized", "orders_v"), ("analytics", "orders_v")])
    return harmonized.analytics_orders(_tables(spark, tables_dir))


def loyalty_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member metrics; also published in the harmonized and analytics zones."""
    views.publish_views(spark, tables_dir, [("harmonized", "customer_loyalty_metrics_v"),
                                            ("analytics", "customer_loyalty_metrics_v")])
    return harmonized.loyalty_metrics(_tables(spark, tables_dir))


def publish_harmonized_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_settings(spark)
    return views.publish_harmonized_views(spark, tables_dir)


def publish_weather_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_settings(spark)
    return views.publish_weather_views(spark, tables_dir, FOCUS_COUNTRY, FOCUS_CITY, FOCUS_MONTH)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonized.orphan_order_lines(_tables(spark, tables_dir))


def city_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.city_daily_sales(_tables(spark, tables_dir), FOCUS_COUNTRY, FOCUS_CITY,
                                  FOCUS_WINDOW_START, FOCUS_WINDOW_DAYS)


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather of served cities; also published as harmonized.daily_weather_v."""
    views.publish_daily_weather_view(spark, tables_dir)
    return weather.daily_weather(_tables(spark, tables_dir))


def city_wind_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history daily maximum wind of the focus city, published as a view."""
    views.publish_city_wind_view(spark, tables_dir, [FOCUS_COUNTRY], FOCUS_CITY,
                                 f"{FOCUS_CITY.lower()}_wind_v")
    return weather.city_daily_max_wind(_tables(spark, tables_dir), [FOCUS_COUNTRY],
                                       FOCUS_CITY)


def city_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.city_daily_temperature(_tables(spark, tables_dir), FOCUS_COUNTRY,
                                          FOCUS_CITY, FOCUS_YEAR, FOCUS_MONTH_NUMBER)


def city_daily_max_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.city_daily_max_wind(_tables(spark, tables_dir), [FOCUS_COUNTRY],
                                       FOCUS_CITY, FOCUS_YEAR, FOCUS_MONTH_NUMBER)


def weather_unit_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Celsius and millimeter readings; the conversions are registered as SQL functions."""
    from kerbside.functions.conversions import register_conversion_functions
    register_conversion_functions(spark)
    return weather.weather_unit_conversions(_tables(spark, tables_dir))


def _focus_weather_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_sales(_tables(spark, tables_dir), FOCUS_COUNTRY, FOCUS_CITY,
                                 FOCUS_MONTH, sales_mode="fanout")


def weather_sales_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published (fan-out) figure for the focus city and month, also as a temporary view."""
    df = _focus_weather_sales(spark, tables_dir)
    df.createOrReplaceTempView(f"weather_{FOCUS_CITY.lower()}")
    return df


def weather_sales_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_sales(_tables(spark, tables_dir), FOCUS_COUNTRY, FOCUS_CITY,
                                 FOCUS_MONTH, sales_mode="once")


def weather_sales_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_sales(_tables(spark, tables_dir), sales_mode="once")


def zero_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.zero_sales_days(_tables(spark, tables_dir))


def dense_city_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.dense_city_daily_sales(_tables(spark, tables_dir))


def monthly_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_city_sales(_tables(spark, tables_dir))


def brand_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.brand_daily_sales(_tables(spark, tables_dir))


def top_menu_items_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_menu_items_by_city(_tables(spark, tables_dir))


def menu_item_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.menu_item_margin(_tables(spark, tables_dir))


def franchise_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.franchise_sales(_tables(spark, tables_dir))


def member_share_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.member_share_of_sales(_tables(spark, tables_dir))


def truck_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.truck_utilization(_tables(spark, tables_dir))


def ev_fleet_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.ev_fleet_sales(_tables(spark, tables_dir))


def month_over_month_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.month_over_month_city_sales(_tables(spark, tables_dir))


def location_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.location_sales_ranking(_tables(spark, tables_dir))


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_size_distribution(_tables(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.channel_mix(_tables(spark, tables_dir))


def shift_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.shift_sales(_tables(spark, tables_dir))


def weather_rows_per_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_rows_per_city_day(_tables(spark, tables_dir))


def city_weather_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.city_weather_monthly(_tables(spark, tables_dir))


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_coverage_gaps(_tables(spark, tables_dir))


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.customer_order_history(_tables(spark, tables_dir))


def loyalty_signup_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.loyalty_signup_cohorts(_tables(spark, tables_dir))


def conflicting_loyalty_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.conflicting_loyalty_members(_tables(spark, tables_dir))


def approx_distinct_members_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.approx_distinct_members_by_city_month(_tables(spark, tables_dir))


def repeated_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_raw_rows(_tables(spark, tables_dir))


def validate_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_raw_orders(_tables(spark, tables_dir))


def order_amount_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_amount_reconciliation(_tables(spark, tables_dir))


def unmatched_truck_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_truck_cities(_tables(spark, tables_dir))


def parse_menu_health_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_menu_health_metrics(_tables(spark, tables_dir))


def dedup_order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated line table to a fresh folder and read it back."""
    path = new_run_dir(spark, "dedup_order_detail")
    quality.dedup_order_detail(_tables(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _all_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_sales(_tables(spark, tables_dir), sales_mode="once")


def sales_drop_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.sales_drop_episodes(demand.sales_with_weather(_tables(spark, tables_dir)))


def forecast_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last four weeks of the data, forecast from the days before them."""
    return demand.forecast_city_sales(demand.sales_with_weather(_tables(spark, tables_dir)), FORECAST_START)


def recommend_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five menu items to suggest to each loyalty member."""
    return baskets.recommend_menu_items(_tables(spark, tables_dir))


def ingredient_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per city, month and ingredient."""
    return ingredients.ingredient_demand(_tables(spark, tables_dir))


def city_rush_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of customers waiting at once, per city and day."""
    return queues.city_rush_peaks(_tables(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.items_bought_together(_tables(spark, tables_dir))


def member_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_segments(_tables(spark, tables_dir))


def weather_sales_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_sales_lag(_all_city_days(spark, tables_dir))


def member_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_retention_by_month(_tables(spark, tables_dir))


def weather_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weather_sales_correlation(_all_city_days(spark, tables_dir))


def sales_weather_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sales_weather_regression(_all_city_days(spark, tables_dir))


def sales_by_wind_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sales_by_wind_band(_all_city_days(spark, tables_dir))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_order_total_quantiles(_tables(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chart_series(_focus_weather_sales(spark, tables_dir))


def chart_series_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chart_series(_focus_weather_sales(spark, tables_dir), CHART_TODAY,
                               CHART_RECENT_DAYS)


def chart_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chart_axes(series.chart_series(_focus_weather_sales(spark, tables_dir)))


# -- stored table, simulated arrivals and the refresh demonstration ----------------

def _seeded_store(spark: SparkSession, tables_dir: str, root: str) -> store.WeatherSalesStore:
    ws = store.WeatherSalesStore(spark, f"{root}/weather_sales")
    ws.seed(store.seed_rows(_tables(spark, tables_dir), FOCUS_COUNTRY, FOCUS_CITY,
                            FOCUS_MONTH, SEED_TIME))
    return ws


def seed_weather_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed table weather_sales for the focus city and month, stamped with the seed time."""
    stored = _seeded_store(spark, tables_dir, new_run_dir(spark, "weather_sales")).read()
    stored.createOrReplaceTempView("weather_sales")
    return stored


def weather_sales_first_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.first_days(seed_weather_sales(spark, tables_dir))


def _order_feeds(spark: SparkSession, tables_dir: str, root: str) -> OrderFeeds:
    apply_settings(spark)
    base = tables_dir.rstrip("/")
    return OrderFeeds(spark, root, [f"{base}/order_header.parquet"],
                      [f"{base}/order_detail.parquet"]).open()


def _clone(feeds: OrderFeeds, n: int, offset: int, now: dt.datetime) -> DataFrame:
    header, detail = feeds.table(HEADER), feeds.table(DETAIL)
    new_headers, new_lines = simulate.cloned_rows(header, detail, n, offset, now)
    simulate.check_no_collision(header, new_headers, "order_id", offset)
    simulate.check_no_collision(detail, new_lines, "order_detail_id", offset)
    feeds.append(HEADER, new_headers)
    feeds.append(DETAIL, new_lines)
    return feeds.spark.createDataFrame(
        [(HEADER, new_headers.count()), (DETAIL, new_lines.count())],
        "table_name string, rows_added bigint")


def clone_orders(spark: SparkSession, tables_dir: str, count: int = CLONE_COUNT,
                 offset: int = CLONE_OFFSET, now: dt.datetime = CLONE_TIME) -> DataFrame:
    """Append copies of the first ``count`` orders and their lines under ids shifted by ``offset``.

    The offset must lie above all existing ids; a collision is refused.
    """
    feeds = _order_feeds(spark, tables_dir, new_run_dir(spark, "orders"))
    return _clone(feeds, count, offset, now)


def orphaned_clone_lines(spark: SparkSession, tables_dir: str, count: int = CLONE_COUNT,
                         offset: int = CLONE_OFFSET) -> DataFrame:
    feeds = _order_feeds(spark, tables_dir, new_run_dir(spark, "orders"))
    _clone(feeds, count, offset, CLONE_TIME)
    return simulate.orphaned_clone_lines(feeds.table(HEADER), feeds.table(DETAIL), offset)


def purge_simulated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite both order tables without rows at or above the offset, then audit."""
    t = _tables(spark, tables_dir)
    header, detail = simulate.purge_simulated(t.order_header, t.order_detail, CLONE_OFFSET)
    root = new_run_dir(spark, "purged_orders")
    header.write.parquet(f"{root}/order_header")
    detail.write.parquet(f"{root}/order_detail")
    return simulate.simulated_remaining(spark.read.parquet(f"{root}/order_header"),
                                        spark.read.parquet(f"{root}/order_detail"),
                                        CLONE_OFFSET)


def demo_refresh_after_clone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed, simulate new orders, refresh once (batch-local pairing), return the table."""
    root = new_run_dir(spark, "demo_refresh")
    ws = _seeded_store(spark, tables_dir, root)
    feeds = _order_feeds(spark, tables_dir, root)
    _clone(feeds, CLONE_COUNT, CLONE_OFFSET, CLONE_TIME)
    t = _tables(spark, tables_dir)
    refresh = WeatherSalesRefresh(feeds, ws, t, FOCUS_COUNTRY, FOCUS_CITY, "batch_local",
                                  clock=lambda: REFRESH_TIME)
    stored = refresh.run_once()
    stored.createOrReplaceTempView("weather_sales")
    return stored


def recently_updated_weather_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.recently_updated(demo_refresh_after_clone(spark, tables_dir))


def quarantine_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged order records that convert; return the others with their first failing column."""
    apply_settings(spark)
    root = new_run_dir(spark, "quarantine")
    records = spark.read.parquet(f"{tables_dir.rstrip('/')}/staged_order_header.parquet").select(
        "record_id", "file_name", "line_number", "record")
    store_records(records, HEADER, f"{root}/order_header", f"{root}/rejected")
    return spark.read.parquet(f"{root}/rejected")
