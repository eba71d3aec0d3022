"""Reference SQL (DuckDB dialect) stating what each dataset returns.

These statements are the plain join-then-group forms of the datasets, over
tables registered under their own names.  Two further tables hold the library's own joins:
``line_details`` (order lines with the truck's ``ev_flag`` and the item's ``cost_of_goods_usd``) and
``served_weather`` (daily weather of served cities).  Tests run them in DuckDB and
compare with the Spark plans, which reach the same rows by other routes
(pre-aggregation, null-key spreading, per-day reductions).  Means of
decimals are rounded exactly with integer arithmetic, since DuckDB averages
decimals as doubles.
"""

from __future__ import annotations

FOCUS = {"country": "Valdoria", "city": "Havholm", "month": "2022-02",
         "start": "2022-02-01", "days": 28, "first": "2021-01-01", "last": "2022-12-31",
         "seed_time": "2022-03-01 08:00:00", "today": "2022-03-15", "recent_days": 30}


def exact_mean(x: str, places: int) -> str:
    """Mean of the non-NULL values of ``x`` (at most 4 decimals), rounded half away from
    zero to ``places``, as an integer count of 10^-places units."""
    scale = 10 ** (places - 4) if places >= 4 else None
    num = f"CAST(ROUND(ABS(SUM({x})) * 10000) AS HUGEINT)"
    n = f"COUNT({x})"
    if scale is not None:
        return (f"(SIGN(SUM({x})) * (({num} * {2 * scale} + {n}) // (2 * {n})))")
    raise ValueError("places below 4 are taken from a 6-place mean")


def mean_2dp(x: str) -> str:
    """Exact mean rounded to 6 places, then half away from zero to 2, as DECIMAL(38,2)."""
    m6 = exact_mean(x, 6)
    return (f"CAST(CAST(SIGN({m6}) * ((ABS({m6}) * 2 + 10000) // 20000) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL(38,2))")


def mean_6dp(x: str) -> str:
    return f"CAST(CAST({exact_mean(x, 6)} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))"


CELSIUS = "ROUND((CAST({x} AS DECIMAL(20,4)) - 32) * CAST(0.555556 AS DECIMAL(6,6)), 4)"
MILLIMETERS = "ROUND(CAST({x} AS DECIMAL(20,4)) * CAST(25.4 AS DECIMAL(3,1)), 4)"

# Each version of a member counts the member's orders once per repeated row.
LOYALTY_METRICS_SQL = """
WITH bought AS (
  SELECT customer_id, SUM(order_total) AS spent,
         COALESCE(list_sort(list(DISTINCT location_id) FILTER (location_id IS NOT NULL)), []) AS places
  FROM order_header GROUP BY ALL HAVING customer_id IS NOT NULL
), versions AS (
  SELECT customer_id, city, country, first_name, last_name, phone_number, e_mail, COUNT(*) AS copies
  FROM customer_loyalty GROUP BY ALL
)
SELECT versions.* EXCLUDE (copies), CAST(spent * copies AS DECIMAL(38,4)) AS total_sales,
       places AS visited_location_ids_array
FROM versions JOIN bought USING (customer_id)
"""

ORPHAN_ORDER_LINES_SQL = """
WITH chain AS (
  SELECT oh.order_id,
         BOOL_OR(t.truck_id IS NOT NULL) AS has_truck,
         BOOL_OR(t.truck_id IS NOT NULL AND f.franchise_id IS NOT NULL) AS has_franchise,
         BOOL_OR(t.truck_id IS NOT NULL AND f.franchise_id IS NOT NULL
                 AND l.location_id IS NOT NULL) AS has_chain
  FROM order_header oh
  LEFT JOIN truck t ON oh.truck_id = t.truck_id
  LEFT JOIN franchise f ON t.franchise_id = f.franchise_id
  LEFT JOIN locations l ON oh.location_id = CAST(l.location_id AS DOUBLE)
  GROUP BY oh.order_id)
SELECT od.order_detail_id, od.order_id, od.menu_item_id, od.price,
       CASE WHEN c.order_id IS NULL THEN 'no_header'
            WHEN NOT c.has_truck THEN 'no_truck'
            WHEN od.menu_item_id IS NULL
                 OR od.menu_item_id NOT IN (SELECT menu_item_id FROM menu
                                            WHERE menu_item_id IS NOT NULL) THEN 'no_menu_item'
            WHEN NOT c.has_franchise THEN 'no_franchise'
            WHEN NOT c.has_chain THEN 'no_location' END AS reason
FROM order_detail od LEFT JOIN chain c ON od.order_id = c.order_id
WHERE c.order_id IS NULL OR NOT c.has_chain OR od.menu_item_id IS NULL
   OR od.menu_item_id NOT IN (SELECT menu_item_id FROM menu WHERE menu_item_id IS NOT NULL)
"""

CITY_DAILY_SALES_SQL = f"""
WITH spine AS (
  SELECT CAST(DATE '{FOCUS['start']}' + CAST(i AS INTEGER) AS DATE) AS date
  FROM range({FOCUS['days']}) r(i))
SELECT s.date, CAST(COALESCE(SUM(ol.price), 0) AS DECIMAL(38,4)) AS daily_sales
FROM spine s
LEFT JOIN line_details ol
  ON CAST(ol.order_ts AS DATE) = s.date AND ol.country = '{FOCUS['country']}'
 AND ol.primary_city = '{FOCUS['city']}'
GROUP BY s.date
"""

CITY_DAILY_TEMPERATURE_SQL = f"""
SELECT country_desc, city_name, date_valid_std,
       {mean_6dp('avg_temperature_air_2m_f')} AS avg_temperature_air_2m_f
FROM served_weather w
WHERE country_desc = '{FOCUS['country']}' AND city_name = '{FOCUS['city']}'
  AND strftime(date_valid_std, '%Y-%m') = '{FOCUS['month']}'
GROUP BY country_desc, city_name, date_valid_std
"""

CITY_DAILY_MAX_WIND_SQL = f"""
SELECT country_desc, city_name, date_valid_std,
       MAX(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
FROM served_weather w
WHERE country_desc IN ('{FOCUS['country']}') AND city_name = '{FOCUS['city']}'
  AND year(date_valid_std) = 2022 AND month(date_valid_std) = 2
GROUP BY country_desc, city_name, date_valid_std
"""

CITY_WIND_HISTORY_SQL = f"""
SELECT country_desc, city_name, date_valid_std,
       MAX(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
FROM served_weather w
WHERE country_desc IN ('{FOCUS['country']}') AND city_name = '{FOCUS['city']}'
GROUP BY country_desc, city_name, date_valid_std
"""

WEATHER_UNIT_CONVERSIONS_SQL = f"""
SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f,
       CAST({CELSIUS.format(x='avg_temperature_air_2m_f')} AS DECIMAL(35,4)) AS temp_c,
       tot_precipitation_in,
       CAST({MILLIMETERS.format(x='tot_precipitation_in')} AS DECIMAL(35,4)) AS precip_mm
FROM history_day
"""


def weather_sales_sql(where: str, fanout: bool) -> str:
    """Per weather city-day: sales (row-level join for fanout, per-day sums for once)
    and weather measures over the day's rows, each once."""
    celsius = CELSIUS.format(x="avg_temperature_air_2m_f")
    mm = MILLIMETERS.format(x="tot_precipitation_in")
    weather = f"""(SELECT *, {celsius} AS temp_c, {mm} AS precip_mm
                  FROM served_weather dw WHERE {where})"""
    if fanout:
        sales = f"""
  SELECT w.date_valid_std AS date, w.city_name, w.country_desc,
         COALESCE(SUM(ol.price), 0) AS daily_sales
  FROM {weather} w LEFT JOIN line_details ol
    ON CAST(ol.order_ts AS DATE) = w.date_valid_std AND ol.primary_city = w.city_name
   AND ol.country = w.country_desc
  GROUP BY 1, 2, 3"""
    else:
        sales = f"""
  SELECT d.date, d.city_name, d.country_desc, COALESCE(SUM(ol.price), 0) AS daily_sales
  FROM (SELECT DISTINCT date_valid_std AS date, city_name, country_desc FROM {weather} w0) d
  LEFT JOIN line_details ol
    ON CAST(ol.order_ts AS DATE) = d.date AND ol.primary_city = d.city_name
   AND ol.country = d.country_desc
  GROUP BY 1, 2, 3"""
    return f"""
WITH s AS ({sales}),
m AS (
  SELECT w.date_valid_std AS date, w.city_name, w.country_desc,
         {mean_2dp('w.avg_temperature_air_2m_f')} AS avg_temperature_fahrenheit,
         {mean_2dp('w.temp_c')} AS avg_temperature_celsius,
         {mean_2dp('w.tot_precipitation_in')} AS avg_precipitation_inches,
         {mean_2dp('w.precip_mm')} AS avg_precipitation_millimeters,
         CAST(MAX(w.max_wind_speed_100m_mph) AS DECIMAL(38,2)) AS max_wind_speed_100m_mph
  FROM {weather} w GROUP BY 1, 2, 3)
SELECT m.date, m.city_name, m.country_desc, CAST(s.daily_sales AS DECIMAL(38,4)) AS daily_sales,
       m.avg_temperature_fahrenheit, m.avg_temperature_celsius, m.avg_precipitation_inches,
       m.avg_precipitation_millimeters, m.max_wind_speed_100m_mph
FROM m JOIN s ON m.date IS NOT DISTINCT FROM s.date
 AND m.city_name IS NOT DISTINCT FROM s.city_name
 AND m.country_desc IS NOT DISTINCT FROM s.country_desc
"""


FOCUS_WHERE = (f"country_desc = '{FOCUS['country']}' AND city = '{FOCUS['city']}' "
               f"AND yyyy_mm = '{FOCUS['month']}'")

WEATHER_SALES_FANOUT_SQL = weather_sales_sql(FOCUS_WHERE, fanout=True)
WEATHER_SALES_ONCE_SQL = weather_sales_sql(FOCUS_WHERE, fanout=False)
WEATHER_SALES_ALL_CITIES_SQL = weather_sales_sql("TRUE", fanout=False)

CITY_DAY_SALES = f"""
SELECT country, primary_city, CAST(order_ts AS DATE) AS date, SUM(price) AS sales,
       COUNT(*) AS lines
FROM line_details ol GROUP BY 1, 2, 3
"""

CALENDAR = f"""
SELECT c.country, c.city, CAST(d.date AS DATE) AS date
FROM (SELECT DISTINCT country, city FROM country) c,
     (SELECT CAST(range AS DATE) AS date FROM range(DATE '{FOCUS['first']}',
      DATE '{FOCUS['last']}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) d
"""

ZERO_SALES_DAYS_SQL = f"""
SELECT g.country, g.city, g.date FROM ({CALENDAR}) g
WHERE NOT EXISTS (SELECT 1 FROM line_details ol
                  WHERE ol.country = g.country AND ol.primary_city = g.city
                    AND CAST(ol.order_ts AS DATE) = g.date)
"""

DENSE_CITY_DAILY_SALES_SQL = f"""
SELECT g.country, g.city, g.date, CAST(COALESCE(s.sales, 0) AS DECIMAL(38,4)) AS daily_sales
FROM ({CALENDAR}) g LEFT JOIN ({CITY_DAY_SALES}) s
  ON s.country = g.country AND s.primary_city = g.city AND s.date = g.date
"""

MONTHLY_CITY_SALES_SQL = f"""
SELECT country, primary_city, strftime(order_ts, '%Y-%m') AS month,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS sales,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines
FROM line_details ol GROUP BY 1, 2, 3
"""

BRAND_DAILY_SALES_SQL = f"""
SELECT truck_brand_name, CAST(order_ts AS DATE) AS date,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS sales,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM line_details ol GROUP BY 1, 2
"""

TOP_MENU_ITEMS_BY_CITY_SQL = f"""
SELECT country, primary_city, CAST(rank AS INTEGER) AS rank, menu_item_id, menu_item_name,
       revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, primary_city
                               ORDER BY revenue DESC, menu_item_id) AS rank
  FROM (SELECT country, primary_city, menu_item_id, MIN(menu_item_name) AS menu_item_name,
               CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS revenue
        FROM line_details ol GROUP BY 1, 2, 3) x) y
WHERE rank <= 10
"""

MENU_ITEM_MARGIN_SQL = f"""
SELECT menu_item_id,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE ok), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price) FILTER (WHERE ok), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(COALESCE(SUM(quantity * cost_of_goods_usd) FILTER (WHERE ok), 0)
            AS DECIMAL(38,4)) AS cost,
       CAST(COALESCE(SUM(price) FILTER (WHERE ok), 0)
            - COALESCE(SUM(quantity * cost_of_goods_usd) FILTER (WHERE ok), 0)
            AS DECIMAL(38,4)) AS margin
FROM (SELECT *, quantity IS NOT NULL AND price IS NOT NULL
                AND cost_of_goods_usd IS NOT NULL AS ok FROM line_details ol0) ol
GROUP BY menu_item_id
"""

FRANCHISE_SALES_SQL = f"""
SELECT franchise_id, franchise_flag, MIN(franchisee_first_name) AS franchisee_first_name,
       MIN(franchisee_last_name) AS franchisee_last_name,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS sales,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT truck_id) AS trucks
FROM line_details ol GROUP BY 1, 2
"""

MEMBER_SHARE_OF_SALES_SQL = f"""
SELECT country, primary_city, month, total_sales, member_sales,
       CASE WHEN total_sales <> 0 THEN CAST(member_sales AS DOUBLE)
            / CAST(total_sales AS DOUBLE) END AS member_share
FROM (SELECT country, primary_city, strftime(order_ts, '%Y-%m') AS month,
             CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS total_sales,
             CAST(COALESCE(SUM(price) FILTER (WHERE customer_id IS NOT NULL), 0)
                  AS DECIMAL(38,4)) AS member_sales
      FROM line_details ol GROUP BY 1, 2, 3) x
"""

TRUCK_UTILIZATION_SQL = f"""
SELECT truck_id, COUNT(DISTINCT CAST(order_ts AS DATE)) AS active_days,
       COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS sales,
       CAST(COALESCE(SUM(price), 0) AS DOUBLE)
         / NULLIF(COUNT(DISTINCT CAST(order_ts AS DATE)), 0) AS sales_per_day
FROM line_details ol GROUP BY 1
"""

EV_FLEET_SALES_SQL = f"""
SELECT ol.country, ol.primary_city, t.ev_flag, strftime(ol.order_ts, '%Y-%m') AS month,
       CAST(COALESCE(SUM(ol.price), 0) AS DECIMAL(38,4)) AS sales,
       COUNT(DISTINCT ol.truck_id) AS trucks
FROM (SELECT * EXCLUDE (ev_flag) FROM line_details) ol JOIN truck t ON ol.truck_id = t.truck_id
GROUP BY 1, 2, 3, 4
"""

LOCATION_SALES_RANKING_SQL = f"""
SELECT country, primary_city, CAST(rank AS INTEGER) AS rank, location_id, sales FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country, primary_city
                               ORDER BY sales DESC, location_id) AS rank
  FROM (SELECT country, primary_city, location_id,
               CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,4)) AS sales
        FROM line_details ol GROUP BY 1, 2, 3) x) y
WHERE rank <= 5
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT country, primary_city, lines, COUNT(*) AS orders
FROM (SELECT country, primary_city, order_id, COUNT(DISTINCT order_detail_id) AS lines
      FROM line_details ol GROUP BY 1, 2, 3) x
WHERE lines >= 1 GROUP BY 1, 2, 3
"""

CHANNEL_MIX_SQL = """
SELECT order_channel, strftime(order_ts, '%Y-%m') AS month,
       COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(38,4)) AS sales
FROM (SELECT DISTINCT * FROM order_header) h GROUP BY 1, 2
"""

SHIFT_SALES_SQL = """
SELECT shift_id, truck_id, MIN(CAST(order_ts AS DATE)) AS shift_date,
       MIN(shift_start_time) AS shift_start_time, MIN(shift_end_time) AS shift_end_time,
       COUNT(DISTINCT order_id) AS orders,
       CAST(COALESCE(SUM(order_amount), 0) AS DECIMAL(38,4)) AS amount
FROM (SELECT DISTINCT * FROM order_header WHERE shift_id IS NOT NULL) h GROUP BY 1, 2
"""

WEATHER_ROWS_PER_CITY_DAY_SQL = f"""
SELECT country_desc, city_name, date_valid_std, COUNT(*) AS weather_rows,
       COUNT(DISTINCT (postal_code, country)) AS postal_codes
FROM served_weather w GROUP BY 1, 2, 3
"""

CITY_WEATHER_MONTHLY_SQL = f"""
SELECT country_desc, city_name, yyyy_mm, COUNT(DISTINCT date_valid_std) AS days,
       {mean_2dp('avg_temperature_air_2m_f')} AS avg_temperature_f,
       {mean_2dp('tot_precipitation_in')} AS avg_precipitation_in,
       MAX(max_wind_speed_100m_mph) AS max_wind_mph
FROM served_weather w GROUP BY 1, 2, 3
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
SELECT s.country, s.primary_city, s.date, s.lines,
       CAST(COALESCE(s.sales, 0) AS DECIMAL(38,4)) AS sales
FROM ({CITY_DAY_SALES}) s
WHERE NOT EXISTS (SELECT 1 FROM served_weather w
                  WHERE w.country_desc = s.country AND w.city_name = s.primary_city
                    AND w.date_valid_std = s.date)
"""

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT customer_id, MIN(CAST(order_ts AS DATE)) AS first_order,
       MAX(CAST(order_ts AS DATE)) AS last_order, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(order_total) AS DECIMAL(38,4)) AS spent
FROM (SELECT DISTINCT * FROM order_header
      WHERE customer_id IN (SELECT customer_id FROM customer_loyalty)) h
GROUP BY 1
"""

LOYALTY_SIGNUP_COHORTS_SQL = """
WITH m AS (SELECT customer_id, strftime(MIN(sign_up_date), '%Y-%m') AS signup_month
           FROM customer_loyalty WHERE customer_id IS NOT NULL GROUP BY 1),
     h AS (SELECT customer_id, SUM(order_total) AS spent
           FROM (SELECT DISTINCT * FROM order_header) x
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT m.signup_month, COUNT(*) AS members, COUNT(h.customer_id) AS active_members,
       CAST(COALESCE(SUM(h.spent), 0) AS DECIMAL(38,4)) AS spent
FROM m LEFT JOIN h ON m.customer_id = h.customer_id GROUP BY 1
"""


def _repeats(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
         AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
             WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)) AS BIGINT)
         AS repeated_keys
FROM {table}"""


REPEATED_RAW_ROWS_SQL = " UNION ALL ".join(_repeats(t, k) for t, k in [
    ("country", "country_id"), ("franchise", "franchise_id"), ("locations", "location_id"),
    ("menu", "menu_id"), ("truck", "truck_id"), ("order_header", "order_id"),
    ("order_detail", "order_detail_id"), ("customer_loyalty", "customer_id"),
    ("postal_codes", "postal_code"), ("history_day", "postal_code")])

VALIDATE_RAW_ORDERS_SQL = """
SELECT 'header_repeated_rows' AS "check",
       CAST((SELECT COUNT(*) FROM order_header)
            - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_header)) AS BIGINT) AS violations
UNION ALL SELECT 'detail_repeated_rows',
       (SELECT COUNT(*) FROM order_detail)
       - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_detail))
UNION ALL SELECT 'header_unknown_truck', COUNT(*) FROM order_header
  WHERE truck_id IS NULL OR truck_id NOT IN (SELECT truck_id FROM truck)
UNION ALL SELECT 'header_null_location', COUNT(*) FROM order_header WHERE location_id IS NULL
UNION ALL SELECT 'header_unknown_location', COUNT(*) FROM order_header
  WHERE location_id IS NOT NULL
    AND location_id NOT IN (SELECT CAST(location_id AS DOUBLE) FROM locations)
UNION ALL SELECT 'header_unknown_member', COUNT(*) FROM order_header
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM customer_loyalty)
UNION ALL SELECT 'header_bad_currency', COUNT(*) FROM order_header
  WHERE order_currency IS NULL OR NOT regexp_full_match(order_currency, '[A-Z]{3}')
UNION ALL SELECT 'detail_unknown_order', COUNT(*) FROM order_detail
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_header
                                             WHERE order_id IS NOT NULL)
UNION ALL SELECT 'detail_null_menu_item', COUNT(*) FROM order_detail WHERE menu_item_id IS NULL
UNION ALL SELECT 'detail_unknown_menu_item', COUNT(*) FROM order_detail
  WHERE menu_item_id IS NOT NULL
    AND menu_item_id NOT IN (SELECT menu_item_id FROM menu WHERE menu_item_id IS NOT NULL)
UNION ALL SELECT 'detail_null_price', COUNT(*) FROM order_detail WHERE price IS NULL
UNION ALL SELECT 'detail_price_mismatch', COUNT(*) FROM order_detail
  WHERE price IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL
    AND price <> unit_price * quantity
"""

ORDER_AMOUNT_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT order_id, order_amount
           FROM (SELECT DISTINCT * FROM order_header WHERE order_id IS NOT NULL) x),
     l AS (SELECT order_id, SUM(price) AS price_sum, COUNT(*) AS lines,
                  COUNT(*) FILTER (WHERE price IS NULL) AS null_prices
           FROM (SELECT DISTINCT * FROM order_detail) y GROUP BY 1)
SELECT h.order_id, h.order_amount,
       CAST(COALESCE(l.price_sum, 0) AS DECIMAL(38,4)) AS line_total,
       CAST(h.order_amount - COALESCE(l.price_sum, 0) AS DECIMAL(38,4)) AS difference,
       COALESCE(l.lines, 0) AS lines, COALESCE(l.null_prices, 0) AS null_prices
FROM h LEFT JOIN l ON h.order_id = l.order_id
WHERE h.order_amount IS NULL OR h.order_amount <> COALESCE(l.price_sum, 0)
"""

DEDUP_ORDER_DETAIL_SQL = "SELECT DISTINCT * FROM order_detail"

UNMATCHED_TRUCK_CITIES_SQL = """
SELECT t.truck_id, t.country, t.primary_city,
       EXISTS (SELECT 1 FROM country c
               WHERE lower(upper(trim(c.country))) = lower(upper(trim(t.country)))
                 AND lower(upper(trim(c.city))) = lower(upper(trim(t.primary_city)))) AS near_match
FROM truck t
WHERE NOT EXISTS (SELECT 1 FROM country c
                  WHERE c.country = t.country AND c.city = t.primary_city)
"""

SEED_WEATHER_SALES_SQL = f"""
SELECT date, city_name, country_desc, CAST(ROUND(daily_sales, 2) AS DECIMAL(38,2)) AS daily_sales,
       avg_temperature_fahrenheit, avg_temperature_celsius, avg_precipitation_inches,
       avg_precipitation_millimeters, max_wind_speed_100m_mph,
       TIMESTAMP '{FOCUS['seed_time']}' AS last_updated
FROM ({WEATHER_SALES_FANOUT_SQL}) ws
"""

WEATHER_SALES_FIRST_DAYS_SQL = f"""
SELECT * FROM ({SEED_WEATHER_SALES_SQL}) s ORDER BY date, city_name, country_desc LIMIT 5
"""


def _chart(where: str = "TRUE") -> str:
    return f"""
SELECT date AS "DATE", 'Daily Sales ($ millions)' AS "Measure",
       CAST(daily_sales AS DOUBLE) / 1000000.0 AS "Value" FROM ws WHERE {where}
UNION ALL SELECT date, 'Avg Temperature (°F)', CAST(avg_temperature_fahrenheit AS DOUBLE)
  FROM ws WHERE {where}
UNION ALL SELECT date, 'Avg Precipitation (in)', CAST(avg_precipitation_inches AS DOUBLE)
  FROM ws WHERE {where}
UNION ALL SELECT date, 'Max Wind Speed (mph)', CAST(max_wind_speed_100m_mph AS DOUBLE)
  FROM ws WHERE {where}"""


CHART_SERIES_SQL = f"WITH ws AS ({WEATHER_SALES_FANOUT_SQL}) {_chart()}"
CHART_SERIES_RECENT_SQL = (
    f"WITH ws AS ({WEATHER_SALES_FANOUT_SQL}) "
    f"{_chart(f"date >= DATE '{FOCUS['today']}' - INTERVAL {FOCUS['recent_days']} DAY")}")
CHART_AXES_SQL = f"""
WITH ws AS ({WEATHER_SALES_FANOUT_SQL})
SELECT *, CASE WHEN "Measure" = 'Daily Sales ($ millions)' THEN 'sales' ELSE 'weather' END
       AS axis FROM ({_chart()}) c
"""

MONTH_OVER_MONTH_CITY_SALES_SQL = f"""
WITH m AS (SELECT country, primary_city, date_trunc('month', CAST(order_ts AS DATE)) AS mon,
                  SUM(price) AS sales
           FROM line_details ol GROUP BY 1, 2, 3),
     span AS (SELECT country, primary_city, MIN(mon) AS lo, MAX(mon) AS hi FROM m GROUP BY 1, 2),
     grid AS (SELECT country, primary_city,
                     CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mon
              FROM span),
     s AS (SELECT g.country, g.primary_city, g.mon,
                  CAST(COALESCE(m.sales, 0) AS DECIMAL(38,4)) AS sales
           FROM grid g LEFT JOIN m ON g.country IS NOT DISTINCT FROM m.country
            AND g.primary_city IS NOT DISTINCT FROM m.primary_city AND g.mon = m.mon)
SELECT country, primary_city, strftime(mon, '%Y-%m') AS month, sales,
       LAG(sales) OVER (PARTITION BY country, primary_city ORDER BY mon) AS prev_sales,
       CASE WHEN LAG(sales) OVER (PARTITION BY country, primary_city ORDER BY mon) <> 0
            THEN (CAST(sales AS DOUBLE)
                  - CAST(LAG(sales) OVER (PARTITION BY country, primary_city ORDER BY mon)
                         AS DOUBLE))
                 / CAST(LAG(sales) OVER (PARTITION BY country, primary_city ORDER BY mon)
                        AS DOUBLE) * 100.0 END AS change_pct
FROM s
"""

SALES_BY_WIND_BAND_SQL = f"""
SELECT country_desc, city_name,
       CAST(FLOOR(max_wind_speed_100m_mph / 10) * 10 AS INTEGER) AS wind_band,
       COUNT(*) AS days, AVG(CAST(daily_sales AS DOUBLE)) AS avg_daily_sales
FROM ({WEATHER_SALES_ALL_CITIES_SQL}) ws GROUP BY 1, 2, 3
"""

WEATHER_SALES_CORRELATION_SQL = f"""
SELECT country_desc, city_name, COUNT(*) AS days,
       CORR(CAST(daily_sales AS DOUBLE), CAST(avg_temperature_fahrenheit AS DOUBLE))
         AS corr_temperature,
       CORR(CAST(daily_sales AS DOUBLE), CAST(avg_precipitation_inches AS DOUBLE))
         AS corr_precipitation,
       CORR(CAST(daily_sales AS DOUBLE), CAST(max_wind_speed_100m_mph AS DOUBLE)) AS corr_wind
FROM ({WEATHER_SALES_ALL_CITIES_SQL}) ws GROUP BY 1, 2
"""

WEATHER_SALES_LAG_SQL = f"""
WITH ws AS ({WEATHER_SALES_ALL_CITIES_SQL})
SELECT a.date, a.city_name, a.country_desc, a.daily_sales,
       p.avg_temperature_fahrenheit AS prev_temperature_f,
       p.avg_precipitation_inches AS prev_precipitation_in,
       p.max_wind_speed_100m_mph AS prev_max_wind_mph
FROM ws a LEFT JOIN ws p ON p.date + 1 = a.date AND p.city_name = a.city_name
 AND p.country_desc = a.country_desc
"""

MEMBER_RETENTION_BY_MONTH_SQL = """
WITH c AS (SELECT customer_id, strftime(MIN(sign_up_date), '%Y-%m') AS signup_month
           FROM customer_loyalty WHERE customer_id IS NOT NULL GROUP BY 1),
     s AS (SELECT signup_month, COUNT(*) AS members FROM c GROUP BY 1),
     a AS (SELECT DISTINCT customer_id, strftime(order_ts, '%Y-%m') AS order_month
           FROM order_header
           WHERE customer_id IN (SELECT customer_id FROM customer_loyalty)
             AND order_ts IS NOT NULL)
SELECT c.signup_month, a.order_month, s.members, COUNT(*) AS active_members,
       CAST(COUNT(*) AS DOUBLE) / s.members AS retention
FROM a JOIN c ON a.customer_id = c.customer_id
JOIN s ON s.signup_month IS NOT DISTINCT FROM c.signup_month
GROUP BY c.signup_month, a.order_month, s.members
"""

PURGE_SIMULATED_ORDERS_SQL = """
SELECT 'order_header' AS table_name, CAST(0 AS BIGINT) AS simulated_records_remaining
UNION ALL SELECT 'order_detail', CAST(0 AS BIGINT)
"""

ORPHANED_CLONE_LINES_SQL = """
SELECT order_detail_id, order_id, menu_item_id, price FROM order_detail
WHERE order_detail_id >= 10000000
  AND order_id NOT IN (SELECT order_id FROM order_header WHERE order_id IS NOT NULL)
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every dataset that has one."""
    return {
        "loyalty_metrics": LOYALTY_METRICS_SQL,
        "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
        "city_daily_sales": CITY_DAILY_SALES_SQL,
        "city_daily_temperature": CITY_DAILY_TEMPERATURE_SQL,
        "city_daily_max_wind": CITY_DAILY_MAX_WIND_SQL,
        "city_wind_history": CITY_WIND_HISTORY_SQL,
        "weather_unit_conversions": WEATHER_UNIT_CONVERSIONS_SQL,
        "weather_sales_fanout": WEATHER_SALES_FANOUT_SQL,
        "weather_sales_once": WEATHER_SALES_ONCE_SQL,
        "weather_sales_all_cities": WEATHER_SALES_ALL_CITIES_SQL,
        "zero_sales_days": ZERO_SALES_DAYS_SQL,
        "dense_city_daily_sales": DENSE_CITY_DAILY_SALES_SQL,
        "monthly_city_sales": MONTHLY_CITY_SALES_SQL,
        "brand_daily_sales": BRAND_DAILY_SALES_SQL,
        "top_menu_items_by_city": TOP_MENU_ITEMS_BY_CITY_SQL,
        "menu_item_margin": MENU_ITEM_MARGIN_SQL,
        "franchise_sales": FRANCHISE_SALES_SQL,
        "member_share_of_sales": MEMBER_SHARE_OF_SALES_SQL,
        "truck_utilization": TRUCK_UTILIZATION_SQL,
        "ev_fleet_sales": EV_FLEET_SALES_SQL,
        "location_sales_ranking": LOCATION_SALES_RANKING_SQL,
        "order_size_distribution": ORDER_SIZE_DISTRIBUTION_SQL,
        "channel_mix": CHANNEL_MIX_SQL,
        "shift_sales": SHIFT_SALES_SQL,
        "weather_rows_per_city_day": WEATHER_ROWS_PER_CITY_DAY_SQL,
        "city_weather_monthly": CITY_WEATHER_MONTHLY_SQL,
        "weather_coverage_gaps": WEATHER_COVERAGE_GAPS_SQL,
        "customer_order_history": CUSTOMER_ORDER_HISTORY_SQL,
        "loyalty_signup_cohorts": LOYALTY_SIGNUP_COHORTS_SQL,
        "repeated_raw_rows": REPEATED_RAW_ROWS_SQL,
        "validate_raw_orders": VALIDATE_RAW_ORDERS_SQL,
        "order_amount_reconciliation": ORDER_AMOUNT_RECONCILIATION_SQL,
        "dedup_order_detail": DEDUP_ORDER_DETAIL_SQL,
        "unmatched_truck_cities": UNMATCHED_TRUCK_CITIES_SQL,
        "seed_weather_sales": SEED_WEATHER_SALES_SQL,
        "weather_sales_first_days": WEATHER_SALES_FIRST_DAYS_SQL,
        "chart_series": CHART_SERIES_SQL,
        "chart_series_recent": CHART_SERIES_RECENT_SQL,
        "chart_axes": CHART_AXES_SQL,
        "month_over_month_city_sales": MONTH_OVER_MONTH_CITY_SALES_SQL,
        "sales_by_wind_band": SALES_BY_WIND_BAND_SQL,
        "weather_sales_correlation": WEATHER_SALES_CORRELATION_SQL,
        "purge_simulated_orders": PURGE_SIMULATED_ORDERS_SQL,
        "weather_sales_lag": WEATHER_SALES_LAG_SQL,
        "member_retention_by_month": MEMBER_RETENTION_BY_MONTH_SQL,
        "orphaned_clone_lines": ORPHANED_CLONE_LINES_SQL,
    }
