"""Statistics of sales against weather, and order-total quantiles.

The regression is fitted from sufficient statistics: Spark aggregates the
per-city centered cross-products of the design (a fixed handful of numbers per
city, whatever the number of days) and solves the normal equations in closed
form, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import broadcast_bounded
from kerbside.sources.tables import Tables

CITY = ["country_desc", "city_name"]
REGRESSORS = ["avg_temperature_fahrenheit", "avg_precipitation_inches",
              "max_wind_speed_100m_mph"]


def _corr(y: str, x: str):
    """Pearson correlation over rows where both are non-NULL; NULL for fewer than 2
    pairs or a constant side (computed from central moments, never dividing by 0)."""
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    yv = F.when(both, F.col(y).cast("double"))
    xv = F.when(both, F.col(x).cast("double"))
    vx, vy = F.var_pop(xv), F.var_pop(yv)
    ok = (F.count(xv) >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.covar_pop(yv, xv) / F.sqrt(vx * vy))


def weather_sales_correlation(weather_sales_days: DataFrame) -> DataFrame:
    """Pearson correlation of daily sales with each weather measure, per city."""
    return weather_sales_days.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("days"),
        _corr("daily_sales", "avg_temperature_fahrenheit").alias("corr_temperature"),
        _corr("daily_sales", "avg_precipitation_inches").alias("corr_precipitation"),
        _corr("daily_sales", "max_wind_speed_100m_mph").alias("corr_wind"))


def _solve3(c, cy, tol: float = 1e-12):
    """Closed-form solution of the symmetric 3x3 system ``C beta = cy`` as columns.

    ``c[(i, j)]`` (i <= j) are the centered cross-products.  The system is
    taken as singular when the determinant of the correlation-scaled matrix is
    below ``tol`` (collinear or constant regressors).
    """
    a, b, cc = c[(0, 0)], c[(0, 1)], c[(0, 2)]
    d, e, f = c[(1, 1)], c[(1, 2)], c[(2, 2)]
    a11, a12, a13 = d * f - e * e, cc * e - b * f, b * e - cc * d
    a22, a23, a33 = a * f - cc * cc, b * cc - a * e, a * d - b * b
    det = a * a11 + b * a12 + cc * a13
    ok = (a > 0) & (d > 0) & (f > 0) & (F.abs(det) > F.lit(tol) * a * d * f)
    y1, y2, y3 = cy
    betas = [(a11 * y1 + a12 * y2 + a13 * y3) / det,
             (a12 * y1 + a22 * y2 + a23 * y3) / det,
             (a13 * y1 + a23 * y2 + a33 * y3) / det]
    return ok, betas


def sales_weather_regression(weather_sales_days: DataFrame, min_days: int = 5) -> DataFrame:
    """Per-city ordinary least squares of daily sales on temperature, rain and wind.

    One aggregation gives the means and covariances (exactly 0 for a constant measure), and the
    normal equations are solved in closed form, all as column expressions.
    """
    k = len(REGRESSORS)
    rows = weather_sales_days.filter(
        F.col(REGRESSORS[0]).isNotNull() & F.col(REGRESSORS[1]).isNotNull()
        & F.col(REGRESSORS[2]).isNotNull())
    rows = rows.select(*CITY, F.col("daily_sales").cast("double").alias("y"),
                       *[F.col(c).cast("double").alias(f"x{i}")
                         for i, c in enumerate(REGRESSORS)])
    stats = rows.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(k)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(k) for j in range(i, k)],
        *[F.covar_pop(f"x{i}", "y").alias(f"cy{i}") for i in range(k)],
        F.var_pop("y").alias("cyy"))
    cmat = {(i, j): F.col(f"c{i}{j}") for i in range(k) for j in range(i, k)}
    cy = [F.col(f"cy{i}") for i in range(k)]
    ok, betas = _solve3(cmat, cy)
    ok = ok & (F.col("n") >= min_days)
    coef = [F.when(ok, b) for b in betas]
    intercept = F.when(ok, F.col("my") - sum(betas[i] * F.col(f"m{i}") for i in range(k)))
    explained = sum(betas[i] * cy[i] for i in range(k))
    r2 = F.when(ok & (F.col("cyy") > 0),
                F.lit(1.0) - F.greatest(F.col("cyy") - explained, F.lit(0.0)) / F.col("cyy"))
    return stats.select(*CITY, F.col("n").alias("days"), intercept.alias("intercept"),
                        coef[0].alias("coef_temperature"), coef[1].alias("coef_precipitation"),
                        coef[2].alias("coef_wind"), r2.alias("r2"))


def sales_by_wind_band(weather_sales_days: DataFrame) -> DataFrame:
    """Average daily sales per city and 10 mph band of maximum wind."""
    band = (F.floor(F.col("max_wind_speed_100m_mph") / 10) * 10).cast("int")
    return weather_sales_days.groupBy(*CITY, band.alias("wind_band")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("daily_sales").cast("double").alias("avg_daily_sales"))


def approx_order_total_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per city.

    ``percentile_approx`` keeps a bounded sketch per group and task, so even
    the busiest city never gathers its orders in one place.
    """
    h = t.order_header.filter(F.col("order_total").isNotNull()).distinct()
    truck = t.truck.select(F.col("truck_id").alias("t_truck_id"), "country", "primary_city")
    truck = broadcast_bounded(truck, t.rows("truck"))
    x = h.join(truck, F.col("truck_id") == F.col("t_truck_id"), "inner")
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    g = x.groupBy("country", "primary_city").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("country", "primary_city", "orders",
                    *[F.col("q")[i].cast("decimal(38,4)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])])
