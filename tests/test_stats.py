"""Statistics checked against brute-force computations on small generated data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kerbside.plans import members, stats
from tests.builders import D, header, small_world

COLS = ("country_desc string, city_name string, daily_sales decimal(38,4), "
        "avg_temperature_fahrenheit decimal(38,2), avg_precipitation_inches decimal(38,2), "
        "max_wind_speed_100m_mph decimal(38,2)")


def _days(spark, n, seed, collinear=False):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        t, p, w = rng.uniform(20, 80), rng.uniform(0, 2), rng.uniform(0, 50)
        if collinear:
            p = round(rng.uniform(0, 2), 2)
            t = p * 40
        y = 500 + 3 * t - 40 * p - 2 * w + rng.gauss(0, 20)
        rows.append(("Valdoria", "Porto Vel", D(round(y, 4)), D(round(t, 2)), D(round(p, 2)),
                     D(round(w, 2))))
    rows.append(("Valdoria", "Porto Vel", D(1), None, D(1), D(1)))
    return spark.createDataFrame(rows, COLS)


def test_regression_matches_least_squares(spark):
    df = _days(spark, 60, 1)
    got = stats.sales_weather_regression(df).collect()[0]
    data = np.array([[float(r[2]), float(r[3]), float(r[4]), float(r[5])]
                     for r in df.collect() if r[3] is not None])
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(x, data[:, 0], rcond=None)
    resid = data[:, 0] - x @ beta
    r2 = 1 - resid @ resid / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
    assert got.days == 60
    assert [got.intercept, got.coef_temperature, got.coef_precipitation, got.coef_wind] == \
        pytest.approx(list(beta), rel=1e-6)
    assert got.r2 == pytest.approx(r2, rel=1e-9)


def test_regression_null_when_not_unique_or_too_few(spark):
    assert stats.sales_weather_regression(_days(spark, 30, 2, collinear=True)).first().intercept \
        is None
    few = stats.sales_weather_regression(_days(spark, 4, 3)).first()
    assert few.days == 4 and few.intercept is None and few.r2 is None


def test_correlation_matches_numpy_and_nulls_constant_side(spark):
    df = _days(spark, 40, 4)
    got = stats.weather_sales_correlation(df).first()
    data = np.array([[float(r[2]), float(r[3])] for r in df.collect() if r[3] is not None])
    assert got.days == 41
    assert got.corr_temperature == pytest.approx(np.corrcoef(data.T)[0, 1], rel=1e-9)
    const = spark.createDataFrame([("V", "C", D(i), D(10), D(i), None) for i in range(5)], COLS)
    row = stats.weather_sales_correlation(const).first()
    assert row.corr_temperature is None and row.corr_wind is None
    assert row.corr_precipitation == pytest.approx(1.0)


def test_order_total_quantiles_within_rank_tolerance(spark):
    totals = [i * 1.25 for i in range(1, 2001)]
    t = small_world(spark, order_header=[header(i + 1, "2022-02-01", total=str(v))
                                         for i, v in enumerate(totals)])
    row = stats.approx_order_total_quantiles(t).first()
    n = len(totals)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank = sorted(totals).index(float(got)) + 1
        assert abs(rank - q * n) <= 0.01 * n + 1


def test_approx_members_within_five_percent(spark):
    from tests.builders import line
    hs = [header(i, "2022-02-01", customer_id=i % 700) for i in range(1, 3001)]
    ls = [line(i, i, "1") for i in range(1, 3001)]
    members_rows = [{"customer_id": c} for c in range(700)]
    t = small_world(spark, order_header=hs, order_detail=ls, customer_loyalty=members_rows)
    row = members.approx_distinct_members_by_city_month(t).first()
    assert row.lines == 3000
    assert abs(row.approx_members - 700) <= 0.05 * 700
