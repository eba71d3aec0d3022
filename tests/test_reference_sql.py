"""Every dataset with reference SQL returns exactly the rows that SQL states.

The statements are plain join-then-group SQL run in DuckDB; the
Spark plans reach the same rows through pre-aggregation and other rewrites.
Both the regular tables and the odd tables (NULLs, repeated rows and keys)
are checked.  The order-line and weather joins that many statements start from are the library's
own; test_edge_cases checks those two against rows worked out by hand.
"""

from __future__ import annotations

import os

import pytest

from kerbside import jobs
from kerbside.plans import harmonized, weather
from kerbside.plans.reference_sql import reference_sql
from kerbside.sources.tables import Tables
from tests.compare import diff, duckdb_rows, rows_of_spark
from tests.conftest import data_root

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def derived(spark, tmp_path_factory):
    """Per folder: the joined order lines and weather rows, written once."""
    found = {}
    for folder in ("sf0.01", "odd"):
        t, root = Tables(spark, os.path.join(data_root(), folder)), tmp_path_factory.mktemp("derived")
        found[folder] = {"line_details": f"{root}/lines", "served_weather": f"{root}/weather"}
        harmonized.order_lines(t, ("ev_flag",), ("cost_of_goods_usd",)).write.parquet(f"{root}/lines")
        weather.daily_weather(t).write.parquet(f"{root}/weather")
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, derived, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables_dir)
    ref_names, ref_rows = duckdb_rows(reference_sql()[name], tables_dir, derived[folder])
    assert df.columns == ref_names
    got = rows_of_spark(df)
    assert got == ref_rows, diff(got, ref_rows)
