"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("country", "franchise", "locations", "menu", "truck", "order_header",
          "order_detail", "customer_loyalty", "postal_codes", "history_day")


def norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return Decimal(v).normalize() + 0
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)):
        return v
    return str(v)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str,
                derived: dict[str, str] | None = None) -> tuple[list[str], Counter]:
    """Columns and rows of a statement; ``derived`` names further tables and their Parquet folders."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    for name, path in (derived or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(norm(v) for v in r) for r in cur.fetchall())
    con.close()
    return names, rows


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in reference SQL: {only_b}"
