"""Comparison of a Spark job's rows with rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "sales_history",
    "properties",
    "dwelling_interiors",
    "property_classes",
    "sale_calendar",
    "landing_pages",
    "feed_pages",
    "verified_sales",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _loose(v):
    """A float rounded to 6 significant digits, for a second, tolerant comparison."""
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    return v


def compare(spark_cols, spark_rows, duck_cols, duck_rows) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if a == b:
        return problems
    la = Counter(tuple(_loose(v) for v in r) for r in a.elements())
    lb = Counter(tuple(_loose(v) for v in r) for r in b.elements())
    if la == lb:
        return problems
    only_a = list((la - lb).elements())
    only_b = list((lb - la).elements())
    problems.append(
        f"{len(spark_rows)} vs {len(duck_rows)} rows; {len(only_a)} only in Spark, e.g. {only_a[:3]}; "
        f"{len(only_b)} only in SQL, e.g. {only_b[:3]}"
    )
    return problems
