"""Comparison of Spark results with the rows DuckDB returns for the plain-SQL statements."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews", "products", "sellers_list",
          "customer_list", "geolocations"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    return ("v", v)


def _sort_key(row):
    return tuple(repr(_norm(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, ref_rows, ordered: bool) -> tuple[bool, str]:
    """Equal as multisets (or sequences when ``ordered``), with doubles compared to 1e-9."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in ref_rows]
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
