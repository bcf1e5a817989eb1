"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "raw_events", "customer_status", "status_changes", "reviews", "generation_runs", "image_catalog",
    "customer_segments", "product_categories", "marketing_channels", "warehouses",
    "generation_parameters", "customer_lifecycle",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-6, ordered: bool = False) -> int:
    """Rows of ``spark_df`` equal the statement's rows (as multisets unless ``ordered``)."""
    cols, expected = duckdb_rows(sql, folder)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {i} differs:\n spark  {g}\n duckdb {e}"
    return len(got)
