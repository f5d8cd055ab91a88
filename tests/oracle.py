"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import STORE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows):
    """Rows with comparable values, in a fixed order that ignores row order."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got_rows = spark_df.collect()
    cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    if not ordered:
        got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
