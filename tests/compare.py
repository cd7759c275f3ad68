"""Row-set comparison of a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value + 0.0
    if isinstance(value, decimal.Decimal):
        return float(value) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((str(type(v)), str(round(v, 3) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual_rows, expected_rows) -> None:
    got = sorted((norm(tuple(r)) for r in actual_rows), key=_key)
    want = sorted((norm(tuple(r)) for r in expected_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert close(a, b), f"{a} != {b}"


def duckdb_rows(tables_dir: str, sql: str, tables=("order_lines", "churn_thresholds", "micro_centroids")):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
