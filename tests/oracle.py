"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    """Rows equal after sorting by key; doubles to a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col], e[col])):
            _close(x, y, rel, f"{col}[{i}]")


def _close(x, y, rel, where):
    if hasattr(x, "tolist"):
        x = x.tolist()
    if hasattr(y, "tolist"):
        y = y.tolist()
    if isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
        assert x is not None and y is not None and len(x) == len(y), (where, x, y)
        for i, (p, q) in enumerate(zip(x, y)):
            _close(p, q, rel, f"{where}[{i}]")
        return
    if _missing(x) or _missing(y):
        # DuckDB hands NULL doubles to pandas as NaN, so a NULL matches NULL, NA or NaN.
        assert (_missing(x) or _nan(x)) and (_missing(y) or _nan(y)), (where, x, y)
        return
    if isinstance(x, float) or isinstance(y, float):
        if y is None:
            raise AssertionError((where, x, y))
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            assert math.isnan(fx) and math.isnan(fy), (where, x, y)
            return
        if math.isinf(fx) or math.isinf(fy):
            assert fx == fy, (where, x, y)
            return
        assert abs(fx - fy) <= rel * max(1.0, abs(fx), abs(fy)), (where, x, y)
        return
    assert x == y, (where, x, y)


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT


def _nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)
