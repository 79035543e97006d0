"""Comparison of Spark results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(data_dir)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{data_dir}/{file}')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, np.ndarray):
        return tuple(_normal(v) for v in value.tolist())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _normal(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if value is pd.NaT:
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_value(v):
    if v is None:
        return (1, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, round(float(v), 6))
    return (0, str(v))


def _key(row):
    return tuple(_sort_value(v) for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Spark DataFrame equals the expected frame: same columns and rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    left, right = rows_of(got), rows_of(expected)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert same_value(a, b), f"row {i}: {a} != {b}"
