"""Comparing a Spark result with a DuckDB reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sections", "captures", "run_listings", "sheet_history", "pages"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """A plain Python value: nulls as None, integral floats as int, dates as datetimes."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2 ** 53 else v
    return v


def _key(r: tuple) -> tuple:
    return tuple((0, float(x), "") if isinstance(x, (int, float)) and not isinstance(x, bool)
                 else (1, 0.0, str(x)) for x in r)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark DataFrame and the expected rows (empty when equal)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = rows(got, cols), rows(expected, cols)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} reference {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"first difference:\n spark     {x}\n reference {y}")
            break
    return problems
