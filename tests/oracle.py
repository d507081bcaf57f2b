"""Comparison of a Spark result with its SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from panelcast.plans import sql as sql_statements

TABLES = ("wait_readings", "attractions", "weather_hourly", "holiday_calendar", "forecast_runs", "run_scores")


def run_statement(name: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql_statements.load(name)).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(spark_df, name: str, table_dir: str, rel: float = 1e-7, abs_tol: float = 1e-7,
                   ordered: bool = False) -> int:
    """Assert same columns, row count and values (floats within tolerance); returns the row count."""
    got = spark_df.toPandas()
    want = run_statement(name, table_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{name}: {len(got)} rows, the SQL statement has {len(want)}"
    cols = list(want.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_tol), f"{name}: row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
    return len(g)
