"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["riders", "payments", "stations", "trips", "holidays", "landing_lines",
          "station_docks", "weather"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, int)):
        return int(v) if not isinstance(v, bool) else v
    return v


def rows(records) -> list[tuple]:
    return sorted([tuple(_norm(x) for x in r) for r in records], key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=repr)


def assert_same(df, sql: str, data_dir: str, rel_tol: float = 1e-9) -> None:
    got = spark_rows(df)
    want = rows(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=max(rel_tol, 1e-7), abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
