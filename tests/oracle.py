"""Compare a Spark result with DuckDB running the reference SQL on the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["throw_feed", "games", "teams", "players", "rosters"]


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
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return str(v.date()) if v == v.normalize() else str(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if len(v.isoformat()) <= 10 else str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when equal up to ``tol``)."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False)]
    idx = [list(got.columns).index(k) for k in keys] if keys else list(range(len(got.columns)))

    def sort_key(row):
        return tuple((r is None, str(r) if not isinstance(r, (int, float)) else r)
                     for r in (row[i] for i in idx))
    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for rg, rw in zip(g, w):
        for name, a, b in zip(got.columns, rg, rw):
            if not _same(a, b, tol):
                problems.append(f"{name}: {a!r} vs {b!r} in row {rg[:4]}")
                break
        if len(problems) > 10:
            break
    return problems


def check(spark_df, sql: str, data_dir: str, keys: list[str], tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    problems = frames_equal(got, want, keys, tol)
    assert not problems, "\n".join(problems)
