"""Helpers that compare a Spark result with a DuckDB cross-check statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(raw_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches_sql(df: DataFrame, raw_dir: str, sql: str) -> None:
    """The DataFrame equals the statement's result as a multiset of rows."""
    cols, ref = duckdb_rows(raw_dir, sql)
    got_cols = df.columns
    assert set(got_cols) == set(cols), f"columns differ: {got_cols} vs {cols}"
    order = [cols.index(c) for c in got_cols]
    ref_rows = sorted(([_norm(r[i]) for i in order] for r in ref), key=_key)
    got_rows = sorted(([_norm(v) for v in r] for r in df.collect()), key=_key)
    assert len(got_rows) == len(ref_rows), f"row counts differ: {len(got_rows)} vs {len(ref_rows)}"
    for g, r in zip(got_rows, ref_rows):
        assert all(_close(a, b) for a, b in zip(g, r)), f"row differs:\n spark {g}\n   ref {r}"
