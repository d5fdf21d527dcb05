"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLE_NAMES = ["users", "user_requests", "follows", "posts", "post_requests", "likes", "action_requests",
               "post_events", "impressions", "post_vectors", "interest_vectors", "feed_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _sortable(v):
    if isinstance(v, float):
        return f"{v:.4f}"
    if isinstance(v, tuple):
        return tuple(_sortable(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(_sortable(v))) for v in row)


def assert_same(df, con, sql: str, float_tol: float = 1e-6) -> None:
    """Same columns, same multiset of rows (floats within ``float_tol``)."""
    cols, expected = rows_of_sql(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert _close(g, e, float_tol), f"\n got: {g}\n want: {e}"


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b
