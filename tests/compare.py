"""Compare a Spark result with a DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("pay_records", "pay_amendments", "query_history", "access_history",
          "credit_monitors", "role_limits", "role_grants")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return float("nan") if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Exact fields as they are, floats coarsened so near-equal values sort together."""
    return tuple((0, "") if x is None else
                 (1, f"{x:.4e}") if isinstance(x, float) else (2, repr(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()),
                  key=_sort_key)


def assert_same(df, con, sql: str, rel: float = 1e-9) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if len(got) != len(want) or not all(_close(a, b, rel) for a, b in zip(got, want)):
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs expected {len(want)}\n"
            f"only in spark: {extra}\nonly expected: {missing}")


def assert_same_frames(got_df, want_df, rel: float = 1e-9) -> None:
    """Two Spark results as multisets, floats compared with a relative tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_df.collect()), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    assert all(_close(a, b, rel) for a, b in zip(got, want))
