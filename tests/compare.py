"""Comparing a Spark result with a DuckDB statement of what it should return."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("reservations", "zip_centroids", "facilities", "us_states", "organizations", "reservation_customers")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) == 1:
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "__class__") and v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__ in ("int", "float")), v
                                          if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6,
                ordered: bool = False) -> None:
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g = sorted(g, key=_key)
        e = sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not all(close(a, b, rel, abs_tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
