"""Compare a Spark result with the same query run by DuckDB over Parquet."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "feedback",
    "feedback_analysis",
    "topics",
    "model_runs",
    "feedback_raw",
    "product_reviews",
    "support_tweets",
)


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _rounded(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, digits))
        else:
            out.append(v)
    return tuple(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, rel=1e-9):
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (
        list(got_pd.columns),
        list(expected.columns),
    )
    got = _rows(got_pd)
    exp = _rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=lambda r: _key(_rounded(r)))
        exp = sorted(exp, key=lambda r: _key(_rounded(r)))
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            num = (int, float)
            if (
                isinstance(a, num)
                and isinstance(b, num)
                and not isinstance(a, bool)
                and not isinstance(b, bool)
            ):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
