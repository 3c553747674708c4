"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry", "telemetry_feed", "incidents", "services", "experiment_runs", "detector_scores", "comparisons")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]")
    return v


def _rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, np.datetime64) or isinstance(b, np.datetime64):
        return np.datetime64(a, "us") == np.datetime64(b, "us")
    return a == b


def spark_rows(df, columns=None):
    columns = list(columns or df.columns)
    pdf = df.select(*columns).toPandas()
    return _rows(pdf, columns)


def duck_rows(root: str, sql: str, columns):
    pdf = duck(root).execute(sql).df()
    return _rows(pdf, columns)


def assert_same_rows(df, root: str, sql: str, columns=None, tol: float = 1e-9, round_cols=None):
    """Assert the Spark frame and the SQL result hold the same multiset of rows."""
    columns = list(columns or df.columns)
    got = spark_rows(df, columns)
    want = duck_rows(root, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if round_cols:
        idx = [columns.index(c) for c in round_cols]

        def rnd(rows):
            return [tuple(round(v, 6) if i in idx and isinstance(v, float) else v for i, v in enumerate(r)) for r in rows]

        got, want = rnd(got), rnd(want)
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
