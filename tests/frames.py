"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    # pandas turns nulls into NaN, NA or NaT depending on the column type, so every
    # missing marker (and a stored NaN) compares as None on both sides.
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(pdf: pd.DataFrame):
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df):
    return _rows(df.toPandas()), list(df.columns)


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel=1e-9):
    expected_pdf = con.execute(sql).fetchdf()
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns), (list(got_pdf.columns), list(expected_pdf.columns))
    got, exp = _rows(got_pdf), _rows(expected_pdf)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [list(got_pdf.columns).index(k) for k in key]
        kf = lambda r: _sort_key([r[i] for i in idx])
    else:
        kf = _sort_key
    got.sort(key=kf)
    exp.sort(key=kf)
    for g, e in zip(got, exp):
        assert _close(g, e, rel=rel), f"\n got {g}\n exp {e}"
