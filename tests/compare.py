"""Comparison of a Spark result with the same query in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _micros(v):
    """Dates and timestamps as microseconds since the epoch (naive values read as UTC)."""
    t = pd.Timestamp(v)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return int(t.value // 1000)


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = [None if pd.isna(v) else _micros(v) for v in s]
        elif s.dtype == object and s.map(lambda v: isinstance(v, (datetime.date, datetime.datetime))).any():
            out[c] = [None if v is None or (isinstance(v, float) and np.isnan(v)) else _micros(v) for v in s]
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = [None if pd.isna(v) else bool(v) for v in s]
        else:
            out[c] = [None if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else v for v in s]
    return out


def assert_same(spark_df, expected: pd.DataFrame, float_rtol: float = 1e-7) -> None:
    got = _normalize(spark_df.toPandas())
    exp = _normalize(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    key = list(got.columns)

    def sort(df):
        tmp = df.copy()
        for c in key:
            tmp[c] = tmp[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and np.isnan(v))
                                else (0, f"{v:.6g}" if isinstance(v, float) else str(v)))
        return df.iloc[sorted(range(len(df)), key=lambda i: tuple(tmp.iloc[i]))].reset_index(drop=True)

    g, e = sort(got), sort(exp)
    for c in key:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(float), b.to_numpy(float), rtol=float_rtol, atol=1e-9, equal_nan=True)
            assert ok.all(), f"column {c}: {a[~ok].head().tolist()} vs {b[~ok].head().tolist()}"
        else:
            av = [None if (isinstance(v, float) and np.isnan(v)) else v for v in a]
            bv = [None if (isinstance(v, float) and np.isnan(v)) else v for v in b]
            bad = [i for i, (x, y) in enumerate(zip(av, bv)) if x != y]
            assert not bad, f"column {c}: {[av[i] for i in bad[:5]]} vs {[bv[i] for i in bad[:5]]}"
