"""Comparison helpers for tests: Spark results against DuckDB or Python."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    return out.sort_values(list(out.columns), na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.flatnonzero(~ok)[:5]}"
        else:
            diff = a.astype(str) != b.astype(str)
            assert not diff.any(), f"column {c} differs:\n{g[diff].head()}\n{e[diff].head()}"
