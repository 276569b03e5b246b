"""Shared test utilities: DuckDB runs and tolerant frame comparison."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["purchases", "shoppers", "products", "store_loads", "feature_requests"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_duckdb(sql: str, folder: str, tables: list[str] | None = None) -> pd.DataFrame:
    """Run DuckDB SQL over the Parquet tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in tables or RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    return v


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                        rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False) -> None:
    """Assert two result frames hold the same rows, matching floats loosely."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

        def sort_key(r):
            return tuple((x is None, str(x)) for x in (r[i] for i in idx))
        a_rows = sorted(a_rows, key=sort_key)
        e_rows = sorted(e_rows, key=sort_key)
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            if not _equal(x, y, rel, abs_tol):
                bad.append((c, ra[0], x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
