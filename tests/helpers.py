"""Comparing results with SQL statements run by DuckDB over the same tables."""

import math
import os

import pytest

from tracelens.schema import TABLES

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(name: str) -> str:
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def duck_query(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return bool(a) == bool(b)
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf, cols):
    return [tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, pdf, rel=1e-9):
    cols, got = rows_of_spark(spark_df)
    missing = [c for c in cols if c not in pdf.columns]
    assert not missing, f"oracle lacks columns {missing}"
    want = rows_of_pandas(pdf, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b, rel=rel) for a, b in zip(g, w)), f"{cols}\n got  {g}\n want {w}"
