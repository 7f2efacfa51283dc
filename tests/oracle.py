"""Compare a DataFrame with DuckDB SQL over a folder of Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert(None) if ts.tzinfo else ts)
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got, want = Counter(rows), Counter(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
