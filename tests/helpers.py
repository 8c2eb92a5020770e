"""Comparison helpers: run SQL over the same tables in DuckDB and compare frames."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "patentlens" / "plans" / "sql"


def duck_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if v is None or pd.isna(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def same_value(a, b, rel: float = 1e-9, abs_: float = 1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert same_value(a, b, rel), f"{c}: {a!r} != {b!r} in row {rg}"
