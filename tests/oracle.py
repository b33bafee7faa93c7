"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v) is True):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        return v.isoformat().removesuffix("T00:00:00")
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                  for v in row) for row in df.itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, sf_dir: str, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    want = duck(sf_dir, sql)
    # DuckDB names are case-insensitive: 'Preco' beside 'preco' comes back as 'preco_1'.
    names = [c.lower() for c in got.columns]
    want_names = [c.lower() if c.lower().removesuffix("_1") not in names[:i] else
                  c.lower().removesuffix("_1") for i, c in enumerate(want.columns)]
    assert names == want_names, (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        g, w = sorted(g, key=key), sorted(w, key=key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
