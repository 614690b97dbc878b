"""Compare a DataFrame with DuckDB SQL over the same landing tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _norm(v):
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of_df(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, rel_tol: float = 0.0, abs_tol: float = 0.0) -> None:
    got = rows_of_df(df)
    want = rows_of_sql(con, sql)
    cols = con.execute(sql).description
    assert [c for c in df.columns] == [c[0] for c in cols], (df.columns, [c[0] for c in cols])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float) and (rel_tol or abs_tol):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
