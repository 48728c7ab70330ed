"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("student_register", "course_attempts", "status_events", "course_catalog", "programmes", "course_prerequisites")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if math.isinf(f):
            return ("inf", f > 0)
        return ("n", f)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", str(v))


def _key(row: tuple) -> str:
    """Sort key with numbers rounded coarsely, so float noise cannot reorder rows."""
    return repr(tuple(("n", round(c[1], 6)) if c[0] == "n" else c for c in row))


def rows_of(values) -> list:
    return sorted((tuple(canon(v) for v in r) for r in values), key=_key)


def _close(g: tuple, w: tuple) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if a[0] == "n" and b[0] == "n":
            if not math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    assert spark_df.columns == duck_cols, f"columns differ: {spark_df.columns} vs {duck_cols}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first differing row:\n spark {g}\n duck  {w}"
