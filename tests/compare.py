"""Compare a Spark result with a DuckDB statement as order-insensitive bags."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str, digits: int = 6, sort_arrays: bool = False) -> None:
    got_cols = df.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got_rows = spark_rows(df)
    if sort_arrays:
        got_rows = [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in got_rows]
        want_rows = [tuple(sorted(v) if isinstance(v, list) else v for v in r) for r in want_rows]
    got, want = bag(got_rows, digits), bag(want_rows, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; "
                             f"only in Spark: {extra}; only in DuckDB: {missing}")
