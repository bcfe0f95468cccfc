"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _key(v):
    """Sort key: type rank first so nulls and mixed types order safely."""
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, dt.datetime):
        return (2, v.date().isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    return (3, v) if isinstance(v, (int, bool)) else (4, str(v))


def _row_key(row):
    return tuple(_key(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dt.datetime):
        a = a.date()
    if isinstance(b, dt.datetime):
        b = b.date()
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert equal column names and equal multisets of rows (floats to ``rel``)."""
    names, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(sorted(got, key=_row_key), sorted(expected, key=_row_key)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
    return len(got)
