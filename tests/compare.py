"""Helpers to compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ["basket_rows", "basket_csv_lines", "recommend_requests", "rule_requests", "tag_patterns", "shelf_plan"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Assert the Spark rows equal the DuckDB rows (as multisets, floats within 1e-9)."""
    cols, ref = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"row count {len(got)} != SQL {len(ref)}"
    got.sort(key=_key)
    ref.sort(key=_key)
    for g, r in zip(got, ref):
        assert _close(g, r), f"row mismatch:\n spark {g}\n duckdb {r}"
    return len(got)
