"""Comparison helpers: results as multisets of row tuples, floats compared with a tolerance.

Rows are compared as Python tuples rather than pandas frames, so a NULL integer and a NaN
double stay distinct.
"""

from __future__ import annotations

import math
import os

import duckdb

from tests.plain_models import enriched_table

TABLES = ["happiness_index", "lake_objects", "csv_lines", "documents"]


def duck(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``source_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if "enriched_panel" in sql:
        con.register("enriched_panel", enriched_table(source_dir))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.9g}"))
        elif isinstance(v, (list, tuple)):
            out.append((2, repr(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9 if rel else 0.0)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Assert two lists of row tuples hold the same multiset of rows."""
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y, rel) for x, y in zip(ra, re_)), (
            f"rows differ:\n{ra}\n{re_}"
        )


def assert_matches_sql(df, source_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Assert a Spark result equals the DuckDB result of ``sql``: same columns, same rows."""
    cols, rows = spark_rows(df)
    ecols, erows = duck(source_dir, sql)
    assert cols == ecols, f"columns differ: {cols} != {ecols}"
    assert_same_rows(rows, erows, rel)


def pick(rows: list[tuple], cols: list[str], wanted: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in wanted]
    return [tuple(r[i] for i in idx) for r in rows]
