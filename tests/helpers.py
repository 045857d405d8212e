"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("applications", "load_log", "object_listing", "landing_lines", "ledger_changes", "code_labels")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of a folder as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (2, v)
    if isinstance(v, decimal.Decimal):
        return (2, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    return (5, str(v))


def normalize(rows, digits: int = 7):
    """Rows as a sorted list of comparable tuples (floats to ``digits`` significant digits)."""
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, other_rows, digits: int = 7):
    a, b = normalize(spark_rows, digits), normalize(other_rows, digits)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n{x}\n{y}"


def explain_text(df) -> str:
    """The physical plan of ``df`` as ``explain()`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
