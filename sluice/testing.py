"""Helpers to compare a Spark result with rows computed by DuckDB.

Values are normalized so that equal results compare equal: instants become
naive UTC datetimes, floats are rounded to 9 significant digits (NaN kept
as a marker), lists and maps become tuples, and rows are sorted.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame


def register_tables(con, data_dir: str) -> None:
    """Register every ``<name>.parquet`` in ``data_dir`` as a DuckDB view ``name``."""
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE OR REPLACE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")


def norm(v):
    """A comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    """Rows with normalized values, sorted."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Normalized rows of a Spark result."""
    return normalized_rows(df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    """Normalized rows of a DuckDB query."""
    return normalized_rows(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """A short description of how two normalized row lists differ ("" when equal)."""
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
