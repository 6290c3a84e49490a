"""Small helpers for longer column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` needs it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def drawn(column: str, share: Column) -> Column:
    """Whether a row is in a random ``share`` (0 to 1) of all values of a column, the same in every run."""
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(2**32)) < share * 2**32
