"""Incremental extraction: first run, rerun after a stop, no-change runs, failures; snapshots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.cdc import current_snapshot, newest_image
from sluice.sources.files import read_table

SRC = "id string, v int, lastmodified timestamp, is_deleted boolean"


def _src(spark, rows):
    return spark.createDataFrame(rows, SRC)


def test_filter_reaches_the_scan(spark, sf):
    orders = read_table(spark, sf, "shop_orders")
    plan = orders.where(F.col("lastmodified") > F.timestamp_micros(F.lit(0)))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lastmodified), GreaterThan(lastmodified" in plan


COLS = ["id", "v", "lastmodified", "is_deleted"]
DELTA = "id string, v int, lastmodified timestamp, is_deleted boolean, batch_id bigint"


def test_snapshot_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", 1, t, False, 1), ("a", 2, t, False, 2),  # same time: higher batch wins
        ("b", 1, t, False, 1), ("b", 1, t, False, 1),  # exact copies
        ("c", 1, t, False, 1), ("c", 2, t + dt.timedelta(1), True, 2),  # deleted newest: gone
        ("d", 1, t + dt.timedelta(1), None, 1), ("d", 2, None, False, 3),  # null time ranks lowest
    ]
    snap = current_snapshot(spark.createDataFrame(rows, DELTA), "id", COLS)
    assert sorted((r.id, r.v) for r in snap.collect()) == [("a", 2), ("b", 1), ("d", 1)]
    full = newest_image(spark.createDataFrame(rows, DELTA), "id", COLS)
    assert {r.id for r in full.collect()} == {"a", "b", "c", "d"}


def test_advance_marks_never_moves_back(spark):
    from sluice.operators.cdc import advance_marks, modified_since

    t = dt.datetime(2024, 1, 1)
    marks = spark.createDataFrame(
        [("a", t, 1, t), ("a", t + dt.timedelta(1), 2, t), ("c", t, 5, t)],
        "table_name string, high_water timestamp, batch_id bigint, committed_at timestamp",
    )
    changes = spark.createDataFrame(
        [("a", t + dt.timedelta(3)), ("b", t), ("c", t - dt.timedelta(1))], "table_name string, lastmodified timestamp"
    )
    got = {r.table_name: (r.high_water, r.batch_id) for r in advance_marks(marks, changes).collect()}
    assert got == {"a": (t + dt.timedelta(3), 3), "b": (t, 1), "c": (t, 6)}
    src = _src(spark, [("x", 1, t, False), ("y", 1, t + dt.timedelta(1), False), ("z", 1, None, False)])
    assert [r.id for r in modified_since(src, t).collect()] == ["y"]
    assert modified_since(src, None).count() == 3
