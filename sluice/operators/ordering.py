"""Sorting, previews and top-k with stable positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.runtime import materialize


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows, numbered 1..n.

    With ``order_by`` the result is repeatable: ``orderBy(...).limit(n)``
    plans as a top-k (each partition keeps its best n rows), so only n rows
    per partition reach the final step. Without it any ``n`` rows are taken.
    """
    if order_by is None:
        top = df.limit(n).withColumn("_mid", F.monotonically_increasing_id())
        w = Window.orderBy("_mid")
        return top.withColumn(position, F.row_number().over(w)).select(position, *df.columns)
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(position, F.row_number().over(w)).select(position, *df.columns)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Alias of ``preview`` for ranked reports."""
    return preview(df, k, order_by, rank)


def sort_with_position(df: DataFrame, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """Globally sort ``df`` and number every row 1..n without a single-task window.

    The sort range-partitions the data; the sorted result is materialized,
    each partition's row count is taken (one row per partition), and a row's
    position is its partition's offset plus its index inside the partition.
    ``order_by`` must make the order total.
    """
    sorted_df = materialize(
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a window over it is tiny.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset", "_first")
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        position, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_offset", "_first")
