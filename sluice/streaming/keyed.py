"""A keyed table fed by micro-batches.

Each micro-batch writes its own newest row per key as plain Parquet under ``epoch=<batch id>``, so it
costs work in proportion to its size, and a replayed batch replaces what it wrote before. Readers take
the newest row per key over all batches: a grouped ``max``, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.runtime import path_exists


def newest_per_key(rows: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (then by the other columns)."""
    rest = [c for c in columns if c != key and c not in order_by]
    best = rows.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in (*order_by, *rest)])).alias("_w"))
    return best.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in columns])


@dataclass
class KeyedTable:
    """The newest row of every key among the batches below ``path``."""

    spark: SparkSession
    path: str
    key: str
    order_by: Sequence[str]
    schema: str
    columns: Sequence[str]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Add one micro-batch."""
        newest = newest_per_key(rows, self.key, self.order_by, self.columns)
        newest.write.mode("overwrite").parquet(f"{self.path}/epoch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The current table, or the table as it was before the batch ``before``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        rows = self.spark.read.schema(f"{self.schema}, epoch bigint").parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("epoch") < before)
        return newest_per_key(rows, self.key, self.order_by, self.columns)
