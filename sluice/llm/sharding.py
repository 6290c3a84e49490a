"""Contiguous shards of nearly equal size.

Rows are sorted into ranges, one per partition. Running sums inside every partition and the totals of
the partitions before it give each row its place among the bytes of the whole table, which is then cut
at equal distances. Only one total per partition and one count per shard are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored


def text_size(text: Column, overhead: int = 16) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes (null: none) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def _before(size: Column) -> Column:
    """Bytes and rows that stand before each row in its partition."""

    @F.arrow_udf("struct<bytes: long, rows: long>")
    def running(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = count = 0
        for batch in sizes:
            ends = np.cumsum(np.append(total, batch.to_numpy(zero_copy_only=False)), dtype=np.int64)
            rows = np.arange(count, count + len(batch))
            yield pa.StructArray.from_arrays([pa.array(ends[:-1]), pa.array(rows)], ["bytes", "rows"])
            total, count = int(ends[-1]), count + len(batch)

    return running(size)


def _offsets(totals: DataFrame, part: str, *sums: str) -> DataFrame:
    """Each of ``sums`` added up over the rows before; one row for each partition or shard, so one task does."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums])


def balanced_shards(rows: DataFrame, size: Column, order_by: Sequence[Column], shards: int = 40) -> DataFrame:
    """``rows`` with columns ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0).

    Rows are taken in the order of ``order_by``, nulls first, and a shard holds neighbouring ones. A
    row goes where the middle of its ``size`` (a whole number, null: 0) lies, so no shard is off by
    more than the size of one row. With fewer rows than shards some stay empty. Repeated rows all
    stay. Columns of ``rows`` that are named shard or slot are replaced.
    """
    held = rows.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.struct(*order_by).alias("order"))
    held = held.withColumn("tie", F.monotonically_increasing_id())
    ranged = held.repartitionByRange("order", "tie").sortWithinPartitions("order", "tie")
    ranged = ranged.select("row", "size", F.spark_partition_id().alias("part"), _before(F.col("size")).alias("before"))
    ranged = stored(ranged, "shard-ranges")
    totals = stored(ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "shard-totals")
    total = F.lit(max(totals.agg(F.sum("bytes")).first()[0] or 0, 1))
    placed = ranged.join(F.broadcast(_offsets(totals, "part", "bytes", "rows")), "part")
    middle = 2 * (F.col("bytes") + F.col("before.bytes")) + F.col("size")
    shard = F.least(F.call_function("div", middle * shards, 2 * total), F.lit(shards - 1)).cast("int")
    placed = placed.select("row", shard.alias("shard"), (F.col("rows") + F.col("before.rows")).alias("place"))
    firsts = _offsets(placed.groupBy("shard").count(), "shard", "count").withColumnRenamed("count", "first")
    names = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return placed.join(F.broadcast(firsts), "shard").select(*names, "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to ``path`` as one folder of Parquet files for each shard, in the order of ``key``."""
    placed = balanced_shards(docs, text_size(F.col(text)), [F.col(key), F.crc32(F.col(text).cast("binary"))], shards)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
