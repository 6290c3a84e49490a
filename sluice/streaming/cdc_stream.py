"""Keep the current orders snapshot up to date as change batches land.

Landed batches arrive as Parquet files under ``batch_id=<n>`` folders. Each
micro-batch merges its images into a ``KeyedTable`` with the same rule as
the batch rebuild (newest by ``(lastmodified, batch_id)``), so it costs work
in proportion to the batch. The stored rows keep soft-deleted winners as
tombstones, so a late image can never bring back or overwrite a newer one;
readers filter them out. A re-landed batch changes nothing, because equal
images fold to the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.cdc import not_deleted
from sluice.streaming.keyed import KeyedTable

DELTA_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date timestamp_ntz, "
    "order_status string, quantity int, price decimal(10,2), lastmodified timestamp, is_deleted boolean, "
    "batch_id bigint"
)
DELTA_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "price",
    "lastmodified",
    "is_deleted",
    "batch_id",
]
ORDER_COLUMNS = DELTA_COLUMNS[:-1]


def snapshot_table(spark: SparkSession, snapshot_dir: str, key: str = "order_id") -> KeyedTable:
    """The table behind the orders snapshot (tombstones kept)."""
    return KeyedTable(spark, snapshot_dir, key, ["lastmodified", "batch_id"], DELTA_SCHEMA, DELTA_COLUMNS)


def maintain_snapshot(
    spark: SparkSession,
    deltas_dir: str,
    snapshot_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every landed batch not yet applied (``availableNow``), then stop."""
    reader = spark.readStream.schema(DELTA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(deltas_dir)
    table = snapshot_table(spark, snapshot_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    q = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The current orders: newest image per order without tombstones or ``batch_id``."""
    return not_deleted(snapshot_table(spark, snapshot_dir).read()).select(*ORDER_COLUMNS)
