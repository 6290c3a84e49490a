"""Continuous ingestion of partner order files.

The landing area receives line records ``(file_name, arrived_at, line_no,
line)`` as files; a delivery may spread over several. Each micro-batch keeps
only the first delivery of every file name, as recorded by earlier batches, parses the lines, and writes three outputs per batch id: parsed
rows, quarantined bad lines and the names of the files it processed. Every
output folder is overwritten for its batch id, so a replayed micro-batch
after a crash gives the same result; the checkpoint keeps progress across
restarts so no file is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.partner import PARSED_COLUMNS, classify_lines, first_deliveries
from sluice.runtime import join_checked, path_exists
from sluice.streaming.keyed import KeyedTable
from sluice.functions.text import norm_lower

LANDING_SCHEMA = "file_name string, arrived_at timestamp, line_no int, line string"
PARSED_SCHEMA = (
    "file_name string, line_no int, order_id string, customer_id string, product_id string, "
    "order_date timestamp_ntz, order_status string, quantity int, price decimal(10,2)"
)
UPSERT_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date timestamp_ntz, order_status string, "
    "quantity int, price decimal(10,2), file_name string, line_no int, arrived_at timestamp"
)


def landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, raw_files: bool = False
) -> DataFrame:
    """A stream of landed line records from ``landing_dir``.

    By default the folder receives line records as Parquet. With
    ``raw_files=True`` it receives the partner CSV files themselves: each
    file becomes its lines (``file_name`` is the file's path, ``arrived_at``
    its modification time), and a path already seen is not read again.
    """
    if raw_files:
        reader = spark.readStream.format("text").option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return lines_of_files(reader.load(landing_dir))
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Line records of whole-text file rows (``value`` plus Spark's file ``_metadata``).

    Lines split at line feeds, so a carriage return before one stays on its
    line, as in the landing records; a final line feed ends the last line.
    """
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
    ).select("file_name", "arrived_at", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def processed_files(spark: SparkSession, out_dir: str) -> KeyedTable:
    """File names already processed, with their first arrival (one row per file)."""
    return KeyedTable(
        spark,
        f"{out_dir}/processed",
        "file_name",
        ["arrived_at"],
        "file_name string, arrived_at timestamp",
        ["file_name", "arrived_at"],
    )


def new_deliveries(spark: SparkSession, batch: DataFrame, processed: KeyedTable, batch_id: int) -> DataFrame:
    """Lines of first deliveries, and further lines of deliveries that earlier batches began.

    A delivery may reach several batches. Of a file name seen before, lines
    with the arrival recorded then belong to that first delivery and stay;
    later arrivals are repeats. Only the batch's distinct names are looked up.
    The processed names are read as of the previous batch, so a replayed
    batch does not mistake its own files for old ones.
    """
    names = batch.select("file_name").distinct()
    before = processed.read(before=batch_id)
    seen = names.join(before, "file_name").select("file_name", F.col("arrived_at").alias("_first"))
    known = join_checked(batch, seen, "file_name", "left")
    return first_deliveries(known.where("_first IS NULL OR arrived_at = _first").drop("_first"))


def _mark_processed(fresh: DataFrame, processed: KeyedTable, batch_id: int) -> None:
    processed.apply(fresh.select("file_name", "arrived_at").distinct(), batch_id)


def _run(query_builder, checkpoint: str, fn) -> None:
    q = query_builder.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_partner_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    raw_files: bool = False,
) -> None:
    """Process every landed file not yet processed (``availableNow``), then stop.

    Writes ``<out_dir>/orders``, ``<out_dir>/quarantine`` and
    ``<out_dir>/processed``, each partitioned by ``epoch`` (the batch id).
    """
    processed = processed_files(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(spark, batch, processed, batch_id).persist()
        classified = classify_lines(fresh)
        classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/orders/epoch={batch_id}"
        )
        classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/quarantine/epoch={batch_id}")
        _mark_processed(fresh, processed, batch_id)
        fresh.unpersist()

    _run(landing_stream(spark, landing_dir, max_files_per_trigger, raw_files).writeStream, checkpoint, per_batch)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All parsed rows ingested so far."""
    return spark.read.schema(PARSED_SCHEMA + ", epoch bigint").parquet(f"{out_dir}/orders").select(
        *PARSED_COLUMNS
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines so far, with their reason."""
    return spark.read.schema("file_name string, line_no int, reason string, line string, epoch bigint").parquet(
        f"{out_dir}/quarantine"
    ).drop("epoch")


UPSERT_SCHEMA_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "price",
    "file_name",
    "line_no",
    "arrived_at",
]


def partner_orders_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The upserted orders: newest by (arrival, file name, line number) per order id."""
    return KeyedTable(
        spark,
        f"{table_dir}/orders",
        "order_id",
        ["arrived_at", "file_name", "line_no"],
        UPSERT_SCHEMA,
        UPSERT_SCHEMA_COLUMNS,
    )


def upsert_partner_orders(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge parsed order lines into a table keyed by order id; newest file wins.

    Each micro-batch merges only its own rows (see ``KeyedTable``), so its
    cost follows the batch, not the table. Quarantined lines and processed
    names are kept as in ``ingest_partner_files``.
    """
    processed = processed_files(spark, table_dir)
    table = partner_orders_table(spark, table_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(spark, batch, processed, batch_id).persist()
        classified = classify_lines(fresh)
        classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line").write.mode(
            "overwrite"
        ).parquet(f"{table_dir}/quarantine/epoch={batch_id}")
        table.apply(classified.where(F.col("reason").isNull()).select(*UPSERT_SCHEMA_COLUMNS), batch_id)
        _mark_processed(fresh, processed, batch_id)
        fresh.unpersist()

    _run(landing_stream(spark, landing_dir, max_files_per_trigger).writeStream, checkpoint, per_batch)


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current merged orders table."""
    return partner_orders_table(spark, table_dir).read().drop("arrived_at")


def status_count_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running count of good lines per normalized status.

    Each micro-batch keeps the first delivery of file names never processed
    before (state is one row per file, not per line), counts its good lines
    per status and writes those increments as ``increments/epoch=<batch
    id>``; readers add the increments up. Per-batch work follows the batch,
    and a replayed batch overwrites its own increments.
    """
    processed = processed_files(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(spark, batch, processed, batch_id).persist()
        good = classify_lines(fresh).where(F.col("reason").isNull())
        good.groupBy(norm_lower("order_status").alias("status")).agg(F.count(F.lit(1)).alias("lines")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/increments/epoch={batch_id}")
        _mark_processed(fresh, processed, batch_id)
        fresh.unpersist()

    _run(landing_stream(spark, landing_dir, max_files_per_trigger).writeStream, checkpoint, per_batch)


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the sum of every committed increment (one small row per status and batch)."""
    if not path_exists(spark, f"{out_dir}/increments"):
        return spark.createDataFrame([], "status string, lines bigint")
    inc = spark.read.schema("status string, lines bigint, epoch bigint").parquet(f"{out_dir}/increments")
    return inc.groupBy("status").agg(F.sum("lines").cast("bigint").alias("lines"))
