"""Process every newly arrived file exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ingest_new_files(
    spark: SparkSession,
    src: str,
    schema: StructType | str,
    dst: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    file_format: str = "csv",
    options: dict | None = None,
    sink_format: str = "parquet",
) -> int:
    """Read files that arrived in ``src`` since the last run, transform them, append to ``dst``.

    ``transform`` must be stateless (row-wise). The file source remembers
    processed files in the checkpoint and the file sink commits each batch
    atomically, so a rerun adds nothing and a crash never lands a batch twice.
    Runs until the available files are processed (``availableNow``) and
    returns the number of micro-batches.
    """
    opts = {"header": "true"} if file_format == "csv" else {}
    opts.update(options or {})
    stream = spark.readStream.format(file_format).schema(schema).options(**opts).load(src)
    q = (
        transform(stream)
        .writeStream.format(sink_format)
        .option("path", dst)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return len(q.recentProgress)
