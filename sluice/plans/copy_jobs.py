"""Format-agnostic copy with deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.clean import dedup_rows
from sluice.sources.files import read_format, write_format


def copy_dedup(
    spark: SparkSession,
    source_uri: str,
    sink_uri: str,
    source_format: str = "csv",
    sink_format: str = "parquet",
    mode: str = "overwrite",
    source_options: dict | None = None,
    sink_options: dict | None = None,
    split_above: int | None = None,
) -> DataFrame:
    """Read ``source_uri`` in ``source_format``, drop repeated rows, write ``sink_format``.

    Rows equal in every column (nulls included) become one; text is kept
    exactly. The dedup is one shuffle with a partial step per input
    partition. ``split_above`` shares large CSV files among tasks (see
    :func:`sluice.sources.files.read_csv`). Returns the written copy read back.
    """
    src = read_format(spark, source_uri, source_format, split_above=split_above, **(source_options or {}))
    write_format(dedup_rows(src), sink_uri, sink_format, mode, **(sink_options or {}))
    return read_format(spark, sink_uri, sink_format, **(sink_options or {}))


def filter_json(spark: SparkSession, src: str, field: str, predicate: str, dst: str, schema=None) -> DataFrame:
    """Load records from JSON documents ``{field: [record, ...]}``, keep those matching
    the SQL ``predicate`` and save them as JSON Lines; returns the kept records."""
    from sluice.sources.files import read_json_records, write_json_lines

    kept = read_json_records(spark, src, field, schema).where(predicate)
    write_json_lines(kept, dst)
    return kept


def upper_text_lines(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Strip and upper-case every line of the text files in ``src``; write them to ``dst``.

    Lines are processed in parallel, so their order across files is not kept.
    """
    from pyspark.sql import functions as F

    from sluice.functions.text import strip_ws
    from sluice.sources.files import write_text

    lines = spark.read.text(src).select(F.upper(strip_ws("value")).alias("value"))
    write_text(lines, "value", dst)
    return spark.read.text(dst)
