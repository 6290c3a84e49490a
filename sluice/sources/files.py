"""File sources and sinks.

CSV is read and written with options that make a round trip lossless: outer
spaces are kept, ``\\N`` marks a null (so an empty string stays an empty
string), quotes are escaped by doubling and fields may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sources.blocks import holds_larger, read_csv_blocks

# Options shared by the CSV writer and reader for a lossless round trip.
CSV_LOSSLESS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset (a prior stage)."""
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    split_above: int | None = None,
) -> DataFrame:
    """Read CSV with a header row, a file or a directory.

    With ``multi_line`` a quoted field may hold line breaks, and each file is
    read by one task. Switch it off for files known to have none: Spark then
    splits large files. With ``split_above``, several tasks share the files if
    any has more bytes than that, line breaks in fields or not. This needs
    quotes that enclose whole fields, as :func:`write_csv` sets them, and no
    columns in folder names.

    Without ``schema`` the column types are inferred, which costs one extra
    pass over the data; pass the schema whenever it is known.
    """
    if multi_line and split_above is not None and holds_larger(spark, path, split_above):
        return read_csv_blocks(spark, path, schema, CSV_LOSSLESS)
    reader = spark.read.options(**CSV_LOSSLESS).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_format(
    spark: SparkSession,
    uri: str,
    file_format: str = "csv",
    schema: StructType | str | None = None,
    split_above: int | None = None,
    **options,
) -> DataFrame:
    """Read any format at any filesystem URI; CSV gets a header and inferred types.

    ``split_above`` shares large CSV files among tasks, as in :func:`read_csv`; with ``options`` of
    their own they are read whole.
    """
    if file_format == "csv" and not options:
        return read_csv(spark, uri, schema, split_above=split_above)
    if file_format == "csv":
        opts = {**CSV_LOSSLESS, "multiLine": "true", **options}
        if schema is None:
            opts.setdefault("inferSchema", "true")
    else:
        opts = dict(options)
    reader = spark.read.format(file_format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def read_json_records(
    spark: SparkSession, path: str, field: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read documents shaped ``{field: [record, ...]}``; one row per record."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    docs = reader.json(path)
    return docs.select(F.inline(F.col(field)))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", num_files: int | None = None) -> None:
    """Write Parquet; overwrite makes reruns idempotent.

    ``num_files`` bounds the file count. It is opt-in: forcing one file puts
    the whole write (and whatever precedes it in the stage) on one task.
    """
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.mode(mode).parquet(path)


def write_format(df: DataFrame, uri: str, file_format: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write any format with any save mode."""
    opts = {**CSV_LOSSLESS, **options} if file_format == "csv" else options
    df.write.format(file_format).mode(mode).options(**opts).save(uri)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, losslessly (see ``CSV_LOSSLESS``)."""
    df.write.mode(mode).options(**CSV_LOSSLESS).csv(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one string column as a text dataset, one line per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON Lines, keeping null fields."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
