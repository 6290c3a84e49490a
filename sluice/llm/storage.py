"""Written intermediate tables, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.runtime import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
