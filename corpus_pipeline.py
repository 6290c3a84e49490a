"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the
columns of the documents table. ``run`` writes every stage before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import language, mixing, packing, simhash, substrings
from sluice.llm.storage import stored


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs``, held in a column ``row``, some of them changed."""
    return [changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns]


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 1,000 rows: the default of 10,000 takes much memory where texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; name missing languages, if any document tells one to learn from."""
    _small_batches(spark)
    model = language.fit_languages(docs)
    found = language.identified(model, F.col("text"))["lang"]
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("row"), found.alias("found"))
    lang = F.coalesce("row.lang", F.nullif("found", F.lit(language.UNDETERMINED)))
    return rows.select(*_columns(docs, lang=lang))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return simhash.one_of_each_group(docs)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 or more bytes that occur more than once; documents with nothing left go.

    A character of which only some bytes remain is cut too.
    """
    _small_batches(spark)
    cut = substrings.without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))
    left = F.coalesce("cut.text", "text")
    left = cut.select("row", left.alias("left"), "cut.n_removed").where((F.col("left") != "") | (F.col("n_removed") == 0))
    return left.select(*_columns(docs, text=F.col("left"), n_chars=F.length("left").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rarer sources so that sources are spread more evenly; all documents stay."""
    return mixing.mixed(docs, docs, keep_all=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1,024 tokens."""
    _small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
