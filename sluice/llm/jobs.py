"""Corpus jobs over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import hnsw, kdtree, language, licenses, merkle, mixing, negatives, packing, quality, sharding, simhash, substrings


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones.

    Returns doc_id, held_out (the fold not learned from), lang_pred (``und`` without any letter),
    score and ambiguous.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labelled ones.

    Returns doc_id, held_out (the fold not learned from), score from 0 to 1 and predicted (1 from 0.5 on).
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    labels = quality.sampled_labels(_table(spark, data_dir, "labels").where(~held_out), "doc_id")
    model = quality.fit_quality(docs.join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to.

    Returns doc_id, fingerprint (16 hex digits) and component_id (least doc_id of the group).
    """
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that occur elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the remaining bytes.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return substrings.without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1,024 tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32 (checksum of the token ids),
    sequence_id and offset. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest integer inner product.

    Returns query_id, rank, vec_id and score.
    """
    vectors = _table(spark, data_dir, "embeddings")
    return kdtree.largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five nearest others by cosine that a graph search finds.

    Returns query_id, rank, vec_id and score.
    """
    vectors = _table(spark, data_dir, "embeddings")
    return hnsw.nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document.

    Returns doc_id, n_words and the findings of :func:`licenses.license_scan`.
    """
    text = F.col("text")
    found = _table(spark, data_dir, "documents").select(
        "doc_id", licenses.word_count(text).alias("n_words"), licenses.license_scan(text).alias("scan")
    )
    return found.select("doc_id", "n_words", "scan.*")


def document_mixing_rates(spark: SparkSession, data_dir: str, targets: dict[str, float] | None = None) -> DataFrame:
    """How often to use each document so that sources reach their target weights over the same number of words.

    Without ``targets`` (weights by source) sources are spread more evenly than they are. Returns
    doc_id, tokens, domain (the source), belief, rate and copies.
    """
    docs = _table(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, docs, targets=targets).drop("stated")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in the order of their ids, cut into 40 shards of nearly equal size.

    Returns doc_id, size (bytes), text_crc32, law (``bytes``: what is kept equal), shard, slot (the
    place in the shard) and grown_shard (always null, as a shard more moves the cuts of all others).
    """
    text = F.col("text")
    checksum = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    docs = _table(spark, data_dir, "documents").select("doc_id", sharding.text_size(text).alias("size"), checksum.alias("text_crc32"))
    placed = sharding.balanced_shards(docs, F.col("size"), [F.col("doc_id"), F.col("text_crc32")], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, one tree per source, tried on texts that were changed.

    Every fifth document, by the checksum of its id, is tested with the letters A-Z of its text
    lower-cased, the others as they are. Returns doc_id, leaf, subroot, root, proof_sha256, folded_root
    (what the tested document leads to) and verified (whether that is the root).
    """
    docs = _table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = merkle.leaf_digest([F.col(c) for c in (*fields, "text")])
    changed = merkle.leaf_digest([*map(F.col, fields), lowered])
    tested = F.when(_fold("doc_id", 5) == 0, changed)
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), tested.alias("changed"))
    proved = merkle.with_proofs(leaves, "source", ["doc_id"])
    root = merkle.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    proved = proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector and five like it, up to five vectors of other labels that score almost as high.

    A seventh of the labels is moved on by one first, so that some near rows carry another label.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
