"""Searches of many query vectors over an index kept in shards.

Vectors are dealt to shards of bounded size by a hash; each shard is indexed in one task. Queries
travel in blocks, and every block meets every shard once. Only the best few rows of each meeting are
merged.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

Arrays = dict[str, np.ndarray]
FOUND = "query_id long, query_mark long, vec_id long, score {kind}"


def to_binary(arrays: Arrays) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def from_binary(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as found:
        return dict(found)


def with_finite_vector(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Different ``rows`` whose vector has components, none of them null or non-finite; they become doubles.

    A column ``mark`` tells rows apart that share an id.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size(vector) > 0) & good).withColumn(vector, F.col(vector).cast("array<double>"))
    return rows.distinct().withColumn("mark", F.xxhash64(*rows.columns))


def finite_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns vec_id, vector (doubles) and mark. Rows that are equal in the first two count once.

    Left out: null keys, vectors that are null, empty or hold null or non-finite components.
    """
    named = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    return with_finite_vector(named)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    rows = np.zeros((len(sizes), sizes.max()))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def grouped(rows: DataFrame, rows_each: int, pack: Callable[[Arrays], Arrays], name: str) -> tuple[DataFrame, int]:
    """Deal rows into groups of about ``rows_each``; returns columns ``name`` (from 0) and ``name``_data, and the number of groups.

    ``pack`` gets the columns of a group in order of vec_id, vectors as matrices, and returns what its
    binary value holds. Rows are dealt by their mark.
    """
    groups = rows.count() // rows_each + 1

    def one(table: pa.Table) -> pa.Table:
        order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
        columns = {c: _matrix(table[c]) if pa.types.is_list(table[c].type) else table[c].to_numpy() for c in table.column_names}
        packed = pack({c: values[order] for c, values in columns.items()})
        return pa.table({name: table["group"][:1], f"{name}_data": pa.array([to_binary(packed)], pa.binary())})

    dealt = rows.withColumn("group", F.pmod(F.xxhash64("mark"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(one, f"{name} long, {name}_data binary"), groups


def meetings(blocks: DataFrame, shards: DataFrame, count: int) -> DataFrame:
    """Every row of ``blocks`` beside every one of the ``count`` shards."""
    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
    return everywhere.join(shards.hint("shuffle_hash"), "shard")


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build: Callable[[Arrays], Arrays],
    find: Callable[[Arrays, Arrays, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
    kind: str,
    learn_first: bool,
    rows_per_shard: int = 8192,
    queries_per_block: int = 1024,
) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    ``build`` indexes a shard from its columns vec_id, mark and vector. ``find`` gets a shard, a block
    of the same columns and for each query the score that its k-th best row has already reached
    elsewhere (-inf: none), and yields row ids and scores for one query after the other. With
    ``learn_first`` each block visits one shard alone beforehand to learn these scores.
    """
    shards, count = grouped(vectors, rows_per_shard, build, "shard")
    shards = stored(shards, "vector-shards")
    blocks, _ = grouped(queries, queries_per_block, lambda columns: {c: columns[c] for c in ("vec_id", "mark", "vector")}, "block")
    blocks = blocks.withColumn("reached", F.lit(None).cast("binary"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Arrays, list[tuple[np.ndarray, np.ndarray]], bytes]]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, block = (from_binary(batch.column(c)[row].as_py()) for c in ("shard_data", "block_data"))
                known = batch.column("reached")[row].as_py()
                reached = np.frombuffer(known, np.float64) if known else np.full(len(block["vec_id"]), -np.inf)
                yield block, list(find(shard, block, reached)), batch.column("block_data")[row].as_py()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, data in visits(batches):
            low = np.array([s[k - 1] if len(s) >= k else -np.inf for _, s in found], np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary()), pa.array([low.tobytes()], pa.binary())], ["block_data", "reached"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, _ in visits(batches):
            sizes = [len(ids) for ids, _ in found]
            columns = [np.repeat(block[c], sizes).astype(np.int64) for c in ("vec_id", "mark")]
            columns.append(np.concatenate([ids for ids, _ in found]).astype(np.int64))
            columns.append(np.concatenate([s for _, s in found]).astype(np.int64 if kind == "long" else np.float64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "query_mark", "vec_id", "score"])

    if learn_first:
        home = blocks.withColumn("shard", F.pmod("block", F.lit(count))).join(shards, "shard")
        blocks = home.select("reached", "block_data", "shard_data").mapInArrow(learn, "block_data binary, reached binary")
    blocks = stored(blocks.select("block_data", "reached"), "vector-queries")
    met = meetings(blocks, shards, count).select("reached", "block_data", "shard_data")
    found = met.mapInArrow(answer, FOUND.format(kind=kind))
    best = Window.partitionBy("query_id", "query_mark").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
