"""Exact search for the largest integer inner products, with a KD-tree in each shard.

A tree halves its points at the median of their widest dimension and keeps a tight box around every
node. A query visits nodes best first, by the largest product any point of a box could have, and
stops once no box can beat the k-th best score, its own or one reached in another shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.vectors import Arrays, finite_vectors, search

LEAF = 128


def build_tree(columns: Arrays) -> Arrays:
    """Flat tree: node i has children 2i + 1 and 2i + 2, its points lie between ``begin`` and ``end``."""
    ids, rows = columns["vec_id"], columns["vector"]
    depth = max(int(np.ceil(np.log2(max(len(ids) / LEAF, 1)))), 0)
    count = 2 ** (depth + 1) - 1
    order = np.arange(len(ids))
    begin, end = np.zeros(count, np.int64), np.zeros(count, np.int64)
    low, high = np.zeros((count, rows.shape[1])), np.zeros((count, rows.shape[1]))
    end[0] = len(ids)
    for node in range(count):
        mine = order[begin[node] : end[node]]
        if not len(mine):
            continue
        points = rows[mine]
        low[node], high[node] = points.min(axis=0), points.max(axis=0)
        if 2 * node + 2 < count:
            middle = len(mine) // 2
            widest = points[:, (high[node] - low[node]).argmax()]
            order[begin[node] : end[node]] = mine[np.argpartition(widest, middle)]
            begin[2 * node + 1], end[2 * node + 1] = begin[node], begin[node] + middle
            begin[2 * node + 2], end[2 * node + 2] = begin[node] + middle, end[node]
    return {"ids": ids[order], "marks": columns["mark"][order], "rows": rows[order], "begin": begin, "end": end, "low": low, "high": high}


def find_largest(tree: Arrays, block: Arrays, reached: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, its up to ``k`` best points that reach the known score, best first."""
    width = min(tree["rows"].shape[1], block["vector"].shape[1])
    queries, points = block["vector"][:, :width], tree["rows"][:, :width]
    low, high, ids = tree["low"][:, :width], tree["high"][:, :width], tree["ids"]
    most = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * width
    if most >= 2**53:  # past what doubles hold exactly
        queries, points = queries.astype(np.int64), points.astype(np.int64)
    bounds = np.maximum(block["vector"][:, :width], 0) @ high.T + np.minimum(block["vector"][:, :width], 0) @ low.T
    slack = most * 1e-15 * width if most >= 2**53 else 0
    begin, end, count = tree["begin"], tree["end"], len(tree["begin"])
    for i, (query, mark) in enumerate(zip(block["vec_id"], block["mark"], strict=True)):
        best_ids, best, least = np.zeros(0, np.int64), np.zeros(0, points.dtype), reached[i]
        waiting = [(-bounds[i, 0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound + slack < least:
                break
            if 2 * node + 2 < count:
                for child in (2 * node + 1, 2 * node + 2):
                    if begin[child] < end[child]:
                        heapq.heappush(waiting, (-bounds[i, child], child))
                continue
            mine = slice(begin[node], end[node])
            scores = points[mine] @ queries[i]
            good = np.flatnonzero((scores >= least) & ((ids[mine] != query) | (tree["marks"][mine] != mark)))
            if not len(good):
                continue
            best, best_ids = np.append(best, scores[good]), np.append(best_ids, ids[mine][good])
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
            if len(best) == k:
                least = max(least, best[-1])
        yield best_ids, best


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product.

    Components are scaled and rounded down to integers first, so scores are exact while they fit 64
    bits. Returns query_id, rank (from 1), vec_id, score. A row is never its own answer. See
    :func:`finite_vectors` for rows that take no part; missing components of a shorter vector are 0.
    """

    def whole(rows: DataFrame) -> DataFrame:
        rows = finite_vectors(rows, key, vector)
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    find = lambda tree, block, reached: find_largest(tree, block, reached, k)
    return search(whole(vectors), whole(queries), k, build_tree, find, "long", learn_first=True)
