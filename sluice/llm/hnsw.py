"""Approximate nearest neighbours with a navigable small-world graph in each shard.

Every point has a random top level; higher levels hold ever fewer points. Points link to near ones
that came before them, in different directions, and back, so early points keep the long links that
make the graph easy to cross. A search walks greedily down the levels and then keeps a beam of the
best points on the lowest. Neighbours lie in flat arrays, one row per point.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.vectors import Arrays, finite_vectors, search

LINKS, CANDIDATES, ROWS_AT_ONCE = 12, 48, 512


def _diverse(points: np.ndarray, near: np.ndarray, similar: np.ndarray, most: int) -> np.ndarray:
    """From candidates in order of nearness, keep those not nearer to a kept one than to the point.

    Free places are filled with the nearest of the others. -1 marks no candidate.
    """
    between = np.einsum("ncd,nkd->nck", points[near], points[near])
    kept = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        covered = ((between[:, c] > similar[:, c, None]) & kept).any(axis=1)
        kept[:, c] = (near[:, c] >= 0) & ~covered & (kept.sum(axis=1) < most)
    order = np.argsort(np.where(kept, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def _level_links(points: np.ndarray, most: int) -> np.ndarray:
    """Neighbour rows of one level; points stand in order of arrival."""
    count = len(points)
    width = min(CANDIDATES, count)
    chosen = []
    for begin in range(0, count, ROWS_AT_ONCE):
        rows = np.arange(begin, min(begin + ROWS_AT_ONCE, count))
        similar = points[rows] @ points.T
        similar[np.arange(count) >= rows[:, None]] = -np.inf
        near = np.argpartition(-similar, width - 1, axis=1)[:, :width]
        values = np.take_along_axis(similar, near, axis=1)
        order = np.argsort(-values, axis=1)
        near, values = np.take_along_axis(near, order, axis=1), np.take_along_axis(values, order, axis=1)
        chosen.append(_diverse(points, np.where(np.isfinite(values), near, -1), values, min(most // 2, width)))
    chosen = np.concatenate(chosen)
    source, place = np.nonzero(chosen >= 0)
    target = chosen[source, place]
    source, target = np.append(source, target), np.append(target, source)
    similar = np.einsum("nd,nd->n", points[source], points[target])
    order = np.lexsort((-similar, source))
    source, target, similar = source[order], target[order], similar[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    inside = rank < CANDIDATES
    near, values = np.full((count, CANDIDATES), -1), np.full((count, CANDIDATES), -np.inf, np.float32)
    near[source[inside], rank[inside]], values[source[inside], rank[inside]] = target[inside], similar[inside]
    return np.concatenate(
        [_diverse(points, near[i : i + ROWS_AT_ONCE], values[i : i + ROWS_AT_ONCE], most) for i in range(0, count, ROWS_AT_ONCE)]
    )


def build_graph(columns: Arrays) -> Arrays:
    """Index of a shard. Equal vectors share one point, which lists all their ids in order."""
    ids, rows = columns["vec_id"], columns["vector"]
    distinct, point = np.unique(rows, axis=0, return_inverse=True)
    random = np.random.default_rng(len(ids))
    shuffled = random.permutation(len(distinct))
    place = np.empty(len(distinct), np.int64)
    place[shuffled] = np.arange(len(distinct))
    distinct, point = distinct[shuffled], place[point.ravel()]
    units = (distinct / np.linalg.norm(distinct, axis=1, keepdims=True)).astype(np.float32)
    order = np.lexsort((ids, point))
    graph = {"ids": ids[order], "marks": columns["mark"][order], "ends": np.append(0, np.cumsum(np.bincount(point, minlength=len(distinct)))), "rows": distinct, "units": units}
    levels = np.floor(-np.log(1 - random.random(len(distinct))) / np.log(LINKS)).astype(int)
    levels[0] = levels.max()
    for level in range(levels.max() + 1):
        members = np.flatnonzero(levels >= level)
        links = _level_links(units[members], 2 * LINKS if level == 0 else LINKS)
        graph[f"links{level}"] = np.where(links >= 0, members[links], -1)
        graph[f"members{level}"] = members
    return graph


def _walk(graph: Arrays, neighbours: list[list[list[int]]], places: list[dict[int, int]], query: np.ndarray, beam: int) -> list[int]:
    """Points of the lowest level found near a unit vector."""
    units, at = graph["units"], 0
    score = float(units[0] @ query)
    for level in range(len(neighbours) - 1, 0, -1):
        while links := neighbours[level][places[level][at]]:
            scores = units[links] @ query
            best = int(scores.argmax())
            if scores[best] <= score:
                break
            at, score = links[best], float(scores[best])
    seen, waiting, best = {at}, [(-score, at)], [(score, at)]
    while waiting:
        distance, point = heapq.heappop(waiting)
        if -distance < best[0][0] and len(best) >= beam:
            break
        new = [x for x in neighbours[0][point] if x not in seen]
        if not new:
            continue
        seen.update(new)
        for value, other in zip((units[new] @ query).tolist(), new, strict=True):
            if len(best) < beam or value > best[0][0]:
                heapq.heappush(waiting, (-value, other))
                heapq.heappush(best, (value, other))
                if len(best) > beam:
                    heapq.heappop(best)
    return [point for _, point in best]


def find_nearest(graph: Arrays, block: Arrays, k: int, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, the ids and cosines of the up to ``k`` nearest rows found, nearest first."""
    levels = sum(name.startswith("links") for name in graph)
    neighbours = [[[x for x in row if x >= 0] for row in graph[f"links{i}"].tolist()] for i in range(levels)]
    places = [{int(x): i for i, x in enumerate(graph[f"members{i_level}"])} for i_level in range(levels)]
    width = max(graph["rows"].shape[1], block["vector"].shape[1])
    pad = lambda rows: np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    rows, queries = pad(graph["rows"]), pad(block["vector"])
    graph = graph | {"units": pad(graph["units"])}
    ids, ends, lengths = graph["ids"], graph["ends"], np.linalg.norm(rows, axis=1)
    for query, mark, vector in zip(block["vec_id"], block["mark"], queries, strict=True):
        length = np.linalg.norm(vector)
        points = np.array(_walk(graph, neighbours, places, (vector / length).astype(np.float32), beam))
        cosines = rows[points] @ vector / (lengths[points] * length)
        found, scores = [], []
        for point, cosine in zip(points.tolist(), cosines.tolist(), strict=True):
            here = slice(ends[point], min(ends[point + 1], ends[point] + k + 1))
            mine = ids[here][(ids[here] != query) | (graph["marks"][here] != mark)]
            found.append(mine)
            scores.append(np.full(len(mine), cosine))
        found, scores = np.concatenate(found), np.concatenate(scores)
        order = np.lexsort((found, -scores))[:k]
        yield found[order], scores[order]


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", beam: int = 64) -> DataFrame:
    """For each row of ``queries``, about the ``k`` rows of ``vectors`` with the largest cosine.

    Returns query_id, rank (from 1), vec_id, score (the exact cosine of the vectors). Every row is
    indexed; a row is never its own answer. Zero vectors and those that :func:`finite_vectors` leaves
    out take no part. A wider ``beam`` finds more of the true neighbours and takes longer.
    """

    def directed(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, key, vector).where(F.exists("vector", lambda x: x != 0))

    find = lambda graph, block, reached: find_nearest(graph, block, k, beam)
    return search(directed(vectors), directed(queries), k, build_graph, find, "double", learn_first=False)
