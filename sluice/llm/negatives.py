"""Hard negatives: for an anchor and a row of its own label, rows of other labels that score almost as high.

Scores are integer inner products. Rows lie in shards, sorted into tiles of similar direction. Each
tile knows the angles between its rows and some reference directions. By the triangle inequality an
anchor's angles to the same directions confine its angle to every row of the tile, and with the norms
its scores. Only tiles whose bounds reach into the scores that are looked for are scored at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.vectors import Arrays, from_binary, grouped, meetings, with_finite_vector

REFERENCES, TILE = 12, 64
#: Angles near 0 and pi are known to about 1e-8 only; bounds are widened by more than that.
LOOSE = 1e-6


def _units(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(rows, axis=1)
    return rows / np.where(lengths > 0, lengths, 1)[:, None], lengths


def _angles(units: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ references.T, -1, 1))


def build_tiles(columns: Arrays) -> Arrays:
    """Index of a shard: rows sorted by their nearest reference direction, label and angle to it.

    Reference directions are rows of the shard, each as far as can be from those before it.
    """
    units, lengths = _units(columns["rows"])
    chosen, nearest = [int(lengths.argmax())], np.full(len(units), -np.inf)
    while len(chosen) < min(REFERENCES, len(units)):
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    references = units[chosen]
    angles = _angles(units, references)
    order = np.lexsort((angles.min(axis=1), columns["label"], angles.argmin(axis=1)))
    begin = np.arange(0, len(order), TILE)
    tiles = {name: values[order] for name, values in columns.items()} | {"references": references}
    for name, values in {"angle": angles[order], "length": lengths[order], "labels": columns["label"][order]}.items():
        tiles |= {f"{name}_low": np.minimum.reduceat(values, begin), f"{name}_high": np.maximum.reduceat(values, begin)}
    return tiles


def score_bounds(tiles: Arrays, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score that each anchor (row) can have in each tile (column)."""
    width = max(anchors.shape[1], tiles["references"].shape[1])
    units, lengths = _units(anchors)
    mine = _angles(_padded(units, width), _padded(tiles["references"], width))
    near, far = np.zeros((len(anchors), len(tiles["length_low"]))), np.full((len(anchors), len(tiles["length_low"])), np.pi)
    for k in range(mine.shape[1]):
        angle, low, high = mine[:, k, None], tiles["angle_low"][:, k], tiles["angle_high"][:, k]
        near = np.maximum(near, np.maximum(low - angle, angle - high))
        far = np.minimum(far, np.minimum(angle + high, 2 * np.pi - angle - low))
    most, least = np.cos(np.maximum(near - LOOSE, 0)), np.cos(np.minimum(far + LOOSE, np.pi))
    short, long = tiles["length_low"], tiles["length_high"]
    slack = lengths[:, None] * long * LOOSE + 0.5
    most = lengths[:, None] * np.where(most > 0, long, short) * most + slack
    return lengths[:, None] * np.where(least > 0, short, long) * least - slack, most


def _padded(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


class _Best:
    """The ``k`` best rows seen so far for each of ``count`` searches; ties go to the smaller id."""

    def __init__(self, count: int, k: int, kind: np.dtype):
        self.k, self.reached = k, np.full(count, -np.inf)
        self.scores, self.ids = np.zeros((count, k), kind), np.zeros((count, k), np.int64)
        self.found = np.zeros((count, k), bool)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, good: np.ndarray) -> None:
        """Offer the same rows ``ids`` to the searches ``at``; ``good`` marks those that count."""
        good = good & (scores >= self.reached[at, None])
        hit = good.any(axis=1)
        at, scores, good = at[hit], scores[hit], good[hit]
        if not len(at):
            return
        scores = np.concatenate([self.scores[at], scores], axis=1)
        ids = np.concatenate([self.ids[at], np.broadcast_to(ids, good.shape)], axis=1)
        good = np.concatenate([self.found[at], good], axis=1)
        order = np.lexsort((ids, -scores, ~good), axis=1)[:, : self.k]
        self.scores[at], self.ids[at], self.found[at] = (np.take_along_axis(x, order, axis=1) for x in (scores, ids, good))
        full = self.found[at, -1]
        self.reached[at[full]] = self.scores[at[full], -1]


def _scored(tiles: Arrays, block: Arrays) -> tuple[np.ndarray, Callable[[np.ndarray, slice], np.ndarray]]:
    """The block's vectors, and the scores of some of them with a tile: exact, as doubles where these suffice."""
    width = min(tiles["rows"].shape[1], block["rows"].shape[1])
    anchors, rows = block["rows"][:, :width], tiles["rows"][:, :width]
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * width >= 2**53:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    return anchors, lambda some, tile: anchors[some] @ rows[tile].T


def _own(tiles: Arrays, block: Arrays, some: np.ndarray, tile: slice) -> np.ndarray:
    """Which rows of a tile are the anchors themselves."""
    return (tiles["ids"][tile] == block["ids"][some, None]) & (tiles["mark"][tile] == block["mark"][some, None])


def _tiles(count: int) -> Iterator[tuple[int, slice]]:
    return ((t, slice(begin, begin + TILE)) for t, begin in enumerate(range(0, count, TILE)))


def find_positives(tiles: Arrays, block: Arrays, k: int) -> _Best:
    """The best other rows of each anchor's own label. Its most promising tile comes first."""
    anchors, scores = _scored(tiles, block)
    _, most = score_bounds(tiles, block["rows"])
    label = block["label"][:, None]
    most = np.where((tiles["labels_low"] <= label) & (label <= tiles["labels_high"]), most, -np.inf)
    first, best = most.argmax(axis=1), _Best(len(anchors), k, anchors.dtype)
    for early in (True, False):
        for t, tile in _tiles(len(tiles["ids"])):
            some = np.flatnonzero(((first == t) == early) & (most[:, t] >= best.reached) & np.isfinite(most[:, t]))
            same = (tiles["label"][tile] == label[some]) & ~_own(tiles, block, some, tile)
            best.add(some, scores(some, tile), tiles["ids"][tile], same)
    return best


def find_negatives(tiles: Arrays, block: Arrays, k: int, percent: int) -> _Best:
    """For each anchor and positive, the best rows of other labels in the window of scores below the positive."""
    anchors, scores = _scored(tiles, block)
    least, most = score_bounds(tiles, block["rows"])
    highest, label = block["positive_score"], block["label"][:, None]
    mixed = (tiles["labels_low"] != label) | (tiles["labels_high"] != label)
    best = _Best(len(anchors), k, anchors.dtype)
    for t, tile in _tiles(len(tiles["ids"])):
        overlap = (100 * most[:, t] >= percent * highest) & (least[:, t] <= highest) & (most[:, t] >= best.reached)
        some = np.flatnonzero(overlap & mixed[:, t])
        found = scores(some, tile)
        inside = (percent * highest[some, None] <= 100 * found) & (found <= highest[some, None])
        best.add(some, found, tiles["ids"][tile], inside & (tiles["label"][tile] != label[some]))
    return best


def _visits(meeting: DataFrame, find: Callable[[Arrays, Arrays], _Best]) -> DataFrame:
    """What ``find`` gets from each meeting of a block with a shard: asked (number of the search), vec_id, score."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, block = (from_binary(batch.column(c)[row].as_py()) for c in ("shard_data", "block_data"))
                best = find(shard, block)
                asked, place = np.nonzero(best.found)
                columns = block["asked"][asked], best.ids[asked, place], best.scores[asked, place].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["asked", "vec_id", "score"])

    return meeting.select("shard_data", "block_data").mapInArrow(visit, "asked long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    rows_per_shard: int = 8192,
    anchors_per_block: int = 1024,
) -> DataFrame:
    """Best rows of other labels that score at least ``percent`` and at most 100 per cent of a positive.

    The positives of each row of ``anchors`` are its ``positives`` best other rows of the same label (a
    whole number). Components are scaled and rounded down first, so scores are exact. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Ties go to the smaller
    id. Rows with a null key or label take no part, nor do those that :func:`with_finite_vector` leaves
    out; missing components of a shorter vector are 0. Rows that are equal in all three count once.
    """

    def whole(table: DataFrame) -> DataFrame:
        table = table.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
        table = with_finite_vector(table.where("vec_id is not null and label is not null"))
        return table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def packed(columns: dict) -> Arrays:
        return {"ids": columns["vec_id"], "label": columns["label"], "mark": columns["mark"], "rows": columns["vector"]}

    shards, count = grouped(whole(rows), rows_per_shard, lambda c: build_tiles(packed(c)), "shard")
    shards = stored(shards, "negative-shards")
    asked = stored(whole(anchors).withColumn("asked", F.monotonically_increasing_id()), "negative-anchors")
    blocks, _ = grouped(asked, anchors_per_block, lambda c: packed(c) | {"asked": c["asked"]}, "block")
    near = _ranked(_visits(meetings(blocks, shards, count), lambda s, b: find_positives(s, b, positives)), positives)
    near = near.select("asked", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = stored(asked.join(near, "asked").withColumn("asked", F.monotonically_increasing_id()), "negative-pairs")
    blocks, _ = grouped(pairs, anchors_per_block, lambda c: packed(c) | {"asked": c["asked"], "positive_score": c["positive_score"]}, "block")
    far = _ranked(_visits(meetings(blocks, shards, count), lambda s, b: find_negatives(s, b, negatives, percent)), negatives)
    named = pairs.select("asked", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score")
    far = far.select("asked", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return named.join(far, "asked").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
