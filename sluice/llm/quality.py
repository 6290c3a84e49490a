"""Text quality scores from a naive Bayes support vector machine.

A text is the set of its hashed byte n-grams. Each n-gram is scaled by the log of how much more
often good texts have it than bad ones, and a linear classifier with hinge loss is fitted to these
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import drawn
from sluice.llm.textbytes import BLOCK_BYTES, text_bytes

GRAM, FEATURE_BITS = 4, 18


class _Indicators:
    """Distinct hashed n-grams of one text after another."""

    def __init__(self):
        self.seen = np.zeros(2**FEATURE_BITS, bool)

    def of(self, data: np.ndarray) -> np.ndarray:
        for begin in range(0, len(data) - GRAM + 1, BLOCK_BYTES):
            part = data[begin : begin + BLOCK_BYTES + GRAM - 1].astype(np.uint32)
            count = len(part) - GRAM + 1
            codes = part[:count].copy()
            for k in range(1, GRAM):
                codes |= part[k : k + count] << np.uint32(8 * k)
            self.seen[codes * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass(frozen=True)
class QualityModel:
    """Margin = sum of ``weights`` over a text's n-grams / root of the sum of their ``squares`` + ``bias``;
    ``slope`` and ``shift`` turn it into a probability."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def hinge_descent(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, cost: float = 1.0, epochs: int = 12):
    """Linear weights of least hinge loss plus half their squared length.

    ``rows`` holds (feature ids, values); each step sets one row's dual variable to its best value
    within 0..cost and moves the weights along.
    """
    weights, duals = np.zeros(size), np.zeros(len(rows))
    squares = np.array([v @ v for _, v in rows])
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            ids, values = rows[i]
            if squares[i] == 0:
                continue
            slope = labels[i] * (weights[ids] @ values) - 1
            moved = min(max(duals[i] - slope / squares[i], 0.0), cost)
            if moved != duals[i]:
                weights[ids] += (moved - duals[i]) * labels[i] * values
                duals[i] = moved
    return weights


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins best (Newton steps, damped)."""
    slope, shift = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        w = p * (1 - p) + 1e-6
        x = np.stack([margins, np.ones_like(margins)])
        step = np.linalg.solve((x * w) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * np.array([slope, shift]))
        slope, shift = slope + step[0], shift + step[1]
    return float(max(slope, 1e-3)), float(shift)


def train(texts: pa.ChunkedArray, good: np.ndarray) -> QualityModel:
    """Fit a model to texts with a good or bad label each."""
    size, grams = 2**FEATURE_BITS, _Indicators()
    sets = []
    for part in texts.chunks:
        data, offsets = text_bytes(part)
        sets += [grams.of(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    counts = np.ones((2, size))
    for found, label in zip(sets, good, strict=True):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = []
    for found in sets:
        values = ratio[found]
        length = np.sqrt(values @ values) or 1.0
        rows.append((np.append(found, size), np.append(values / length, 1.0)))
    weights = hinge_descent(rows, np.where(good, 1.0, -1.0), size + 1)
    margins = np.array([weights[ids] @ values for ids, values in rows])
    slope, shift = _calibrated(margins, good)
    return QualityModel((weights[:-1] * ratio).astype(np.float32), (ratio**2).astype(np.float32), float(weights[-1]), slope, shift)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel | None:
    """Fit to all rows of ``labelled``, which the caller bounds (see :func:`sampled_labels`).

    Label 1 is good, anything else bad; rows without a label are left out. Returns None unless both
    kinds are present. The fit runs in one task.
    """

    def fit(table: pa.Table) -> pa.Table:
        good = np.asarray(table["good"].combine_chunks().cast(pa.int8())) == 1
        if good.all() or not good.any():
            return pa.table({"weights": pa.array([], pa.binary()), "squares": pa.array([], pa.binary()), "rest": pa.array([], pa.list_(pa.float64()))})
        m = train(table["text"], good)
        return pa.table({"weights": [m.weights.tobytes()], "squares": [m.squares.tobytes()], "rest": [[m.bias, m.slope, m.shift]]})

    rows = labelled.where(F.col(label).isNotNull()).select(
        F.lit(1).alias("one"), F.col(text).alias("text"), (F.col(label) == 1).alias("good")
    )
    found = rows.groupBy("one").applyInArrow(fit, "weights binary, squares binary, rest array<double>").collect()
    if not found:
        return None
    return QualityModel(np.frombuffer(found[0][0], np.float32), np.frombuffer(found[0][1], np.float32), *found[0][2])


def sampled_labels(labels: DataFrame, key: str, label: str = "quality", rows_per_label: int = 3000) -> DataFrame:
    """About ``rows_per_label`` random rows of ``labels`` for each label: a bounded table, safe to broadcast."""
    rows = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label)
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_label / n))])
    return rows.where(drawn(key, shares[F.col(label)])).dropDuplicates([key])


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good.

    Null, empty and very short texts have no n-gram and get the model's base rate. Without a model
    every text gets 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        data, offsets = text_bytes(texts)
        grams, margins = _Indicators(), np.full(len(texts), model.bias)
        for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            found = grams.of(data[begin:end])
            if len(found):
                margins[i] += model.weights[found].sum() / (np.sqrt(model.squares[found].sum()) or 1.0)
        return pa.array(model.probability(margins))

    return score(text)
