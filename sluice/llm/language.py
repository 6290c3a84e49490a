"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, over hashed byte trigrams,
says how strongly a text speaks for a 1 or a 0. The language whose codeword disagrees least with
all classifiers, weighted by their logistic loss, wins; if another codeword comes close, the text
is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.expressions import drawn
from sluice.llm.textbytes import sum_over_grams, text_bytes

UNDETERMINED = "und"
GRAM_BITS = 16
RESULT = "struct<lang: string, score: double, ambiguous: boolean>"


def _folding() -> np.ndarray:
    """Byte table: A-Z become a-z, other ASCII signs and digits become a space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = ord(" ")
    for small in range(ord("a"), ord("z") + 1):
        table[small] = table[small - 32] = small
    return table


_FOLD = _folding()


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram at each byte (the last two bytes start none)."""
    folded = _FOLD[data]
    codes = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    return codes * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 for each class.

    Up to seven classes use the exhaustive code, in which any two rows differ in about half of all
    bits; more classes use a fixed random code that is long enough for the same.
    """
    if classes <= 7:
        columns = np.arange(1, 2 ** max(classes - 1, 0))
        bits = columns[None, :] >> np.arange(classes)[:, None] & 1
    else:
        bits = np.random.default_rng(11).integers(0, 2, (classes, int(12 * np.log2(classes))))
    return np.where(bits == 1, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each hashed trigram and a column for each bit of the code."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 2000
) -> LanguageModel:
    """Learn from about ``texts_per_language`` different texts of each language in ``labelled``, drawn at random.

    Rows without a text or a language are left out. A bit's classifier weighs each trigram by the
    log of how much more often languages with a 1 use it than languages with a 0.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    sizes = dict(rows.groupBy("lang").agg(F.approx_count_distinct("text")).collect())
    if not sizes:
        return LanguageModel([], codewords(0), np.zeros((2**GRAM_BITS, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    sample = rows.where(drawn("text", shares[F.col("lang")])).distinct()

    def count(table: pa.Table) -> pa.Table:
        grams = np.zeros(2**GRAM_BITS, np.int64)
        for part in table["text"].chunks:
            for one in part:
                data = np.frombuffer(one.as_buffer(), np.uint8)
                if len(data) > 2:
                    grams += np.bincount(_trigrams(data), minlength=len(grams))
        return pa.table({"lang": table["lang"][:1], "grams": pa.array([grams.tobytes()], pa.binary())})

    counted = {r["lang"]: r["grams"] for r in sample.groupBy("lang").applyInArrow(count, "lang string, grams binary").collect()}
    languages = sorted(counted)
    grams = np.array([np.frombuffer(counted[k], np.int64) for k in languages]) + 0.5
    rates = grams / grams.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = codes.T > 0, codes.T < 0
    weights = np.log(ones @ rates / ones.sum(axis=1, keepdims=True)) - np.log(
        zeros @ rates / zeros.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages, codes, np.ascontiguousarray(weights.T, np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its share of belief, and whether another one is close, for rows of bit margins."""
    losses = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :]).sum(axis=2)
    belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
    belief /= belief.sum(axis=1, keepdims=True)
    best = belief.argmax(axis=1)
    score = belief[np.arange(len(best)), best]
    return best, score, score < 0.6


def identified(model: LanguageModel, text: Column) -> Column:
    """Column ``struct<lang, score, ambiguous>`` for a text column.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    knows no language. A text too short for a trigram gets the first language, flagged ambiguous.
    """

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        known = np.asarray(texts.is_valid()) & bool(model.languages)
        langs = np.full(len(texts), UNDETERMINED, object)
        score, ambiguous = np.zeros(len(texts)), np.zeros(len(texts), bool)
        if known.any():
            sums = sum_over_grams(
                data, offsets, 3, model.weights.shape[1], lambda part: model.weights[_trigrams(part)]
            )
            grams = np.maximum(np.diff(offsets) - 2, 1)
            best, score, ambiguous = decode(model, 4 * sums / np.sqrt(grams)[:, None])
            langs = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            score, ambiguous = np.where(known, score, 0.0), ambiguous & known
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous)],
            ["lang", "score", "ambiguous"],
        )

    # A filter on the result would run a deterministic function a second time.
    return identify.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))
