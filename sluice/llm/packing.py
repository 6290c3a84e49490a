"""Packing tokenized documents into training sequences of fixed length.

Sequences are planned from the histogram of piece lengths alone, which has at most one entry for
each length up to the capacity. Patterns of two or three lengths that fill a sequence exactly are
enumerated, non-negative least squares finds how often to repeat each so that together they use up
the histogram, and the rounded-off rest is packed best-fit, longest first. Every piece then finds
its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.storage import stored
from sluice.llm.textbytes import in_slices

END_OF_TEXT = 2
PIECES_PER_GROUP = 200_000
LONG_SPACE = 20_000
#: How byte-level BPE splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """Encoder with the vocabulary of a byte-level BPE tokenizer file, in which ids follow merge order.

    The string of an added token, such as the end of a text, is that one token wherever it stands.
    """
    content = json.loads(tokenizer_json)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(to_byte.__getitem__, k)): i for k, i in content["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Token ids of a text. Texts with endless white space, which the fast encoder can't split, take a slower one."""
    fast = byte_pair_encoding(tokenizer_json)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        if any(token in text for token in fast.special_tokens_set):
            return fast.encode(text, allowed_special="all")
        return fast.encode_ordinary(text)

    return encode


def _pieces(text: Column, tokenizer_json: str, capacity: int) -> Column:
    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = token_encoder(tokenizer_json)
        for column in in_slices(batches):
            rows, ends = [], [0]
            for text in column:
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4").tobytes()
                total = len(ids) // 4
                first = total if total <= capacity else total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((piece, a, b - a, ids[4 * a : 4 * b]))
                ends.append(len(rows))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            parts = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)

    return cut(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize texts, append the end-of-text id and cut what is longer than ``capacity``.

    Only the first piece of a cut text may be shorter. Returns a row per piece: key, piece, start
    (tokens before it), length and ids (little-endian 32-bit numbers). Null texts count as empty.
    ``tokenizer`` is the path of a byte-level tokenizer file, read here and sent along.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    return docs.select(F.col(key), F.inline(_pieces(F.col(text), content, capacity)))


def full_patterns(capacity: int, lengths: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence with two or three of the given lengths: rows of three, 0 for none."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    short, middle = np.meshgrid(np.flatnonzero(there[: capacity // 3 + 1]), np.flatnonzero(there), indexing="ij")
    long = capacity - short - middle
    good = (short <= middle) & (middle <= long)
    short, middle, long = short[good], middle[good], long[good]
    good = there[long] & (middle > 0)
    return np.stack([short[good], middle[good], long[good]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram, in least squares.

    Accelerated projected gradient steps; each pattern is scaled by how many others compete for its
    lengths. The result is scaled down where it would use more pieces than there are, and rounded down.
    """
    size, flat = len(histogram), patterns.ravel()

    def used(repeats: np.ndarray) -> np.ndarray:
        total = np.bincount(flat, np.repeat(repeats, 3), size)
        total[0] = 0
        return total

    rivals = used(np.ones(len(patterns)))
    rate = 1 / np.maximum(rivals[patterns].sum(axis=1), 1)
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        short = histogram - used(ahead)
        moved = np.maximum(ahead + rate * short[patterns].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = np.maximum(moved + (momentum - 1) / faster * (moved - repeats), 0)
        repeats, momentum = moved, faster
    share = np.minimum(1, histogram / np.maximum(used(repeats), 1e-9))
    share[0] = 1
    return np.floor(repeats * share[patterns].min(axis=1) + 1e-9).astype(np.int64)


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing over counts of equal pieces: (number of sequences, lengths in each)."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    left: list[int] = []

    def keep(space: int, count: int, held: tuple[int, ...]):
        if space not in room:
            room[space] = []
            insort(left, space)
        room[space].append((count, held))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            at = bisect_left(left, length)
            if at == len(left):
                each = min(capacity // length, count)
                keep(capacity - each * length, count // each, (length,) * each)
                count %= each
                continue
            space = left[at]
            there, held = room[space].pop()
            if not room[space]:
                del room[space], left[at]
            if there > count:
                keep(space, there - count, held)
            keep(space - length, min(there, count), (*held, length))
            count -= min(there, count)
    return [group for groups in room.values() for group in groups]


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for a histogram of lengths: (number of them, lengths in each). Best fit packs only what rounding leaves over."""
    rest, groups = histogram.copy(), []
    rest[capacity] = rest[0] = 0
    patterns = full_patterns(capacity, np.flatnonzero(rest))
    if len(patterns):
        repeats = fit_repeats(patterns, rest.astype(float))
        for i in np.flatnonzero(repeats).tolist():
            groups.append((int(repeats[i]), tuple(x for x in patterns[i].tolist() if x)))
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(rest)).astype(np.int64)
        used[0] = 0
        rest -= used
    groups += best_fit(rest, capacity)
    if histogram[capacity]:
        groups.append((int(histogram[capacity]), (capacity,)))
    return groups


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: one for each run of equal places, in order."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in plan:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence each belongs to and its offset there (columns sequence_id, offset).

    ``pieces`` has a column ``length`` from 1 to ``capacity``. It is written once with a number for
    each piece. Places are found from lengths and numbers alone, and meet the other columns in a
    single join. Pieces of one length are ranked in groups of bounded size, so a length that very
    many share is spread over tasks. Columns named sequence_id or offset are replaced.
    """
    numbered = pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("number"))
    numbered = stored(numbered, "packing-pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in numbered.groupBy("length").count().collect():
        histogram[length] = count
    length, rank, sequence, offset = _places(plan_sequences(histogram, capacity))
    runs = length << 44 | rank

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        mine = lengths.to_numpy() << 44 | ranks.to_numpy()
        run = np.searchsorted(runs, mine, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[run] + (mine - runs[run])), pa.array(offset[run])], ["sequence_id", "offset"]
        )

    groups = int(histogram.max()) // PIECES_PER_GROUP + 1
    narrow = numbered.select("length", "number", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = narrow.groupBy("length", "group").count()
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("number")) - 1
    ranked = narrow.withColumn("rank", own).join(sizes, ["length", "group"])
    places = ranked.select("number", place(F.col("length"), F.col("rank") + F.col("earlier")).alias("place"))
    names = [F.col("row")[c].alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return numbered.join(places, "number").select(*names, "place.sequence_id", "place.offset")
