"""Near-duplicate texts by SimHash fingerprints, found through Golay codewords.

Texts whose 64-bit fingerprints differ in at most three bits are linked. To find such pairs without
comparing all, a fingerprint is cut into three segments. Of three differing bits either each segment
has one, or one segment is equal and another has at most one. The perfect binary Golay code (23 bits,
any word within three bits of exactly one codeword) turns a segment into a short index that tolerates
this bit: the codeword nearest to one segment is always among the codewords within four bits of the
other. Keys join three indices in the first case, the equal segment and one index in the second, so
they have 33 bits or more and chance meetings stay rare among many fingerprints.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.storage import stored
from sluice.llm.textbytes import text_bytes

MAX_BITS = 3
SHINGLE_BLOCK = 1 << 16
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011


def fingerprint_of(text: bytes, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of one text: bit set if more than half of all shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == ord(" "))
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(plain))
    span = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLE_BLOCK):
        block = zip(starts[i : i + SHINGLE_BLOCK], ends[i : i + SHINGLE_BLOCK], strict=True)
        hashes = np.frombuffer(b"".join([digest(plain[a:b], seed) for a, b in block]), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """64-bit SimHash (as a signed long) over lower-cased, space-joined word shingles.

    Repeated shingles count each time; a text with fewer words is one shingle; null and empty texts
    give 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array(
            [fingerprint_of(data[a:b].tobytes(), words_per_shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
            pa.int64(),
        )

    return simhash(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator: 0 for codewords."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GOLAY << (bit - 11), 0)
    return left


def near_errors() -> np.ndarray:
    """For each remainder, the one or six error patterns of at most four bits that lead to it (-1: none)."""
    patterns = np.array([sum(1 << bit for bit in bits) for errors in range(5) for bits in combinations(range(23), errors)])
    table, filled = np.full((2048, 6), -1), np.zeros(2048, int)
    for remainder, pattern in zip(_remainder(patterns).tolist(), patterns.tolist(), strict=True):
        table[remainder, filled[remainder]] = pattern
        filled[remainder] += 1
    return table


def lookup_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys a fingerprint asks for (72) and keys it is found under (12); -1 where there is none.

    Two fingerprints at most three bits apart share a key, whichever of them asks.
    """
    segments, near = [], []
    for first, bits in SEGMENTS:
        segment = (prints.astype(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
        found = errors[_remainder(segment)]
        segments.append(segment[:, None])
        near.append(np.where(found >= 0, (segment[:, None] ^ found) >> 11, -1))
    nearest = [indices[:, :1] for indices in near]

    # One differing bit in each segment: the asker varies two indices, the other fingerprint the third.
    two = np.where((near[0][:, :, None] >= 0) & (near[1][:, None, :] >= 0), near[0][:, :, None] << 12 | near[1][:, None, :], -1)
    two = two.reshape(len(prints), 36)
    ask = [np.where(two >= 0, two << 12 | nearest[2], -1)]
    answer = [np.where(near[2] >= 0, nearest[0] << 24 | nearest[1] << 12 | near[2], -1)]
    # One equal segment and another with at most one differing bit.
    for kind, (equal, other) in enumerate(permutations(range(3), 2), 1):
        same = kind << 36 | segments[equal] << 12
        ask.append(np.where(near[other] >= 0, same | near[other], -1))
        answer.append(same | nearest[other])
    return np.concatenate(ask, axis=1), np.concatenate(answer, axis=1)


def _keyed(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``prints`` for each key they ask for, and for each key they are found under."""
    errors = near_errors()

    @F.arrow_udf("struct<ask: array<long>, answer: array<long>>")
    def keys(column: pa.Array) -> pa.Array:
        lists = []
        for side in lookup_keys(column.to_numpy(zero_copy_only=False), errors):
            kept = side >= 0
            ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(side[kept])))
        return pa.StructArray.from_arrays(lists, ["ask", "answer"])

    keyed = prints.withColumn("keys", keys("fp"))
    return tuple(keyed.withColumn("key", F.explode(f"keys.{side}")).drop("keys") for side in ("ask", "answer"))


def _close(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS


def linked_prints(prints: DataFrame) -> DataFrame:
    """Components of distinct fingerprints (``fp``, with the number of ``copies``): node, component.

    In a large group of near copies almost every pair is close. So each fingerprint is first
    compared with only the commonest one under each of its keys; the components that this gives are
    then joined by whatever pairs between different components remain. No link is lost.

    Rows with keys are many times as large as the fingerprints by which Spark would judge their size,
    so they are always shuffled, never broadcast.
    """
    ask, answer = _keyed(prints)
    both = ask.union(answer)
    centre = both.groupBy("key").agg(F.max(F.struct("copies", "fp")).alias("top"), F.count("*").alias("n"))
    centre = centre.where("n > 1").select("key", F.col("top.fp").alias("centre"))
    stars = both.join(centre.hint("merge"), "key").where((F.col("fp") != F.col("centre")) & _close(F.col("fp"), F.col("centre")))
    stars = stored(stars.select("fp", "centre").distinct(), "simhash-stars")
    groups = connected_components(stars)
    known = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "fp").alias("component")
    )
    ask, answer = _keyed(stored(known, "simhash-groups"))
    a, b = ask.alias("a"), answer.alias("b")
    rest = a.join(
        b.hint("merge"),
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.component") < F.col("b.component"))
        & _close(F.col("a.fp"), F.col("b.fp")),
    ).select(F.col("a.component").alias("fp"), F.col("b.component").alias("centre"))
    rest = stored(rest.distinct(), "simhash-rest")
    if rest.isEmpty():
        return groups
    return connected_components(stars.union(rest))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """Fingerprint and component of every row of ``docs``: key, fp, component_id.

    ``component_id`` is the least key reachable over links, the row's own included. Repeated rows
    each keep a row. A null key takes no part in the minimum.
    """
    rows = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), words_per_shingle).alias("fp"))
    rows = stored(rows, "simhash-rows")
    prints = rows.groupBy("fp").agg(F.count("*").alias("copies"), F.min("key").alias("least"))
    prints = stored(prints, "simhash-prints")
    groups = linked_prints(prints.select("fp", "copies"))
    grouped = prints.join(groups, prints["fp"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = grouped.join(ids, "component").select("fp", "component_id")
    return rows.join(of_print, "fp").select(F.col("key").alias(key), "fp", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each component: that of the least key, then of the least digest of its text.

    Null keys come last. Rows are told apart by key and text, so different texts may share a key.
    """
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.md5(F.coalesce(text, F.lit(""))).alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), place.alias("place"))
    kept = near_duplicates(rows.select("place", F.col("row")[text].alias("text")), "place", "text")
    kept = kept.select(F.col("component_id").alias("place")).distinct()
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
