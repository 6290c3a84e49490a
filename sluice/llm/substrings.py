"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two places, in one text or in two, is a repeat; all
bytes under repeats go. Instead of sorting every suffix of the corpus, each window of ``length``
bytes names an anchor: the gram in it with the least hash. Equal windows name equal grams, so only
texts around equal anchors need comparing. Where the whole surroundings of two anchors agree,
everything there is a repeat. Where they differ, the suffixes that start at the anchor, and the
reversed prefixes that end there, are put in order by a deep-shallow sort, and the lengths that
neighbours share tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import in_slices, text_bytes

BLOCK = 1 << 18
#: Anchors with more different surroundings than this are compared window by window instead of sorted.
SORTED_AT_MOST = 5000
SHALLOW_BYTES = 32
SMALL_GROUP = 24
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(29)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values, from running minima of aligned blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


class AnchorFinder:
    """Finds anchors and hashes them and their surroundings, for texts laid out in a row."""

    def __init__(self, length: int):
        self.length, self.gram = length, max(length // 3, 1)
        self.reach = length - self.gram
        size = BLOCK + 2 * length + self.reach + 2
        self.up, self.down = _powers(_ODD, size), _powers(_INVERSE, size)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text number, byte in text, hash of the gram, hash of its surroundings)."""
        starts, ends = offsets[:-1], offsets[1:]
        long = np.flatnonzero(ends - starts >= self.length)
        before = np.zeros(0, np.int64)
        for begin in range(0, len(data) - self.length + 1, BLOCK):
            end = min(begin + BLOCK, len(data) - self.length + 1)
            inside = np.zeros(end - begin, bool)
            first, last = np.searchsorted(ends[long], begin, "right"), np.searchsorted(starts[long], end, "left")
            for a, b in zip(starts[long[first:last]], ends[long[first:last]] - self.length + 1, strict=True):
                inside[max(a - begin, 0) : max(b - begin, 0)] = True
            if not inside.any():
                continue
            low = max(begin - self.reach, 0)
            part = data[low : end + self.length + self.reach]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * self.up[: len(part)], out=sums[1:])
            grams = sums[begin - low + self.gram : end - low + self.length] - sums[begin - low : end - low + self.reach]
            grams = _mixed(grams * self.down[begin - low : begin - low + len(grams)])
            places = np.arange(len(grams), dtype=np.uint64)
            ranked = grams >> np.uint64(22) << np.uint64(22) | places
            least = _window_least(ranked, self.reach + 1)[inside] & np.uint64((1 << 22) - 1)
            found = np.unique(least[np.append(True, least[1:] != least[:-1])]).astype(np.int64)
            found, codes = found + begin, grams[found]
            new = ~np.isin(found, before)
            before = found
            found, codes = found[new], codes[new]
            text = np.searchsorted(offsets, found, "right") - 1
            left = np.maximum(found - self.reach, starts[text]) - low
            right = np.minimum(found + self.length, ends[text]) - low
            around = (sums[right] - sums[left]) * self.down[left]
            around ^= _mixed(((found - low - left) << 32 | (right - found + low)).astype(np.uint64))
            yield text, found - starts[text], codes.view(np.int64), _mixed(around).view(np.int64)


def _anchors(text: Column, length: int) -> Column:
    """Anchors of a text: array of struct<at, anchor, around>."""

    @F.arrow_udf("array<struct<at: int, anchor: long, around: long>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = AnchorFinder(length)
        for column in in_slices(texts):
            data, offsets = text_bytes(column)
            parts = list(finder(data, offsets)) or [(np.zeros(0, np.int64),) * 4]
            number, at, anchor, around = (np.concatenate(x) for x in zip(*parts, strict=True))
            ends = np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(column)))])
            rows = pa.StructArray.from_arrays(
                [pa.array(at, pa.int32()), pa.array(anchor), pa.array(around)], ["at", "anchor", "around"]
            )
            yield pa.ListArray.from_arrays(pa.array(ends[: len(column) + 1], pa.int32()), rows)

    return find(text)


def _blind_trie_order(keys: list[bytes]) -> list[int]:
    """Order of byte strings by a blind trie: inner nodes hold only the depth at which strings part.

    A new string walks down by its bytes at those depths to some leaf, is compared with that one
    string, and is hung in where they first differ.
    """
    root: list = [None, [0]]  # leaf: [None, places of equal strings]; inner node: [depth, {byte: node}]
    for place in range(1, len(keys)):
        key, node = keys[place], root
        while node[0] is not None:
            node = node[1].get(key[node[0] : node[0] + 1]) or next(iter(node[1].values()))
        other = keys[node[1][0]]
        if key == other:
            node[1].append(place)
            continue
        depth = next((i for i, (a, b) in enumerate(zip(key, other, strict=False)) if a != b), min(len(key), len(other)))
        node = root
        while node[0] is not None and node[0] < depth:
            node = node[1][key[node[0] : node[0] + 1]]
        if node[0] == depth:
            node[1][key[depth : depth + 1]] = [None, [place]]
        else:
            below = [node[0], node[1]]
            node[0], node[1] = depth, {other[depth : depth + 1]: below, key[depth : depth + 1]: [None, [place]]}
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] is None:
            order += node[1]
        else:
            waiting += [node[1][k] for k in sorted(node[1], reverse=True)]
    return order


def deep_shallow_order(groups: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Order of equally long byte rows by (group, bytes).

    Multikey quicksort, eight bytes at a time, settles rows that part within the shallow depth; what
    still agrees there goes to a blind trie. Small groups are compared directly.
    """
    width = suffixes.shape[1]
    words = np.zeros((len(suffixes), SHALLOW_BYTES), np.uint8)
    words[:, : min(width, SHALLOW_BYTES)] = suffixes[:, :SHALLOW_BYTES]
    columns = [groups, *words.view(">u8").astype(np.uint64).T]
    flat = np.ascontiguousarray(suffixes).tobytes()
    key = lambda i: flat[i * width : (i + 1) * width]
    order, waiting = [], [(np.arange(len(groups)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if len(rows) <= SMALL_GROUP:
            order += sorted(rows.tolist(), key=lambda i: (groups[i], key(i)))
        elif depth == len(columns):
            rows = rows.tolist()
            order += [rows[i] for i in _blind_trie_order([key(i) for i in rows])]
        else:
            values = columns[depth][rows]
            pivot = values[len(values) // 2]
            waiting += [(rows[values > pivot], depth), (rows[values == pivot], depth + 1), (rows[values < pivot], depth)]
    return np.array(order, np.int64)


def _shared_with_previous(groups: np.ndarray, rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each row in order shares with the one before it; -1 where a group begins."""
    parted = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(parted.any(axis=1), parted.argmax(axis=1), rows.shape[1])
    return np.append(-1, np.where(groups[order[1:]] == groups[order[:-1]], shared, -1))


def repeated_windows(groups: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which windows around anchors repeat: a row per anchor, a column per number of bytes after the gram.

    ``before`` holds the bytes before each anchor, nearest first, ``after`` those behind its gram. A
    window with j bytes behind the gram repeats if another anchor of the group agrees in the first j
    bytes of ``after`` and in the first (width - j) of ``before``.
    """
    count, width = after.shape
    classes = []
    for side in (before, after):
        order = deep_shallow_order(groups, side)
        shared = _shared_with_previous(groups, side, order)
        classes.append((order, shared))
    result = np.zeros((count, width + 1), bool)
    left, right = np.empty(count, np.int64), np.empty(count, np.int64)
    for j in range(width + 1):
        left[classes[0][0]] = np.cumsum(classes[0][1] < width - j)
        right[classes[1][0]] = np.cumsum(classes[1][1] < j)
        both = left * (count + 1) + right
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        result[order[1:][same], j] = True
        result[order[:-1][same], j] = True
    return result


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Binary values as rows of ``width`` bytes, filled up with a byte that UTF-8 never uses."""
    data, offsets = text_bytes(column)
    rows = np.full((len(column), width), 0xFF, np.uint8)
    sizes = np.diff(offsets)
    rows[np.arange(width) < sizes[:, None]] = data
    return rows


def _sorted_spans(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows, from rows (doc, at, anchor, before, after) in order of anchor."""
    reach = length - max(length // 3, 1)
    kept: list[pa.RecordBatch] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        doc, at, anchor = (table[k].to_numpy() for k in ("doc", "at", "anchor"))
        sides = [table[k].combine_chunks() for k in ("before", "after")]
        good = repeated_windows(anchor, *(_padded(x, reach) for x in sides))
        sizes = [np.diff(text_bytes(x)[1]) for x in sides]
        j = np.arange(reach + 1)
        good &= (j <= sizes[1][:, None]) & (reach - j <= sizes[0][:, None])
        edges = np.diff(np.pad(good.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(at[row] - reach + first, pa.int64()), pa.array(at[row] - reach + last + length, pa.int64())],
            ["doc", "begin", "end"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
        if cut or (kept and kept[-1].column("anchor")[-1].as_py() != anchor[-1]):
            yield spans(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield spans(pa.Table.from_batches(kept))


def _surroundings(text: Column, places: Column, length: int) -> Column:
    """Bytes before (nearest first) and behind the gram for each of a text's places."""
    gram = max(length // 3, 1)
    reach = length - gram

    @F.arrow_udf("array<struct<before: binary, after: binary>>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        before, after, ends = [], [], [0]
        for i, places in enumerate(lists.to_pylist()):
            one = data[offsets[i] : offsets[i + 1]]
            for at in places or []:
                before.append(one[max(at - reach, 0) : at][::-1].tobytes())
                after.append(one[at + gram : at + length].tobytes())
            ends.append(len(before))
        rows = pa.StructArray.from_arrays([pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["before", "after"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return cut(text, places)


def _spans_window_by_window(around: DataFrame, length: int) -> DataFrame:
    """The same spans for anchors with very many surroundings, by counting equal windows."""
    reach = length - max(length // 3, 1)
    j = F.col("j")
    windows = around.select("*", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("j")).where(
        (j <= F.length("after")) & (reach - j <= F.length("before"))
    )
    window = [F.col("anchor"), j, F.substring("before", F.lit(1), reach - j), F.substring("after", F.lit(1), j)]
    windows = windows.select("doc", "at", "j", F.xxhash64(*window).alias("window"), F.hash(*window).alias("check"))
    often = windows.groupBy("window", "check").count().where("count > 1")
    begin = F.col("at") - reach + j
    return windows.join(often, ["window", "check"]).select("doc", begin.alias("begin"), (begin + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Spans (doc, begin, end) that together cover every repeat; ``docs`` has columns doc and text."""
    gram = max(length // 3, 1)
    reach = length - gram
    found = docs.select("doc", F.length(F.col("text").cast("binary")).alias("size"), F.inline(_anchors(F.col("text"), length)))
    group = Window.partitionBy("anchor")
    ordered = group.orderBy("around")
    seen = found.select(
        "*",
        F.lag("around").over(ordered).alias("previous"),
        F.lead("around").over(ordered).alias("next"),
        F.min("around").over(group).alias("least"),
        F.max("around").over(group).alias("most"),
    ).where("previous is not null or next is not null")
    again = F.coalesce(F.col("around") == F.col("previous"), F.lit(False))
    whole = again | F.coalesce(F.col("around") == F.col("next"), F.lit(False))
    seen = seen.select("doc", "at", "size", "anchor", whole.alias("whole"), (~again & (F.col("least") != F.col("most"))).alias("open"))
    seen = stored(seen.where("whole or open"), "repeat-anchors")
    same = seen.where("whole").select(
        "doc",
        F.greatest(F.col("at") - reach, F.lit(0)).cast("long").alias("begin"),
        F.least(F.col("at") + length, "size").cast("long").alias("end"),
    )
    places = seen.where("open").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "anchor"))).alias("places"))
    cut = docs.join(places, "doc").select("doc", "places", _surroundings(F.col("text"), F.col("places.at"), length).alias("cut"))
    around = cut.select("doc", F.inline(F.arrays_zip("places", "cut"))).select("doc", "places.*", "cut.*")
    around = stored(around, "repeat-surroundings")
    many = around.groupBy("anchor").count().where(F.col("count") > SORTED_AT_MOST).select("anchor")
    few = around.join(many, "anchor", "left_anti").select("doc", "at", "anchor", "before", "after")
    parts = few.repartition("anchor").sortWithinPartitions("anchor")
    by_sort = parts.mapInArrow(lambda batches: _sorted_spans(length, batches), "doc long, begin long, end long")
    by_count = _spans_window_by_window(around.join(many, "anchor", "left_semi"), length)
    return same.union(by_sort).union(by_count)


def _without(text: Column, spans: Column) -> Column:
    """What is left of a text's bytes once spans are cut out, and how many bytes and runs went."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long, text: string>")
    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        inner = lists.flatten()
        begins, ends = (inner.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        sizes = np.asarray(lists.value_lengths().fill_null(0))
        stops = np.cumsum(sizes)
        kept, removed, runs = [], [], []
        for i in range(len(texts)):
            one = data[offsets[i] : offsets[i + 1]]
            if not sizes[i]:
                kept.append(one.tobytes())
                removed.append(0)
                runs.append(0)
                continue
            mine = slice(stops[i] - sizes[i], stops[i])
            depth = np.zeros(len(one) + 2, np.int32)
            np.add.at(depth, begins[mine] + 1, 1)
            np.add.at(depth, ends[mine] + 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(one[~gone[1:]].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone[1:] & ~gone[:-1]).sum()))
        return pa.StructArray.from_arrays(
            [
                pa.array(kept, pa.binary()),
                pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()),
                pa.array([k.decode("utf-8", "ignore") if n else None for k, n in zip(kept, removed, strict=True)], pa.string()),
            ],
            ["kept", "n_removed", "n_spans", "text"],
        )

    # A filter on the result would run a deterministic function a second time.
    return remove.asNondeterministic()(text, spans)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with a column ``cut``: struct<kept, n_removed, n_spans, text>.

    ``kept`` holds the remaining bytes of the text. ``text`` has them as text, without those that
    form no whole character; it is null where nothing was removed. Repeats are judged on the input, so the first
    copy goes as well. Null texts count as empty; repeated rows are copies of each other. A column of
    ``docs`` named cut is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("doc"))
    spans = repeated_spans(rows.select("doc", F.col("row")[text].alias("text")), length)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    names = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "cut"]
    return rows.join(spans, "doc", "left").select(*names, _without(F.col("row")[text], F.col("spans")).alias("cut"))
