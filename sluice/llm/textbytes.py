"""Arrow text columns as flat byte arrays, so numpy can work on whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
TEXTS_AT_ONCE = 500


def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches cut into slices of few texts, so that what is made from them stays small."""
    for column in batches:
        for begin in range(0, len(column), TEXTS_AT_ONCE):
            yield column.slice(begin, TEXTS_AT_ONCE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sum_over_grams(
    data: np.ndarray, offsets: np.ndarray, gram: int, columns: int, values: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Per text, the sum of ``values`` over its grams of ``gram`` bytes.

    ``values`` takes bytes and returns one row of ``columns`` numbers for each gram in them. Texts
    are walked in blocks, so memory stays the same for texts of any length.
    """
    full = np.flatnonzero(np.diff(offsets))
    starts, ends = offsets[full], offsets[full + 1]
    sums = np.zeros((len(full), columns))
    for begin in range(0, len(data), BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, len(data))
        part = data[begin : end + gram - 1]
        if len(part) < end - begin + gram - 1:
            part = np.concatenate([part, np.zeros(end - begin + gram - 1 - len(part), np.uint8)])
        rows = values(part)
        first, last = np.searchsorted(starts, begin, "right") - 1, np.searchsorted(starts, end, "left")
        near = ends[max(first - gram, 0) : last + gram]
        crossing = (near[:, None] - np.arange(1, gram)).ravel()
        rows[crossing[(crossing >= begin) & (crossing < end)] - begin] = 0
        sums[first:last] += np.add.reduceat(rows, np.maximum(starts[first:last], begin) - begin, axis=0)
    out = np.zeros((len(offsets) - 1, columns))
    out[full] = sums
    return out
