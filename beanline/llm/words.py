"""Words of many texts at once: byte positions and 64-bit hashes, found with numpy.

A word is a longest run of characters other than space and the ASCII controls tab to carriage
return. Arrow hands a text column over as one buffer of UTF-8 bytes; all words of a slice of rows
are found in that buffer without a Python loop over them. None of these separators occurs inside a
multi-byte character, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Rows are taken in slices of about so many bytes, so that the working arrays (some 40 bytes per
# byte of text) stay small; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Words:
    """Words of consecutive rows. ``first[r]:first[r + 1]`` are the words of row ``r``; ``start``
    and ``end`` are positions in ``data``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection: different values stay different)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, 1 << (size - 1).bit_length()), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values (one value fewer per extra length)."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mix(out)


def row_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices: number of the first row, bytes, and row bounds in them.
    Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """All words of the rows that ``bounds`` marks in ``data``; ``lower`` folds A-Z before hashing."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # Two rows may touch without a separator: cut words at row bounds.
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    powers = _power_tables(len(data) + 1)
    values = (_LOWER if lower else _SAME)[data].astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers[0, :len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers[1, start])
    return Words(data, np.searchsorted(start, bounds), start, end, hashes)


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a column value that Spark computes once, however often ``body`` names it and
    wherever the optimizer moves the expression."""
    return F.element_at(F.transform(F.array(value), body), 1)
