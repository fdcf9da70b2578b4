"""Words of many texts as 64-bit hashes, without a Python step per word.

A word is a run of bytes other than space and the controls 0x09-0x0D, with
A-Z lower-cased. A word's hash is a polynomial over random byte values; all
words of a batch come from one running sum over its bytes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_SLICE_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240229))
_FOLDED_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUE = _FOLDED_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _FOLDED_VALUE[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0 .. length-1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, _SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= 4 * _SLICE_BYTES:
            _powers[base] = table
    return table[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column, some rows at a time: the first
    row, the rows' bytes end to end, and where each row begins and the last
    ends. A null is an empty text. A row longer than ``max_bytes`` comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def range_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hashes of the byte ranges first..end of ``data``, each byte counting as its entry of ``values``."""
    size = max(len(data), 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, size)[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[first]) * _power_table(_INVERSE, size)[first])


def slice_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of one slice, and where
    each row's words begin (one more entry than rows)."""
    size = len(data)
    inside = np.zeros(size + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < size)]
    begins[edges] |= inside[1:-1][edges]          # words never span two rows
    stops[edges - 1] |= inside[1:-1][edges - 1]
    first = np.flatnonzero(begins)
    last = np.flatnonzero(stops)
    hashes = range_hashes(data, first, last + 1, _FOLDED_VALUE)
    return hashes, first, last + 1, np.searchsorted(first, bounds)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a string column in order, and where each row's begin."""
    parts, starts, total = [], [np.zeros(1, np.int64)], 0
    for _, data, bounds in text_slices(column):
        hashes, _, _, rows = slice_words(data, bounds)
        parts.append(hashes)
        starts.append(rows[1:] + total)
        total += len(hashes)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.concatenate(starts)
