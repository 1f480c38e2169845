"""Whole texts of an Arrow batch as flat numpy arrays.

Work on texts runs over the UTF-8 bytes of many documents at once.  Blocks
bound the memory of a task: a block holds about ``limit`` bytes, or one longer
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.ones(256, dtype=bool)
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and row bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, raw[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            tables = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                tables.append(np.cumprod(table, dtype=np.uint64))
            self.up, self.down = tables
        return self.up, self.down


_POWERS = _Powers()


def words_of(block: TextBlock, lower: bool,
             marks_break: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: hashes, starts, ends and row bounds.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``.
    With ``lower``, A to Z hash as a to z; with ``marks_break``, all of ASCII but
    letters and digits separates words.  Words never cross rows.
    """
    data = block.data
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(block.bounds), np.int64)
    inside = ~(_MARK if marks_break else _SPACE)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    row_starts = block.bounds[:-1][block.bounds[:-1] < n]
    opens[row_starts] = inside[row_starts]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_SPREAD[_LOWER[data] if lower else data] * up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, block.bounds)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` that are equal for equal contents."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def spread_bytes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _SPREAD[data]
