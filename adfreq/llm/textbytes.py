"""Vectorised text handling for Arrow columns: words and substring hashes.

Texts are treated as UTF-8 bytes laid back to back, so one numpy call serves
many documents and no Python string is made.  Work proceeds in blocks of a few
megabytes; only a single longer text makes a block larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``size`` bytes: (rows, bytes, offsets)."""
    data, bounds = text_arrays(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield slice(first, last), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of bytes outside ``gaps``, and for each
    text the index of its first word (one entry more than there are texts)."""
    solid = ~gaps[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[bounds[bounds < len(data)]] = False
    after[bounds[bounds > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@cache
def _parameters(seed: int) -> tuple[np.ndarray, int, int]:
    """A random number per byte value, an odd base and its inverse mod 2**64."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**64, 256, np.uint64)
    base = int(rng.integers(2**62, 2**63)) * 2 + 1
    return values, base, pow(base, -1, 2**64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Hashes:
    """64-bit polynomial hashes of any range of a sequence, each in O(1).

    ``items`` are bytes, or 64-bit hashes of words.  Equal ranges hash alike
    in every process; two seeds give independent hashes.
    """

    def __init__(self, items: np.ndarray, seed: int = 1):
        values, base, inverse = _parameters(seed)
        size = 1 << max(20, len(items).bit_length())  # few sizes, so powers are kept
        if items.dtype == np.uint8:
            items = values[items]
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * _powers(base, size)[:len(items)], out=self.sums[1:])
        self.inverse = _powers(inverse, size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of each range of ``size`` items, in order."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])
