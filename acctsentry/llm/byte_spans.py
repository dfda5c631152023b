"""Vectorised word cutting and hashing over Arrow text columns.

A text column's values lie next to each other in one byte buffer.  Words are
runs of bytes other than space and ``\\x09``-``\\x0D``; these are single bytes
in UTF-8, so the cuts need no decoding.  A word's 64-bit hash is taken from
running sums over the buffer, so that hashing costs a few passes of numpy and
no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes handled at once; temporaries take about 40 times as much.
SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (every output bit depends on
    every input bit)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values.
    Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[starts, ends)``; equal bytes give
    equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(SLICE_BYTES, 1 << int(len(data) - 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _PLAIN)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts the buffer into slices of about ``SLICE_BYTES`` that end where a
    value ends or at a white-space byte; a longer word stays whole."""
    at, n = 0, len(data)
    while at < n:
        end = at + SLICE_BYTES
        if end >= n:
            yield at, n
            return
        cut = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        if cut <= at:
            spaces = np.flatnonzero(IS_SPACE[data[at + 1 : end]])
            if len(spaces):
                cut = at + 1 + int(spaces[-1])
            else:
                later = np.flatnonzero(IS_SPACE[data[end:]])[:1]
                value_end = int(offsets[np.searchsorted(offsets, end, "left")])
                cut = min(value_end, end + int(later[0])) if len(later) else value_end
        yield at, cut
        at = cut


def words(column: pa.Array, lower: bool = True, with_space: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a text column, in order.

    Returns the buffer, every word's start, end and hash, and the n + 1
    offsets of each value's words.  ``lower`` hashes A-Z as a-z.
    ``with_space`` keeps the white space before a word with it (and white
    space at the end of a value as a word of its own), so that the words of a
    value joined together are the value.
    """
    data, offsets = text_buffer(column)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in _slices(data, offsets):
        piece = data[a:b]
        space = IS_SPACE[piece]
        edge = np.zeros(b - a + 1, bool)
        inside = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, "right")]
        edge[inside - a] = True
        edge[0] = edge[-1] = True
        if with_space:
            cut = edge.copy()
            cut[1:-1] |= space[1:] & ~space[:-1]
            at = np.flatnonzero(cut)
            starts, ends = at[:-1], at[1:]
        else:
            first = ~space
            first[1:] &= space[:-1] | edge[1:-1]
            last = ~space
            last[:-1] &= space[1:] | edge[1:-1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        parts.append((starts + a, ends + a, hash_spans(piece, starts, ends, lower)))
    if parts:
        starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    else:
        starts, ends, hashes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return data, starts, ends, hashes, np.searchsorted(starts, offsets)
