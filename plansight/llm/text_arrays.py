"""Words of many texts at once, as NumPy arrays, for use inside Spark tasks.

Texts arrive as Arrow columns.  Their UTF-8 bytes lie end to end in one
buffer, so words are found and hashed for a whole block of texts with a
few array operations instead of a Python loop over words.  A word is a run
of bytes other than space and the ASCII control blanks (0x09 to 0x0D);
A to Z count as a to z.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, up to n."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offset in them
    with the end last.  A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes, or of one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and each text's offset among
    them with the end last."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = _power_tables(n)
    ink = ~BLANK[data]
    starts = ink.copy()
    starts[1:] &= ~ink[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    starts[cuts] = ink[cuts]
    ends = ink.copy()
    ends[:-1] &= ~ink[1:]
    ends[cuts - 1] = ink[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:n], out=running[1:])
    hashes = (running[ends + 1] - running[starts]) * inverse[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def release_memory(result: pa.Table | None = None) -> pa.Table | None:
    """``result``, after what was freed on the way to it has gone back to the
    system.  Python workers live on between tasks, and memory that they keep
    is missing from the rest of the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only the GNU C library has it
        trim(0)
    return result
