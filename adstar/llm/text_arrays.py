"""Views of Arrow text columns as flat numpy byte arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows holding about ``max_bytes`` each (one row at least).

    Yields the first row number and the rows.  Numpy temporaries are several times the size of the
    text, so this bounds the memory of a task whatever the batch size.
    """
    if len(column) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        taken = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, taken + max_bytes, side="right")))
        yield row, column.slice(row, stop - row)
        row = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column back to back, and the ``len + 1`` bounds of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unmix64(x: np.ndarray) -> np.ndarray:
    """The values that ``mix64`` scrambled."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(32))) * back
    x = (x ^ (x >> np.uint64(32))) * back
    return x ^ (x >> np.uint64(32))


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at each position as one integer; positions past the end read zeros."""
    x = np.zeros(len(data) + 8, np.uint64)
    x[: len(data)] = data
    for step in (1, 2, 4):
        x[:-step] |= x[step:] << np.uint64(8 * step)
    return x[: len(data)]


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    size = 1 << max(10, (count - 1).bit_length())
    # Only what many pieces share is kept; the powers for one very long text are not.
    made = _powers if size <= 2 * PIECE_BYTES else _powers.__wrapped__
    return made(base % 2**64, size)[:count]
