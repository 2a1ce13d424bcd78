"""Distinct word-shingle sets of documents as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from adstar.llm.text_arrays import flat_bytes, mix64, powers

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER_HASH = mix64(np.arange(1, 257, dtype=np.uint64))
_LETTER_HASH[65:91] = _LETTER_HASH[97:123]  # A-Z count as a-z


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (ASCII case ignored), and the ``len + 1`` bounds of the documents' words."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[first[1:] - 1] = inside[first[1:] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_HASH[data] * powers(BASE, len(data) + 1)[: len(data)], out=sums[1:])
    # A word's share of the sum carries the power of its position; the inverse power removes it.
    hashes = mix64((sums[end] - sums[begin]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[begin])
    return hashes, np.searchsorted(begin, bounds)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text back to back, and the ``len + 1`` bounds of the sets.

    A text with fewer words than ``size`` has one shingle, its whole word sequence.  A text without
    words, or null, has none.
    """
    data, bounds = flat_bytes(column)
    words, word_bounds = word_hashes(data, bounds)
    counts = np.diff(word_bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    set_bounds = np.concatenate([[0], np.cumsum(made)])
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(set_bounds[-1]) - set_bounds[owner] + word_bounds[owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factor = powers(0xC2B2AE3D27D4EB4F, size + 1)
    hashes = np.zeros(len(at), np.uint64)
    for j in range(size):
        here = padded[at + j] * factor[j + 1]
        hashes += np.where(j < counts[owner], here, np.uint64(0)) if (counts < size).any() else here
    hashes = mix64(hashes)
    for a, b in zip(set_bounds[:-1], set_bounds[1:], strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(counts)))])
