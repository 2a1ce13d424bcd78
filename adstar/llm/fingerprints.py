"""Document fingerprints: bottom-k sketches of text shingles.

A fingerprint holds the ``SIZE`` smallest 64-bit hashes of a text's distinct shingles, as base64.
Two fingerprints estimate how alike their texts are, how much of one is in the other, and how many
distinct shingles there are.  The fingerprint of several parts together is the merge of theirs.

Shingles are runs of ``WIDTH`` bytes of UTF-8, taken at every byte with the text's start padded.  So
even a text of one letter has shingles, and short texts with a common start count as alike.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adstar.llm.text_arrays import flat_bytes, mix64, pieces, words_at

SIZE = 128
WIDTH = 16


def _smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest distinct values, ascending."""
    limit = 2**64 * min(1.0, 2.0 * size / max(1, len(hashes)))
    if limit < 2**64:
        low = np.unique(hashes[hashes < np.uint64(limit)])
        if len(low) >= size:
            return low[:size]
    return np.unique(hashes)[:size]


def sketch_texts(column: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """The bottom-k sketch of each text; a null or empty text has an empty sketch."""
    out = []
    for _, part in pieces(column):
        data, bounds = flat_bytes(part)
        lengths = np.diff(bounds)
        padded = np.zeros(len(data) + (WIDTH - 1) * len(lengths), np.uint8)
        padded[np.arange(len(data)) + np.repeat(np.arange(1, len(lengths) + 1) * (WIDTH - 1), lengths)] = data
        words = words_at(padded)
        words[: -WIDTH // 2] = mix64(words[: -WIDTH // 2]) + words[WIDTH // 2 :] * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = mix64(words)
        starts = bounds[:-1] + np.arange(len(lengths)) * (WIDTH - 1)
        out += [_smallest(hashes[s : s + n], size) for s, n in zip(starts, lengths, strict=True)]
    return out


def _pack(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def _unpack(text: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text or ""), "<u8")


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated resemblance (shared over all distinct shingles); 1 for two empty sketches."""
    both = np.sort(np.concatenate([a, b]))
    again = np.flatnonzero(both[1:] == both[:-1])
    union = min(size, len(both) - len(again))
    # The union's smallest hashes: a repeated hash takes two places of the sorted list.
    return float(np.sum(again - np.arange(len(again)) < union) / union) if union else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    alike = likeness(a, b, size)
    return min(1.0, alike * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size))


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:size]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each whole text."""
    return pa.array([_pack(s) for s in sketch_texts(texts)], pa.string())


def _pairwise(measure, kind: pa.DataType):
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(_unpack(x), _unpack(y)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], kind)

    return run


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """Column function: estimated resemblance of two fingerprints' texts, 0 to 1."""
    return F.arrow_udf(_pairwise(likeness, pa.float64()), "double")(a, b)


def fingerprint_containment(a: str | Column, b: str | Column) -> Column:
    """Column function: estimated share of the first text's shingles that the second has, 0 to 1."""
    return F.arrow_udf(_pairwise(containment, pa.float64()), "double")(a, b)


def merge_fingerprints(a: str | Column, b: str | Column) -> Column:
    """Column function: the fingerprint of two parts together."""
    return F.arrow_udf(_pairwise(lambda x, y: _pack(merge(x, y)), pa.string()), "string")(a, b)


def fingerprint_distinct_shingles(a: str | Column) -> Column:
    """Column function: estimated number of distinct shingles."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([distinct_shingles(_unpack(v)) for v in column.to_pylist()], pa.float64())

    return F.arrow_udf(run, "double")(a)
