"""Passages in which a text repeats itself: maximal runs of words with a period.

A run of period ``q`` is at least ``2 * q`` words long, so its first ``q`` words come again ``q`` words
later.  Blocks of 1, 2, 4, ... words look for themselves in the words that follow: a block of ``b`` words
covers the periods from ``2 * b - 1`` to ``4 * b - 2``, as any ``2 * b - 1`` words in a row hold one whole
block.  Where a block occurs again is found for all distances at once.  The squared differences between
the block's word numbers and those under it sum to zero where they are equal; the sums are convolutions,
computed exactly in integers modulo a prime (a number-theoretic transform).  Each distance found is then
checked word by word and extended both ways to the maximal run.

Blocks are left out only where they can't find anything new: if one of their words never comes again far
enough ahead, or within a run that is already known and whose period is no longer than the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = 998244353  # 119 * 2**23 + 1: has roots of unity for transforms of up to 2**23 values
ROOT = 3
LEAST_WORDS = 12
TEXT_BYTES = 1 << 20  # texts are searched together in portions of about this size
TRANSFORMED = 1 << 18  # values that are transformed at once

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


@cache
def _roots(size: int, inverse: bool) -> list[np.ndarray]:
    """Powers of the root of unity for each step of a transform."""
    out = []
    while size > 1:
        base = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
        powers = np.ones(size // 2, np.uint64)
        filled = 1
        while filled < size // 2:
            step = min(filled, size // 2 - filled)
            powers[filled : filled + step] = powers[:step] * np.uint64(pow(base, filled, PRIME)) % np.uint64(PRIME)
            filled += step
        out.append(powers)
        size //= 2
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two.  The inverse is not scaled."""
    count, size = rows.shape
    prime, out = np.uint64(PRIME), rows.reshape(count, size, 1)
    for powers in _roots(size, inverse):
        half = out.shape[1] // 2
        low, high = out[:, :half], out[:, half:]
        # Sums and differences of the halves go side by side, which leaves the result in order.
        out = np.stack([(low + high) % prime, (low + prime - high) % prime * powers[:, None] % prime], axis=2).reshape(count, half, -1)
    return out.reshape(count, size)


def block_distances(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks at ``starts`` occur again, ``2 * block - 1`` to ``4 * block - 2`` words later.

    Returns start and distance of each occurrence.  Words past the end equal none.
    """
    prime, size, near = np.uint64(PRIME), 4 * block, 2 * block - 1
    padded = np.concatenate([words.astype(np.uint64), np.arange(len(words) + 1, len(words) + size + 1, dtype=np.uint64)])
    found_at, found = [], []
    for part in range(0, len(starts), max(1, TRANSFORMED // size)):
        at = starts[part : part + max(1, TRANSFORMED // size)]
        here = np.zeros((len(at), size), np.uint64)
        ahead = np.zeros((len(at), size), np.uint64)
        here[:, :block] = padded[at[:, None] + np.arange(block - 1, -1, -1)]
        ahead[:, : 3 * block - 1] = padded[at[:, None] + near + np.arange(3 * block - 1)]
        products = transform(transform(here) * transform(ahead) % prime, inverse=True)[:, block - 1 : 3 * block - 1]
        products = products * np.uint64(pow(size, -1, PRIME)) % prime
        squares = np.zeros((len(at), size + 1), np.uint64)
        np.cumsum(ahead * ahead % prime, axis=1, out=squares[:, 1:])
        under = squares[:, block : 3 * block] - squares[:, : 2 * block]
        own = (here * here % prime).sum(axis=1)[:, None]
        row, shift = np.nonzero((own + under + np.uint64(2) * (prime - products)) % prime == 0)
        found_at.append(at[row])
        found.append(shift + near)
    return np.concatenate(found_at or [starts]), np.concatenate(found or [starts])


def _equal_words(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """For how many words from ``at`` on (backwards if ``step`` is -1) the word ``distance`` later is equal."""
    length, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(active):
        here = (at[active] + step * length[active])[:, None] + step * np.arange(width)
        there = here + distance[active][:, None]
        inside = (here >= 0) & (there < len(words))
        same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
        equal = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        length[active] += equal
        active = active[equal == width]
        width = min(2 * width, max(8, TRANSFORMED // max(1, len(active))))
    return length


def _next_places(words: np.ndarray) -> np.ndarray:
    """The last place where the word at each place occurs."""
    last = np.zeros(int(words.max(initial=0)) + 1, np.int64)
    last[words] = np.arange(len(words))  # of equal words, the last assignment stays
    return last[words]


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All maximal runs of ``least`` words or more: rows of start, length and smallest period, by start, then period.

    ``words`` are numbers below the array's length that are equal for equal words.
    """
    n, runs = len(words), np.zeros((0, 3), np.int64)
    if n < least:
        return runs
    last, place = _next_places(words), np.arange(n)
    covered = np.zeros(n, np.int64)  # how far the known runs with a short period reach from each place
    block = 1
    while 2 * (2 * block - 1) <= n:
        # A block can only occur again if each of its words does, far enough ahead.
        again = np.concatenate([[0], np.cumsum(last - place >= 2 * block - 1)])
        starts = np.arange(0, n - block + 1, block)
        starts = starts[again[starts + block] - again[starts] == block]
        starts = starts[covered[starts] < np.minimum(starts + 5 * block - 2, n)]
        at, distance = block_distances(words, starts, block)
        keep = covered[at] < at + distance + block
        at, distance = at[keep], distance[keep]
        # Blocks in a row that come again at the same distance belong to one run.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        head = np.ones(len(at), bool)
        head[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + block)
        at, distance = at[head], distance[head]
        ahead = _equal_words(words, at, distance, 1)
        behind = _equal_words(words, at - 1, distance, -1)
        new = np.stack([at - behind, behind + ahead + distance, distance], axis=1)
        new = new[(ahead >= block) & (new[:, 1] >= np.maximum(least, 2 * distance))]
        runs = np.unique(np.concatenate([runs, new]), axis=0)
        # The same stretch also has the multiples of its period; the smallest comes first.
        smallest = np.ones(len(runs), bool)
        smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[smallest]
        block *= 2
        for start, length, _ in runs[runs[:, 2] <= block]:
            np.maximum(covered[start : start + length], start + length, out=covered[start : start + length])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _dropped(runs: np.ndarray, n: int) -> np.ndarray:
    """Which words a run repeats: all but its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:n]) > 0


def _portions(texts: pa.Array, text_bytes: int) -> Iterator[list[list[bytes]]]:
    """The words of each text, in portions of bounded size."""
    portion, held = [], 0
    for text in texts:
        data = text.as_py() or b""
        portion.append(data.split())  # splits at the six ASCII white-space characters
        held += len(data)
        if held >= text_bytes:
            yield portion
            portion, held = [], 0
    yield portion


def _numbered(portion: list[list[bytes]]) -> np.ndarray:
    """Word numbers of several texts one after another; no two texts share a number.

    A mark that is unlike any word ends each text, so that no run goes beyond it.
    """
    out: list[int] = []
    for text in portion:
        first = len(out)
        numbers = {word: i for i, word in enumerate(dict.fromkeys(text), first)}
        out += map(numbers.__getitem__, text)
        out.append(len(out))
    return np.array(out, np.int64)


def _search(texts: pa.Array, text_bytes: int = TEXT_BYTES) -> pa.Array:
    counts, found, kept = [], [], []
    for portion in _portions(texts.cast(pa.binary()), text_bytes):
        words = _numbered(portion)
        runs, begin = periodic_runs(words), np.cumsum([0, *(len(text) + 1 for text in portion)])
        text_of = np.searchsorted(begin, runs[:, 0], side="right") - 1
        gone, bounds = _dropped(runs, len(words)), np.searchsorted(text_of, np.arange(len(portion) + 1))
        found.append(runs - np.stack([begin[text_of], 0 * text_of, 0 * text_of], axis=1))
        counts.append(np.diff(bounds))
        for i, text in enumerate(portion):
            drop = gone[begin[i] : begin[i + 1] - 1]
            kept.append(b" ".join([w for w, d in zip(text, drop.tolist(), strict=True) if not d] if drop.any() else text).decode())
    start, length, period = np.concatenate(found).T
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, runs), pa.array(kept, pa.string())], ["runs", "collapsed"])


def find_runs(text: str | Column) -> Column:
    """Column function: the periodic runs of each whole text, and the text without their repetitions.

    Words are parted by ASCII white space.  ``runs`` holds every stretch of 12 words or more that repeats
    itself with some period at least twice and can't be extended, as start (word number from 0), length
    and smallest period, ordered by start, then period.  ``collapsed`` holds the words that no run repeats,
    joined by single spaces.  A null or empty text has no runs and collapses to an empty text.
    """
    text_bytes = TEXT_BYTES

    def run(texts: pa.Array) -> pa.Array:
        return _search(texts, text_bytes)

    return F.arrow_udf(run, RESULT)(text)
