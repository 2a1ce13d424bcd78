"""Canonical, length-limited Huffman codes for integers, coded and decoded as numpy arrays."""

from __future__ import annotations

import numpy as np

#: The longest code, and so the size of the decoding table (2 ** MAX_BITS entries).
MAX_BITS = 20
#: A bit offset is kept for every so many symbols; decoding starts at all of them at once.
CHECKPOINT = 64


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for symbols that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, depth = 2 * len(used) - 2, np.zeros(len(used) + 1, np.int64)
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        depth[0] += 1
        depth[leaves] -= 1
        take = 2 * (take - leaves)
    lengths[order] = np.cumsum(depth)[:-1]
    return lengths


class Codebook:
    """Codes in order of length, then symbol, so that the lengths alone define them."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[self.lengths[order] > 0]
        own = self.lengths[order].astype(np.int64)
        spans = np.left_shift(1, MAX_BITS - own)
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (MAX_BITS - own)
        self._symbols, self._spans = order, spans

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, and the bit offset of every CHECKPOINT-th symbol."""
        size = self.lengths[symbols].astype(np.int64)
        ends = np.cumsum(size)
        at = ends - size
        if not len(symbols):
            return b"", at.astype(np.uint32)
        shifted = self.codes[symbols] << (64 - (at & 31) - size).astype(np.uint64)
        word = at >> 5
        first = np.searchsorted(word, np.arange(word[-1] + 1))  # codes are shorter than words, so each has one
        out = np.zeros(word[-1] + 2, np.uint64)
        out[:-1] = np.add.reduceat(shifted >> np.uint64(32), first)
        out[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], at[::CHECKPOINT].astype(np.uint32)

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for each possible run of MAX_BITS bits."""
        table = np.repeat(self._symbols, self._spans)
        table = np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), table.dtype)]).astype(np.uint32)
        return table, self.lengths[table]


def decode(bits: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` symbols of a block: one step decodes a symbol after every checkpoint."""
    symbols, lengths = table
    words = np.frombuffer(bits + bytes(-len(bits) % 4 + 8 * CHECKPOINT), ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT, len(checkpoints)), np.uint32)
    for k in range(CHECKPOINT):
        seen = (pairs[at >> 5] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)).astype(np.int64) & ((1 << MAX_BITS) - 1)
        out[k] = symbols[seen]
        at += lengths[seen]
    return out.T.ravel()[:count]
