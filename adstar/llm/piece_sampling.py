"""Sampled segmentations of texts into SentencePiece pieces, reproducible by row key.

All ways to spell a word with the vocabulary form a lattice.  Forward filtering sums the probability of
all paths to each position, and backward sampling draws one path from the word's end, each with its
exact probability.  Random numbers are hashes of the row's seed, the word's place and the step, so a row
gets the same pieces on any executor, in any batch and on any rerun.

The lattices of the distinct words of a batch are filled side by side, and all words are sampled at once.
Characters without a piece are spelled with byte pieces, so decoding gives the text back exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adstar.llm.text_arrays import mix64, pieces

SPACE = "▁"
#: Pieces start at spaces, so a word with the spaces before it has a lattice of its own.
WORD = re.compile(r" *[^ ]+| +")
BATCH_BYTES = 1 << 20


class Lattices:
    """Paths through the lattices of many distinct words, as flat arrays."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]) -> None:
        packed = [w.encode("utf-8", "surrogatepass") for w in words]
        data = np.frombuffer(b"".join(packed), np.uint8)
        sizes = np.array([len(w) for w in packed], np.int64)
        # Positions stand between bytes: one more than bytes for each word.
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        starts, ends, piece = vocabulary.matches(data, np.repeat(np.cumsum(sizes), sizes))
        word = np.repeat(np.arange(len(sizes)), sizes)
        own = word[starts]
        starts, ends = starts + own, ends + own
        depth = ends - self.starts[own]
        # Layer by layer of the same distance from a word's start, positions in a row within each.
        order = np.argsort((depth << 34) | (ends << 6) | np.minimum(ends - starts, 63))
        self.source, target, self.piece, depth = starts[order], ends[order], piece[order], depth[order]
        weight = vocabulary.weights[self.piece]
        reached = np.full(int(self.ends[-1]) + 1 if len(words) else 1, -np.inf)
        reached[self.starts] = 0.0
        score = np.empty(len(weight))
        head = np.flatnonzero(np.diff(target, prepend=-1))
        layer = np.searchsorted(depth[head], np.arange(1, int(depth[-1]) + 2)) if len(depth) else [0]
        bounds = np.append(head, len(target))
        for a, b in zip(layer[:-1], layer[1:], strict=True):
            if a == b:
                continue
            low, high, first = bounds[a], bounds[b], head[a:b] - bounds[a]
            value = reached[self.source[low:high]] + weight[low:high]
            best = np.maximum.reduceat(value, first)
            spread = np.repeat(np.where(np.isfinite(best), best, 0.0), np.diff(np.append(first, high - low)))
            share = np.cumsum(np.exp(value - spread))
            before = np.repeat(np.append(0.0, share[first[1:] - 1]), np.diff(np.append(first, high - low)))
            total = share[np.append(first[1:], high - low) - 1] - np.append(0.0, share[first[1:] - 1])
            with np.errstate(divide="ignore"):
                reached[target[head[a:b]]] = best + np.log(total)
            score[low:high] = (share - before) / np.repeat(np.maximum(total, 1e-300), np.diff(np.append(first, high - low)))
        self.below = score  # probability that the piece into a position is this one or one before it
        self.first = np.zeros(len(reached), np.int64)
        self.first[target[head]] = head
        self.last = np.zeros(len(reached), np.int64)
        self.last[target[head]] = np.append(head[1:], len(target)) - 1

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of one sampled path for each occurrence of a word, and how many each has."""
        at, start, live = self.ends[words], self.starts[words], np.arange(len(words))
        counts, steps = np.zeros(len(words), np.int32), []
        while len(live):
            draw = (mix64(seeds[live] + np.uint64((len(steps) + 1) * 0xC2B2AE3D27D4EB4F % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge, last = self.first[at], self.last[at]
            more = np.flatnonzero((self.below[edge] <= draw) & (edge < last))
            while len(more):
                edge[more] += 1
                more = more[(self.below[edge[more]] <= draw[more]) & (edge[more] < last[more])]
            steps.append((live, self.piece[edge]))
            counts[live] += 1
            at = self.source[edge]
            on = at > start
            live, at, start = live[on], at[on], start[on]
        out = np.empty(int(counts.sum()), np.int32)
        stops = np.cumsum(counts)
        for k, (which, piece) in enumerate(steps):
            out[stops[which] - 1 - k] = piece
        return out, counts


class Vocabulary:
    """The pieces of a SentencePiece model as a byte trie, with a log-probability each.

    Unigram models bring log-probabilities.  Models made by merging only rank their pieces; a piece then
    weighs as the inverse of its rank, as word frequencies tend to.  ``sharpness`` scales them: the
    higher, the more samples keep to likely pieces.
    """

    def __init__(self, path: str, sharpness: float = 1.0) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)], np.float64)
        ranked = np.all(scores == np.round(scores))
        self.weights = sharpness * np.maximum(-np.log(2.0 - np.minimum(scores, 0)) if ranked else scores, -30.0)
        self.bytes = np.full(256, -1, np.int64)
        self.text: list[bytes] = []
        nodes: dict[tuple[int, int], int] = {}
        final = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
                self.weights[i] = -30.0 * sharpness
                continue
            spelled = b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else piece.replace(SPACE, " ").encode()
            self.text.append(spelled)
            node = 0
            for b in spelled:
                node = nodes.setdefault((node, b), len(nodes) + 1)
            if spelled:
                final[node] = i
        if (self.bytes < 0).any():
            raise ValueError("the model has no byte pieces, so some texts can't be decoded again")
        keys = np.array([n * 256 + b for n, b in nodes], np.int64)
        order = np.argsort(keys)
        # The children of a node lie side by side; a small hash table finds them in a step or two.
        bits = int(np.ceil(np.log2(len(keys) * 4)))
        self._bits, self._slots = bits, np.full((1 << bits) + 64, -1, np.int64)
        self._next = np.zeros(len(self._slots), np.int32)
        values = np.array(list(nodes.values()), np.int32)
        for k in order:
            slot = int(self._slot(keys[k : k + 1])[0])
            while self._slots[slot] != -1:
                slot += 1
            self._slots[slot], self._next[slot] = keys[k], values[k]
        self.final = np.full(len(nodes) + 1, -1, np.int32)
        self.final[list(final)] = list(final.values())
        self.lengths = np.array([len(t) for t in self.text], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(self.text), np.uint8)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The child of each node for a byte, 0 for none."""
        keys = nodes.astype(np.int64) * 256 + data
        slot = self._slot(keys)
        out = np.where(self._slots[slot] == keys, self._next[slot], 0)
        open_ = np.flatnonzero((self._slots[slot] != keys) & (self._slots[slot] != -1))
        while len(open_):
            slot[open_] += 1
            found = self._slots[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._next[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and number of every piece found in the bytes; none reaches over its byte's limit."""
        at, node = np.arange(len(data)), np.zeros(len(data), np.int32)
        width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        covered, found, length = width == 0, [], 0
        while len(at):
            inside = at + length < limits[at]
            at, node = at[inside], node[inside]
            node = self._step(node, data[at + length])
            at, node = at[node > 0], node[node > 0]
            length += 1
            piece = self.final[node]
            hit = piece >= 0
            found.append((at[hit], at[hit] + length, piece[hit]))
            covered[at[hit][width[at[hit]] == length]] = True
        # A character that is no piece is spelled in bytes.
        bare = np.flatnonzero(~covered)
        if len(bare):
            spelled = np.repeat(bare, width[bare]) + np.arange(width[bare].sum()) - np.repeat(np.cumsum(width[bare]) - width[bare], width[bare])
            found.append((spelled, spelled + 1, self.bytes[data[spelled]].astype(np.int32)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (at, at, node)


_loaded: dict[tuple[str, float], Vocabulary] = {}


def vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """The model at ``path``, read once per process."""
    if (path, sharpness) not in _loaded:
        _loaded[path, sharpness] = Vocabulary(path, sharpness)
    return _loaded[path, sharpness]


def sample_texts(model: Vocabulary, texts: list[str | None], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all texts back to back, and the ``len + 1`` bounds of the texts.

    A text is read with one space before it, which decoding takes off again.  Null is read as empty,
    and an empty text has no pieces.
    """
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    occurrences, sizes = [], []
    for text in texts:
        words = WORD.findall(f" {text}") if text else []
        occurrences += map(numbers.__getitem__, words)
        sizes.append(len(words))
    if not numbers:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    sizes = np.array(sizes)
    place = np.arange(len(occurrences)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    drawn, counts = Lattices(model, list(numbers)).sample(
        np.array(occurrences), mix64(np.repeat(seeds, sizes) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    )
    stops = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return drawn, stops[np.concatenate([[0], np.cumsum(sizes)])]


def spell(model: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The text that each run of piece numbers stands for, without the space that was put before it."""
    size = model.lengths[ids]
    stops = np.concatenate([[0], np.cumsum(size)])
    spelled = model.blob[np.repeat(model.offsets[ids] - stops[:-1], size) + np.arange(stops[-1])].tobytes()
    edges = stops[bounds].tolist()
    return [spelled[a + 1 : b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _sampled(texts: pa.Array, seeds: pa.Array, model: Vocabulary) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Texts of some megabytes at a time, with their piece numbers and the bounds of each text's."""
    for first, part in pieces(texts, BATCH_BYTES):
        own = seeds.slice(first, len(part)).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        yield part, *sample_texts(model, part.to_pylist(), own)


def _lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


def sampled_pieces(text: str | Column, key: str | Column, model_path: str, sharpness: float = 1.0) -> Column:
    """Column function: the piece numbers of a sampled segmentation of each whole text, seeded by ``key``."""

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        out = [_lists(ids, bounds) for _, ids, bounds in _sampled(texts, seeds, vocabulary(model_path, sharpness))]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text, F.xxhash64(key))


def checked_pieces(text: str | Column, key: str | Column, model_path: str, sharpness: float = 1.0) -> Column:
    """Column function: ``pieces`` as ``sampled_pieces`` draws them, and ``lossless``: they decode to the text.

    Both are made in one pass, so neither texts nor pieces travel twice.  A null text counts as empty.
    """

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        model, lists, same = vocabulary(model_path, sharpness), [], []
        for part, ids, bounds in _sampled(texts, seeds, model):
            lists.append(_lists(ids, bounds))
            same += [back == (t.as_py() or "").encode() for back, t in zip(spell(model, ids, bounds), part, strict=True)]
        found = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([found, pa.array(same, pa.bool_())], ["pieces", "lossless"])

    # Marked so that reading both fields doesn't draw the pieces twice.
    return F.arrow_udf(encode, "pieces array<int>, lossless boolean").asNondeterministic()(text, F.xxhash64(key))


def decoded_text(ids: str | Column, model_path: str) -> Column:
    """Column function: the text that piece numbers spell; null stays null."""

    def decode(lists: pa.Array) -> pa.Array:
        model = vocabulary(model_path)
        return pa.array([spell(model, row.values.to_numpy(), np.array([0, len(row)]))[0].decode() if row.is_valid else None for row in lists], pa.string())

    return F.arrow_udf(decode, "string")(ids)
