"""Remove repeated passages: every byte covered by a long string that also starts earlier in the corpus.

A suffix array of the whole corpus doesn't fit one machine, so the suffixes are sorted in shards that
never split equal strings:

1. Each ``length``-byte window belongs to the piece around its anchor, the window's 20-byte group with
   the least hash.  Equal windows have equal anchors, so they meet in one shard.
2. A piece that is a copy of an earlier one as a whole is repeated as a whole.
3. The rest differ somewhere, as at the ends of a copied passage.  Their windows are suffix-sorted, and
   of equal windows all but the first are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.suffix_sort import suffix_classes
from adstar.llm.text_arrays import flat_bytes, mix64, pieces, powers, words_at
from adstar.session import materialize

GROUP = 20
BASE = 0xD1342543DE82EF95
#: Bytes of pieces that are suffix-sorted at once.
SORT_BYTES = 4 << 20

_BYTE_HASH = mix64(np.arange(1, 257, dtype=np.uint64))


def anchored_pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, content hash, first byte in the row, and size of each piece of the texts."""
    reach = length - GROUP + 1
    lengths = np.diff(bounds)
    long = np.flatnonzero(lengths >= length)
    if not len(long):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    x = np.concatenate([words_at(data), np.zeros(GROUP, np.uint64)])
    n = len(data)
    hashes = mix64(x[:n] + mix64(x[8 : n + 8]) * np.uint64(3) + x[12 : n + 12] * np.uint64(0xC2B2AE3D27D4EB4F))
    # Least hash of each window, the leftmost where equal: minima from both ends of blocks as long as a window.
    ranked = np.full(-(-(n + reach) // reach) * reach, 2**64 - 1, np.uint64)
    ranked[:n] = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = ranked.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[reach - 1 : n + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    turns = np.zeros(n + 1, np.int8)
    turns[bounds[long]] = 1
    turns[bounds[long + 1] - length + 1] = -1
    inside = np.cumsum(turns[:n], dtype=np.int8).astype(bool)
    new = np.ones(n + 1, bool)
    new[1:n] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new[:n] & inside)
    last = np.flatnonzero(inside & np.append(new[1:n] | ~inside[1:], True))
    stops = last + length
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * powers(BASE, n + 1)[:n], out=sums[1:])
    content = mix64((sums[stops] - sums[starts]) * powers(pow(BASE, -1, 2**64), n + 1)[starts] + (stops - starts).astype(np.uint64))
    row = np.searchsorted(bounds, starts, side="right") - 1
    return row, hashes[anchor[starts]].view(np.int64), content.view(np.int64), starts - bounds[row], stops - starts


def _find_pieces(length: int):
    """All pieces of all texts.  Copies of an earlier piece of the same batch are marked as ``sure``.

    These need no comparison any more.  They get an anchor of their own, so that a passage that many
    documents share doesn't send all its copies to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in pieces(batch.column(1)):
                row, anchor, content, start, size = anchored_pieces(*flat_bytes(part), length)
                own = batch.column(0).slice(first, len(part))
                rank = np.empty(len(part), np.int64)
                rank[pc.sort_indices(own).to_numpy()] = np.arange(len(part))
                order = np.lexsort((start, rank[row], content, anchor))
                again = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
                sure = np.zeros(len(row), bool)
                sure[order[1:][again]] = True
                spread = mix64(anchor.view(np.uint64) + mix64(content.view(np.uint64) + np.arange(len(row), dtype=np.uint64))).view(np.int64)
                columns = [np.where(sure, spread, anchor), content, start.astype(np.int32), size.astype(np.int32), sure]
                yield pa.RecordBatch.from_arrays([own.take(pa.array(row)), *map(pa.array, columns)], ["key", "anchor", "content", "start", "size", "sure"])

    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed piece of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, listed = batch.column(1)[i].as_py().encode(), batch.column(2)[i].as_py()
            rows = [(p["anchor"], p["start"], text[p["start"] : p["start"] + p["size"]]) for p in listed]
            anchors, starts, parts = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i] * len(rows))), pa.array(anchors), pa.array(starts, pa.int32()), pa.array(parts, pa.binary())], ["key", "anchor", "start", "part"])


def _repeats(rows: pa.Table, length: int, seen: np.ndarray | None, keep: bool) -> tuple[pa.RecordBatch, np.ndarray | None]:
    """Runs of windows of these pieces that are equal to earlier ones; pieces come in corpus order.

    ``seen`` holds hashes of the windows of earlier pieces of the same anchor, where those were sorted
    before; ``keep`` asks for them to be extended with these.
    """
    data, bounds = flat_bytes(rows.column("part").combine_chunks())
    windows = np.diff(bounds) - length + 1
    piece = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = bounds[piece] + offset
    order, same = suffix_classes(data, starts, length)
    repeated = np.zeros(len(starts), bool)
    repeated[order[same]] = True
    if seen is not None or keep:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_HASH[data] * powers(BASE, len(data) + 1)[: len(data)], out=sums[1:])
        hashes = mix64((sums[starts + length] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[starts])
        if seen is not None:
            repeated |= np.isin(hashes, seen)
        seen = np.union1d(hashes[~repeated], seen if seen is not None else hashes[:0]) if keep else None
    begins = repeated.copy()
    begins[1:] &= ~(repeated[:-1] & (piece[1:] == piece[:-1]))
    ends = repeated.copy()
    ends[:-1] &= ~(repeated[1:] & (piece[1:] == piece[:-1]))
    a, b = np.flatnonzero(begins), np.flatnonzero(ends)
    at = rows.column("start").to_numpy()[piece[a]]
    keys = rows.column("key").combine_chunks().take(pa.array(piece[a]))
    return pa.RecordBatch.from_arrays([keys, pa.array((at + offset[a]).astype(np.int32)), pa.array((at + offset[b] + length).astype(np.int32))], ["key", "low", "high"]), seen


def _sort_pieces(length: int):
    """Suffix-sort pieces that arrive ordered by anchor, key and start, some megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size, seen, of = 0, None, None
        for batch in batches:
            for first, part in pieces(batch.column(3), SORT_BYTES):
                waiting.append(batch.slice(first, len(part)))
                size += waiting[-1].nbytes
                if size < SORT_BYTES:
                    continue
                # Sort what is complete; the last anchor's pieces wait, unless they alone fill the memory.
                table = pa.Table.from_batches(waiting)
                anchors = table.column("anchor").to_numpy()
                cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else len(anchors)
                out, seen = _repeats(table.slice(0, cut), length, seen if anchors[0] == of else None, anchors[0] == anchors[-1])
                of = anchors[0]
                yield out
                waiting = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield _repeats(table, length, seen if table.column("anchor")[0].as_py() == of else None, False)[0]

    return run


def _cut_spans(whole_characters: bool):
    """Cut the listed spans out of texts; with ``whole_characters``, also the rest of characters they split."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, listed in zip(texts, spans, strict=True):
            text, merged = (text.as_py() or "").encode(), []
            for span in sorted((s["low"], s["high"]) for s in listed.as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            for span in merged if whole_characters else ():
                while text[span[0]] & 0xC0 == 0x80:
                    span[0] -= 1
                while span[1] < len(text) and text[span[1]] & 0xC0 == 0x80:
                    span[1] += 1
            edges = [0, *(x for m in merged for x in m), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if merged else text
            rows.append((kept, len(text), len(text) - len(kept), len(merged)))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def _without(text: str | Column, spans: str | Column, whole_characters: bool) -> Column:
    return F.arrow_udf(_cut_spans(whole_characters), "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")(text, spans)


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, carry: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """``key``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    The columns named in ``carry`` are returned too, but for those that have the names of new ones.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document with
    a smaller key, or before it in the same one, overlaps included.  Strings are judged on the input,
    not on what is left, and don't reach across documents.  With ``whole_characters``, a character of
    which a byte goes is removed as a whole, so that ``kept`` is valid UTF-8.  Null texts count as empty.  ``key`` must
    not repeat; documents with a null key are returned whole and don't count as earlier.
    """
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).where("key is not null")
    kind = dict(texts.dtypes)["key"]
    found = texts.mapInArrow(_find_pieces(length), f"key {kind}, anchor bigint, content bigint, start int, size int, sure boolean")
    shard, copies = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy("key", "start")
    met = found.select(
        "*",
        (F.col("sure") | (F.row_number().over(copies) > 1)).alias("copied"),
        (F.min("content").over(shard) < F.max("content").over(shard)).alias("differ"),
    ).where("copied or differ")
    met = materialize(met, "repeated-pieces")

    listed = met.where("not copied").groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("pieces"))
    cut = texts.join(listed, "key").mapInArrow(_cut_pieces, f"key {kind}, anchor bigint, start int, part binary")
    sorted_ = cut.repartition("anchor").sortWithinPartitions("anchor", "key", "start").mapInArrow(_sort_pieces(length), f"key {kind}, low int, high int")
    spans = met.where("copied").select("key", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high")).union(sorted_)
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    kept = [F.col(c) for c in carry if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    spans = spans.select(F.col("key").alias("_at"), F.col("spans").alias("_spans"))
    whole = documents.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"), *kept).where("_key is not null") if carry else texts.select(F.col("key").alias("_key"), F.col("text").alias("_text"))
    out = whole.join(spans, F.col("_key") == F.col("_at"), "left").select("_key", *kept, _without("_text", "_spans", whole_characters).alias("_r"))
    alone = documents.where(F.col(key).isNull()).select(F.col(key).alias("_key"), *kept, _without(text, F.lit(None).cast("array<struct<low:int,high:int>>"), whole_characters).alias("_r"))
    return out.union(alone).select(F.col("_key").alias(key), *kept, "_r.*")
