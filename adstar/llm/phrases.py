"""Phrases whose words occur together more often than chance: exact counts by cyclic scans, then scores.

The texts are dealt into shards, which are scanned one after another, over and over.  Single words are
counted from the first scan on.  A longer phrase joins in as soon as both of its parts that are one word
shorter have reached the least count, so phrases of different lengths are counted in the same scans.  A
phrase is counted until it has seen every shard once; then its count is exact.  The scans end when no
phrase is left to count.

What has reached the least count is told to the tasks as a bit table of fixed size.  A hash that falls on
another's bit lets a phrase be counted without need, but none is missed and no count changes.

Texts are split into words once and kept as the words' 64-bit hashes, with a zero after each piece.
Phrases are counted by a 64-bit hash as well, next to which the last word is kept.  Taking that word off
the hash leaves the hash of the phrase before it, so frequent phrases are spelled out from the counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.text_arrays import flat_bytes, mix64, pieces, unmix64
from adstar.session import delete_scratch, materialize, scratch_dir

SHARDS = 4
BITS = 27  # the bit table holds 2**27 bits, 16 MB
TEXT_BYTES = 4 << 20  # texts that are split into words at once
WORDS = 1 << 19  # words whose phrases are counted at once
PARTS = 256  # parts in which the phrases of a kind are ranked first

#: A-Z become a-z, and marks that end a piece of text become line feeds.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_PLACE = mix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)

#: Texts (``name`` is the kind, ``codes`` all words) and, in shard -1, the dictionary (``name`` is the word or kind).
SPLIT = "shard int, name string, codes binary, code bigint"
COUNTS = "code bigint, words int, last bigint, count bigint"


def _splitter(text_bytes: int):
    """Replace texts by the hashes of their words, and list the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, column in pieces(batch["text"], text_bytes):
                part, texts = batch.slice(row, len(column)), [_pieces(text) for text in column.to_pylist()]
                words = list({w for text in texts for w in text if w})
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)
                code = dict(zip(words, hashes.tolist(), strict=True)) | {b"": 0}
                coded = [np.fromiter(map(code.__getitem__, text), np.uint64, len(text)).tobytes() for text in texts]
                yield _rows(part["shard"], part["kind"], coded, [None] * len(part))
                yield _rows([-1] * len(words), [w.decode() for w in words], [None] * len(words), hashes.view(np.int64))
                kinds = part["kind"].unique()
                yield _rows([-1] * len(kinds), kinds, [None] * len(kinds), mix64(_kind_hashes(kinds)).view(np.int64))

    return run


def _kind_hashes(kinds: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k) for k in kinds.to_pylist()), np.uint64, len(kinds))


def _rows(shard, name, codes, code) -> pa.RecordBatch:
    return pa.record_batch([pa.array(shard, pa.int32()), pa.array(name, pa.string()), pa.array(codes, pa.binary()), pa.array(code, pa.int64())], ["shard", "name", "codes", "code"])


def _pieces(text: str | None) -> list[bytes]:
    """The words of a text, with an empty one after each piece."""
    out: list[bytes] = []
    for piece in (text or "").encode().translate(_READ).split(b"\n"):
        out += piece.split()
        out.append(b"")
    return out


def _frequent(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    at = codes & np.uint64(8 * len(table) - 1)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _parts_frequent(table: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the phrases at ``at`` can be continued by one word so that both parts of the new phrase are frequent."""
    frequent = np.zeros(len(codes) + 1, bool)
    frequent[at] = _frequent(table, codes[at])
    return frequent[at] & frequent[at + 1]


def _scanner(longest: int, now, before, first_cycle: bool, limit: int):
    """Count the phrases that the bit table ``now`` makes active, but the one of a cycle ago, ``before``, did not yet."""

    def phrases(start: np.ndarray, word: np.ndarray, table, earlier) -> Iterator[pa.RecordBatch]:
        # The code of a phrase is the sum of its words' hashes by place, on top of its kind's, mixed.
        sums = start.copy()
        at = counted = np.flatnonzero(word)
        active = at if first_cycle else at[:0]
        codes = np.zeros(len(word), np.uint64)
        for size in range(1, longest + 1 if table is not None else 2):
            if size > 1:
                counted = counted[_parts_frequent(earlier, codes, counted)] if earlier is not None else at[:0]
                active = at = at[_parts_frequent(table, codes, at)]
                if len(counted):
                    new = np.ones(len(word), bool)
                    new[counted] = False
                    active = at[new[at]]
            sums[at] += mix64(word[at + size - 1] * _PLACE[size])
            codes[at] = mix64(sums[at])
            if len(active):
                code = codes[active]
                order = np.argsort(code)
                code = code[order]
                first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
                yield _counts(code[first], size, word[active[order[first]] + size - 1], np.diff(first, append=len(code)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, earlier = (np.frombuffer(zlib.decompress(b.value), np.uint8) if b else None for b in (now, before))
        for batch in batches:
            data, bounds = flat_bytes(batch["codes"])
            word, encoded = data.view(np.uint64), batch["name"].dictionary_encode()
            hashes, kind = _kind_hashes(encoded.dictionary), np.repeat(encoded.indices.to_numpy(), np.diff(bounds) // 8)
            if len(hashes) and first_cycle:
                # The empty phrase of a kind stands for all its words.
                code = mix64(hashes)
                yield _counts(code, 0, code, np.bincount(kind[word != 0], minlength=len(code)))
            # Each portion ends with a piece, so no phrase is cut.
            ends, start = np.flatnonzero(word == 0) + 1, 0
            while start < len(word):
                stop = int(ends[min(np.searchsorted(ends, start + limit), len(ends) - 1)])
                yield from phrases(hashes[kind[start:stop]], word[start:stop], table, earlier)
                start = stop

    return run


def _counts(code: np.ndarray, words: int, last: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    columns = [code.view(np.int64), np.full(len(code), words, np.int32), last.view(np.int64), count]
    return pa.record_batch(list(map(pa.array, columns)), ["code", "words", "last", "count"])


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``before``, the code of each phrase without its last word, by undoing what ``_scanner`` added for that word."""
    for batch in batches:
        code, last = (batch[name].to_numpy().view(np.uint64) for name in ("code", "last"))
        before = mix64(unmix64(code) - mix64(last * _PLACE[batch["words"].to_numpy()]))
        yield batch.append_column("before", pa.array(before.view(np.int64)))


def _bit_table(counts: DataFrame) -> bytes:
    """The bits of all phrases in ``counts``, compressed; what reaches the driver is bounded by the table's size."""
    at = F.col("code").bitwiseAND((1 << BITS) - 1)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))).alias("bits")
    found, table = counts.groupBy(F.shiftright(at, 6).alias("at")).agg(bits).toArrow(), np.zeros(1 << (BITS - 6), np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return zlib.compress(table, 1)


def frequent_phrases(texts: DataFrame, kind: str, text: str, least: int = 100, longest: int = 5) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times within one ``kind``, with its exact count.

    Returns ``kind`` (null stays null), ``phrase`` (its words joined by spaces), ``words`` (how many) and
    ``count``.  The empty phrase of each kind counts all its words.  A-Z count as a-z.  Phrases don't go
    beyond a full stop, comma, semicolon, colon, exclamation or question mark or a line break; words are
    parted by spaces and tabs.  Overlapping occurrences count.  Null and empty texts hold no words.
    """
    spark, path = texts.sparkSession, scratch_dir(texts.sparkSession, "split-texts")
    # A null kind is told from any text by its first letter.
    named = F.coalesce(F.concat(F.lit("="), F.col(kind).cast("string")), F.lit(""))
    rows = texts.select(named.alias("kind"), F.col(text).alias("text"), (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"))
    rows.mapInArrow(_splitter(TEXT_BYTES), SPLIT).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    split = spark.read.schema(SPLIT).parquet(path)

    counts, stored, tables, step = None, [], [None], 0
    while step < SHARDS or tables[step] is not tables[step - SHARDS]:
        now, before = tables[step], tables[step - SHARDS] if step >= SHARDS else None
        scanner = _scanner(longest, now, before, step < SHARDS, WORDS)
        found = split.where(F.col("shard") == step % SHARDS).select("name", "codes").mapInArrow(scanner, COUNTS).withColumn("since", F.lit(step))
        found = found if counts is None else found.union(counts)
        found = found.groupBy("code", "words", "last").agg(F.sum("count").alias("count"), F.min("since").alias("since"))
        # A phrase that was first seen a cycle ago is complete; if it is rare, it is done with.
        complete = F.col("since") <= step - SHARDS + 1
        stored.append(scratch_dir(spark, "phrase-counts"))
        found.where((F.col("count") >= least) | ~complete | (F.col("words") == 0)).write.parquet(stored[-1])
        counts = spark.read.schema(found.schema).parquet(stored[-1])
        if step:
            delete_scratch(spark, stored[-2])
        table = _bit_table(counts.where((F.col("count") >= least) & F.col("words").between(1, longest - 1)))
        tables.append(now if now and now.value == table else spark.sparkContext.broadcast(table))
        if before and before is not tables[step - SHARDS + 1]:
            before.destroy()  # the counts are stored, so no task needs it again
        step += 1

    frequent = counts.where("count > 0").where((F.col("count") >= least) | (F.col("words") == 0)).select("code", "words", "last", "count")
    frequent = frequent.mapInArrow(_shortened, f"{COUNTS}, before bigint").join(_dictionary(split), "last")
    phrases = _spelled(materialize(frequent, "frequent-phrases"), longest)
    given = F.when(F.col("kind") != "", F.substring("kind", 2, 2**31 - 1)).cast(texts.schema[kind].dataType).alias(kind)
    return phrases.select(given, "phrase", "words", "count")


def _dictionary(split: DataFrame) -> DataFrame:
    """Each word's hash as ``last`` and its ``name``, once, though every portion of text lists its words anew."""
    words = split.where("shard = -1").select(F.col("code").alias("last"), "name").distinct()
    return words.groupBy("last").agg(F.min("name").alias("name"))


def _spelled(frequent: DataFrame, longest: int) -> DataFrame:
    """Put each phrase together from the one before its last word, which is at least as frequent, and that word."""
    level = frequent.where("words = 0").select("code", F.col("name").alias("kind"), F.lit("").alias("phrase"), "words", "count")
    phrases = level
    for size in range(1, longest + 1):
        start = level.select(F.col("code").alias("before"), "kind", F.col("phrase").alias("start"))
        phrase = F.concat("start", F.lit(" " if size > 1 else ""), "name").alias("phrase")
        level = frequent.where(F.col("words") == size).join(start, "before").select("code", "kind", phrase, "words", "count")
        level = materialize(level, "spelled-phrases")
        phrases = phrases.union(level)
    return phrases


def top_phrases(frequent: DataFrame, kind: str, top: int) -> DataFrame:
    """The ``top`` phrases of each kind by how far their words occur together beyond chance.

    ``frequent`` is what ``frequent_phrases`` returns.  A phrase of ``a`` occurrences is cut in two where
    that makes it look least surprising: parts that occur ``l`` and ``r`` times among ``n`` words score
    ``floor(1000 * a * n / (l * r))``.  Of equal scores the first cut counts.  A phrase that only occurs
    within a longer one is left out.  Ties are ordered by ``a``, then by phrase.
    """
    counts = frequent.select(F.coalesce(F.concat(F.lit("="), F.col(kind).cast("string")), F.lit("")).alias("_kind"), F.col(kind).alias("_shown"), "phrase", "words", "count")
    size = F.col("words")
    without = lambda keep: F.substring_index("phrase", " ", keep) if isinstance(keep, int) else F.call_function("substring_index", "phrase", F.lit(" "), keep)
    # A longer phrase can't be more frequent; if it is as frequent, so is each phrase between the two.
    longer = counts.where(size > 2).select("_kind", "count", F.explode(F.array(without(size - 1), without(1 - size))).alias("phrase")).distinct()
    chosen = counts.where(size > 1).join(longer, ["_kind", "phrase", "count"], "left_anti")

    part = lambda name: counts.where(size > 0).select("_kind", F.col("phrase").alias(name), F.col("count").alias(f"{name}_count"))
    cuts = chosen.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", without(F.col("cut"))).withColumn("right", without(F.col("cut") - size))
    cuts = cuts.join(part("left"), ["_kind", "left"]).join(part("right"), ["_kind", "right"])
    cuts = cuts.join(counts.where(size == 0).select("_kind", F.col("count").alias("n")), "_kind")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", whole("count") * whole("n") * 1000, whole("left_count") * whole("right_count"))
    best = F.min(F.struct(score.alias("score"), "cut", F.col("left_count").alias("l"), F.col("right_count").alias("r"), "n", F.col("count").alias("a"))).alias("best")
    scored = cuts.groupBy("_kind", "_shown", "phrase").agg(best).select("_kind", F.col("_shown").alias(kind), "phrase", "best.*")
    # Each part of a kind's phrases sends on its best, so the last ranking sees at most PARTS * top phrases of a kind.
    part_of_kind = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for keys in (["_kind", part_of_kind], ["_kind"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return scored.select(kind, F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
