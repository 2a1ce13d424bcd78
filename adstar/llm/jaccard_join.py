"""Exact Jaccard join of word-shingle sets by partitions of the shingle universe.

Two sets that are alike enough differ in at most ``H`` shingles.  Hashing all shingles to ``H + 1``
segments leaves some segment on which both sets agree, and, going round the segments as a ring, some
agreeing segment whose neighbour differs in one shingle at most.  So equal segments find every pair:

- sets are taken by size band, as ``H`` depends on size; alike sets are in the same band or the next;
- each set is indexed under the hash of each segment;
- a segment with few shingles is shared by many unrelated sets.  Where the expected number of those
  outweighs the cost, the set is indexed under that segment together with the one-deletion
  neighbourhood of the next segment instead.  The choice depends on the segment's content, the band
  and corpus counts alone, never on the set's own size, so both sets of a pair make the same one.

Pairs found this way are verified on the whole sets.  Equal sets are joined first and go on as one.
Within a key, each set is compared with one of them, not with all others: the smallest, or under a key
so common that its sets are spread over tasks, one known to all of these.  What then still hangs apart
is compared by parity bitmaps first: two sets differ in at least as many shingles as their bitmaps
differ in bits, so most pairs are ruled out inside the join, and none that links.  Components are exact.

Large sets overflow these bitmaps, so pairs of them are compared by bitmaps that grow with the set before
any whole set is moved.  Keys are dealt into parts that are looked at one after another, to save disk space.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.components import components
from adstar.llm.shingles import shingle_sets
from adstar.llm.text_arrays import mix64, pieces
from adstar.session import delete_scratch, materialize, scratch_dir, shuffles_freed

#: Probability that two shingles of unrelated texts are the same, for the cost of short segments.
SAME_SHINGLE = 0.02
#: Sets that may share a key by chance for each key that it would take to tell them apart.
KEY_COST = 20.0
#: Bits of a parity bitmap.
PARITY_BITS = 1024
#: Common keys are looked for in one of so many sets.
LOOKED_AT = 256
#: A key is common if it has this many of the sets looked at, and this share of them.
COMMON_SETS, COMMON_SHARE = 20, 0.001
#: Tasks over which the sets under a common key are spread.
SPREAD = 256


class Bands:
    """Size bands for a threshold in percent, and the number of segments of each."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.step = math.log(100 / percent) * (1 + 1e-9) + 1e-12

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / self.step).astype(np.int64)

    def largest(self, band: np.ndarray) -> np.ndarray:
        """Size of the largest sets of a band."""
        return np.floor(np.exp((band + 1) * self.step) + 1e-6)

    def segments(self, band: np.ndarray) -> np.ndarray:
        """One more than the most shingles in which two linked sets of up to this band can differ."""
        return np.floor(2 * self.largest(band) * (100 - self.percent) / (100 + self.percent) + 1e-9).astype(np.int64) + 1


def index_keys(hashes: np.ndarray, bounds: np.ndarray, bands: Bands, sets: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each set is indexed, back to back, and the ``len + 1`` bounds of each set's keys."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    all_keys, all_owners = [], []
    for shift in (0, 1):  # the set's own band, and the next, where it meets larger sets
        band = bands.of(sizes) + shift
        count = np.where(sizes > 0, bands.segments(band), 0)
        count[count < 2] = 0  # so small that linked sets are equal
        first = np.concatenate([[0], np.cumsum(count)])
        used = count[owner] > 0
        value, of = mix64(hashes[used]), owner[used]
        segment = ((value >> np.uint64(33)) % np.maximum(count[of], 1).astype(np.uint64)).astype(np.int64) + first[of]
        content, filled = np.zeros(first[-1], np.uint64), np.bincount(segment, minlength=first[-1])
        np.add.at(content, segment, value)
        whose = np.repeat(np.arange(len(sizes)), count)
        place = np.arange(first[-1]) - first[whose]
        key = mix64(content ^ mix64((band[whose] * (1 << 32) + place + 1).astype(np.uint64)))
        # Cost of a plain key: sets expected to share it by chance.  Cost of the neighbourhood: its keys.
        mean = (bands.largest(band) / np.maximum(count, 1))[whose]
        chance = sets * np.exp(-mean) * (mean * SAME_SHINGLE) ** np.minimum(filled, 20)
        after = np.where(place + 1 < count[whose], np.arange(first[-1]) + 1, first[whose])
        near = chance > KEY_COST * (mean + 1)
        all_keys.append(key[~near])
        all_owners.append(whose[~near])
        if near.any():
            ring = np.flatnonzero(near)
            before = np.full(first[-1], -1)
            before[after[ring]] = ring
            all_keys.append(mix64(key[ring] + mix64(content[after[ring]])))
            all_owners.append(whose[ring])
            hit = before[segment] >= 0
            at = before[segment[hit]]
            all_keys.append(mix64(key[at] + mix64(content[segment[hit]] - value[hit])))
            all_owners.append(whose[at])
    keys, owners = np.concatenate(all_keys), np.concatenate(all_owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))])


def parity_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, the parity of how many of its shingles fall on each bit, as rows of 64-bit integers."""
    sets = len(bounds) - 1
    at = np.repeat(np.arange(sets) * PARITY_BITS, np.diff(bounds)) + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(at, minlength=sets * PARITY_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(sets, -1)


def wide_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """Parity bitmaps of at least one bit for each shingle, for sets that are too large for ``parity_bitmaps``."""
    n, out = np.diff(bounds), []
    for i in range(len(n)):
        if n[i] <= PARITY_BITS:
            out.append(None)
            continue
        width = 1 << int(n[i] - 1).bit_length()
        at = (hashes[bounds[i] : bounds[i + 1]] % np.uint64(width)).astype(np.int64)
        out.append(np.packbits(np.bincount(at, minlength=width).astype(np.uint8) & 1).tobytes())
    return out


def _differences(one: bytes, other: bytes) -> int:
    """In how many bits two bitmaps differ; a wider one is folded to the width of the other."""
    x, y = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _may_link(percent: int) -> Column:
    """False for pairs whose bitmaps (``bits``, ``bits2``) show too many differences for their sizes."""
    differ = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits2", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    return differ * (100 + percent) <= (F.col("n") + F.col("n2")) * (100 - percent)


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the wide bitmaps of large sets don't rule out."""

    @F.arrow_udf("bigint")
    def differ(one: pa.Array, other: pa.Array) -> pa.Array:
        both = zip(one.to_pylist(), other.to_pylist(), strict=True)
        return pa.array([0 if x is None or y is None else _differences(x, y) for x, y in both], pa.int64())

    of = lambda end: sets.select(F.col("node").alias(end), F.col("n").alias(f"n{end}"), F.col("wide").alias(f"wide{end}"))
    found = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("differ", differ("widea", "wideb"))
    return materialize(found.where(F.col("differ") * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)).select("a", "b"), "pairs")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _join(parts: list, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def set_summaries(text: str | Column, size: int) -> Column:
    """Column function: ``n`` (distinct shingles), ``same`` (equal for equal sets), ``bits`` and ``wide`` (parity bitmaps)."""

    @F.arrow_udf("n bigint, same binary, bits array<bigint>, wide binary")
    def summaries(texts: pa.Array) -> pa.Array:
        counts, same, bits, wide = [], [], [], []
        for _, part in pieces(texts):
            hashes, bounds = shingle_sets(part, size)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            ids = np.zeros((len(n), 2), np.uint64)
            if len(full):
                ids[full, 0] = np.add.reduceat(hashes, bounds[full])
                ids[full, 1] = np.add.reduceat(mix64(hashes + np.uint64(1)), bounds[full])
            counts.append(pa.array(n.astype(np.int64)))
            same.append(pa.array([i.tobytes() if k else None for i, k in zip(ids, n, strict=True)], pa.binary()))
            maps = parity_bitmaps(hashes, bounds)
            bits.append(_lists(maps.ravel(), np.arange(len(n) + 1) * maps.shape[1]))
            wide.append(pa.array(wide_bitmaps(hashes, bounds), pa.binary()))
        columns = [_join(counts, pa.int64()), _join(same, pa.binary()), _join(bits, pa.list_(pa.int64())), _join(wide, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n", "same", "bits", "wide"])

    return summaries(text)


def set_keys(text: str | Column, size: int, percent: int, sets: float, part: int = 0, parts: int = 1) -> Column:
    """Column function: the keys under which sets that may link meet, or one of several ``parts`` of them."""
    bands = Bands(percent)

    def chosen(texts: pa.Array) -> pa.ListArray:
        keys, bounds = index_keys(*shingle_sets(texts, size), bands, sets)
        kept = keys % np.uint64(parts) == part
        return _lists(keys[kept], np.concatenate([[0], np.cumsum(kept)])[bounds])

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        return _join([chosen(portion) for _, portion in pieces(texts)], pa.list_(pa.int64()))

    return keys(text)


def shingle_hashes(text: str | Column, size: int) -> Column:
    """Column function: the distinct shingle hashes of each text."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _join([_lists(*shingle_sets(part, size)) for _, part in pieces(texts)], pa.list_(pa.int64()))

    return hashes(text)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are alike enough; ``texts`` has a ``node`` and ``text`` for each end."""
    spark, path = pairs.sparkSession, scratch_dir(pairs.sparkSession, "pair-sets")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts.join(ends, "node", "left_semi").select("node", shingle_hashes("text", size).alias("s")).write.parquet(path)
    sets = spark.read.parquet(path)
    left, right = sets.select(F.col("node").alias("a"), F.col("s").alias("sa")), sets.select(F.col("node").alias("b"), F.col("s").alias("sb"))
    shared, total = F.size(F.array_intersect("sa", "sb")), F.size("sa") + F.size("sb")
    alike = pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (total - shared))
    links = materialize(alike.select("a", "b"), "links")
    delete_scratch(spark, path)
    return links


def _common_keys(firsts: DataFrame, keys: Column, rows: int) -> DataFrame:
    """Keys ``k`` that a large family of sets shares, each with one of its sets as ``head``.

    There are at most ``1 / COMMON_SHARE`` times as many as an average set has keys, whatever the input's size.
    """
    some = firsts.where(F.pmod(F.xxhash64("node"), F.lit(LOOKED_AT)) == 0).select("node", F.explode(keys).alias("k"))
    counted = some.groupBy("k").agg(F.min("node").alias("head"), F.count("*").alias("sets"))
    return materialize(counted.where(F.col("sets") >= max(COMMON_SETS, COMMON_SHARE * rows / LOOKED_AT)).select("k", "head"), "common-keys")


def _shared_keys(firsts: DataFrame, keys: Column, common: DataFrame) -> DataFrame:
    """Keys ``k`` under which several sets meet: each set as ``b``, with the one to compare it with as ``a``."""
    entries = firsts.select("node", F.explode(keys).alias("k")).join(F.broadcast(common), "k", "left")
    entries = entries.withColumn("part", F.when(F.col("head").isNotNull(), F.pmod(F.xxhash64("node"), F.lit(SPREAD))))
    under = Window.partitionBy("k", "part")
    least, most = F.min("node").over(under), F.max("node").over(under)
    shared = entries.select("k", F.coalesce("head", least).alias("a"), F.col("node").alias("b"), (F.col("head").isNotNull() | (least < most)).alias("met"))
    return materialize(shared.where("met").select("k", "a", "b"), "shared-keys")


def _linked_sets(documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Summaries of all sets, the first of each kind of equal sets, and the components of those that link."""
    spark = documents.sparkSession
    rows = max(1, documents.count())
    found = documents.select("node", set_summaries("text", size).alias("i"))
    sets = materialize(found.select("node", "i.*"), "shingle-sets")
    equal = sets.where("same is not null and node is not null").groupBy("same").agg(F.min("node").alias("first"), F.count("*").alias("copies"))
    # Keys are many times the summaries, so they are made only now, and for one set of each kind.
    path = scratch_dir(spark, "first-texts")
    documents.join(equal.select(F.col("first").alias("node")), "node", "left_semi").write.parquet(path)
    firsts = spark.read.parquet(path)
    common = _common_keys(firsts, set_keys("text", size, percent, float(rows)), rows)
    # The less alike linked sets may be, the more keys they need.
    parts = max(1, (100 - percent) // 10)
    met = reduce(DataFrame.union, [_shared_keys(firsts, set_keys("text", size, percent, float(rows), i, parts), common) for i in range(parts)])

    # Each set against one under the same key; then whatever these links leave apart, in full.
    maps = sets.select(F.col("node").alias("b"), "n", "bits")
    others = sets.select(F.col("node").alias("a"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
    stars = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(maps, "b").join(others, "a").where(_may_link(percent))
    stars = materialize(stars.select("a", "b"), "pairs")
    links = _verified(_promising(stars, sets, percent), firsts, size, percent)
    joined = components(links)
    placed = met.select("k", "b").join(joined, F.col("b") == F.col("node"), "left").select("k", "b", F.coalesce("component", "b").alias("c"))
    split = placed.groupBy("k").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("k")
    split_sets = placed.join(split, "k").join(maps, "b")
    apart = materialize(split_sets, "apart")
    other = apart.select("k", F.col("b").alias("b2"), F.col("c").alias("c2"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
    met_again = apart.join(other, (apart["k"] == other["k"]) & (F.col("c") < F.col("c2")) & _may_link(percent))
    rest = met_again.select(F.least("b", "b2").alias("a"), F.greatest("b", "b2").alias("b")).distinct()
    rest = _promising(materialize(rest.join(stars, ["a", "b"], "left_anti"), "pairs"), sets, percent)
    if not rest.isEmpty():
        more = _verified(rest, firsts, size, percent)
        if not more.isEmpty():
            joined = components(links.union(more))
    delete_scratch(spark, path)
    return sets, equal, joined


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable over links) of every document.

    Two documents link when the Jaccard similarity of their word-shingle sets is ``percent`` hundredths
    or more.  Texts shorter than a shingle count as one shingle.  A null text or one without words has
    no shingles and links with nothing, its component is its own key.  ``key`` must be a number without
    repeats; a null key stays alone, with a null component.
    """
    with shuffles_freed(documents.sparkSession):
        sets, equal, joined = _linked_sets(documents.select(F.col(key).alias("node"), F.col(text).alias("text")), size, percent)
    classes = equal.join(joined, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("component"))
    # Only copies and linked sets need their class looked up; all others stand for themselves.
    known = classes.join(equal.select("same", "first", "copies"), "same").where("copies > 1 or component <> first").select("same", "component")
    out = sets.select("node", "n", "same").join(known, "same", "left")
    return out.select(F.col("node").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
