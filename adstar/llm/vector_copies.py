"""Near-duplicate vectors: Euclidean hashing into buckets, then exact cosines within them.

Every vector is scaled to length 1, projected on random lines, and the lines are cut into steps of
``STEP``.  The steps that a vector falls on, over several lines at once, name its bucket in one table.
Vectors close to each other mostly share steps, so they meet in at least one of several tables.  The
number of lines grows with the logarithm of the vectors, so buckets stay small; the number of tables
follows from ``RECALL``, the share of pairs exactly at the threshold that must meet.  Closer pairs meet
more often.

A pair is judged by its exact cosine, in the first table in which it meets, and counts there alone.  So
links are counted without writing pairs down.  A bucket with many vectors is cut into blocks, and every
two of them are compared in a task of their own; none is cut short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm.components import components
from adstar.llm.text_arrays import mix64
from adstar.operators.joins import HOT_ROWS, HOT_SHARE, lookup
from adstar.session import materialize

STEP = 2.0
RECALL = 0.97
BLOCK = 1024  # vectors of one bucket that are compared at once
ROWS = 1000  # vectors projected at once


def meeting_chance(distance: float) -> float:
    """Chance that two vectors at this distance fall on the same step of a random line."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(count: int, cosine: float) -> tuple[int, int]:
    """Tables, and lines in each, for ``count`` vectors: one unrelated vector a bucket is expected."""
    lines = max(4, math.ceil(math.log(max(count, 2)) / -math.log(meeting_chance(math.sqrt(2)))))
    found = meeting_chance(math.sqrt(max(2 - 2 * cosine, 1e-12))) ** lines
    return max(1, math.ceil(math.log(1 - RECALL) / math.log1p(-min(found, 0.999)))), lines


def unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column at length 1, in double precision: row numbers and a matrix per dimension."""
    sizes = np.diff(column.offsets.to_numpy())
    starts, values = column.offsets.to_numpy()[:-1], column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = values[starts[at][:, None] + np.arange(size)].astype(np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        yield at, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_names(tables: int, lines: int):
    """Column function: the bucket of a vector in each table."""

    def run(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), tables), np.int64)
        for start in range(0, len(column), ROWS):
            for at, rows in unit_rows(column.slice(start, ROWS)):
                rng = np.random.default_rng([rows.shape[1], tables, lines])
                steps = np.floor((rows @ rng.standard_normal((rows.shape[1], tables * lines)) + rng.uniform(0, STEP, tables * lines)) / STEP)
                mixed = steps.astype(np.int64).view(np.uint64) * (rng.integers(0, 2**63, tables * lines, np.uint64) * np.uint64(2) + np.uint64(1))
                out[start + at] = mix64(mixed.reshape(-1, tables, lines).sum(axis=2)).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    return F.arrow_udf(run, "array<bigint>")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the column ``group``, which come one after another, as one batch."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if rest and rest[0]["group"][0].as_py() != groups[a]:
                yield pa.concat_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield pa.concat_batches(rest)


def _parts(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is tied to by links, directly or through others."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        new = np.array([start]) if first[start] < 0 else np.zeros(0, int)
        while len(new):
            first[new] = start
            new = np.flatnonzero(linked[new].any(axis=0) & (first < 0))
    return first


def _linked(group: pa.RecordBatch, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one group with links: their numbers of links to count here, and the first row tied to each."""
    linked = np.zeros((len(group), len(group)), bool)
    for at, rows in unit_rows(group["vector"]):
        linked[np.ix_(at, at)] = rows @ rows.T >= cosine
    np.fill_diagonal(linked, False)
    if not linked.any():
        return np.zeros(len(group), np.int64), np.arange(len(group))
    block = group["block"].to_numpy()
    if group["across"][0].as_py():  # pairs within a block are counted in its own group
        linked &= block[:, None] != block
    parts = _parts(linked)
    for names in group["earlier"].flatten().to_numpy().reshape(len(group), -1).T:
        linked &= names[:, None] != names
    return linked @ group["copies"].to_numpy(), parts


def _by_table(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Part groups of different tables whose hashes happen to be equal."""
    for group in groups:
        table = pc.list_value_length(group["earlier"])
        for t in pc.unique(table):
            yield group.filter(pc.equal(table, t))


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_table(_whole_groups(batches)):
            links, parts = _linked(group, cosine)
            node, tied = group["node"].to_numpy(), np.flatnonzero((links > 0) | (parts != np.arange(len(parts))))
            if len(tied):
                yield pa.record_batch({"node": node[tied], "links": links[tied].astype(np.int64), "tied_to": node[parts[tied]]})

    return run


def near_copies(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``: one row per row of ``vectors``.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest key
    reachable by links) and ``kept`` (whether that is the row's own).  Other columns are ignored.

    Vectors that are null, empty, zero, or hold null or non-finite numbers link with nothing, and neither
    do vectors of different lengths.  Rows without a key link with nothing, have no component and are
    kept.  Rows that repeat a key count as one vector, the least of theirs, and share its result.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    single = rows.where(F.col("id").isNotNull() & finite).groupBy("id").agg(F.min("vector").alias("vector"))
    single = materialize(single.select("id", "vector", F.xxhash64("vector").alias("same1"), F.xxhash64(F.lit(1), "vector").alias("same2")), "vectors")

    # Equal vectors are compared once.
    distinct = single.groupBy("same1", "same2").agg(F.min(F.struct("id", "vector")).alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.select("same1", "same2", "copies", F.col("least.id").alias("node"), F.col("least.vector").alias("vector"))
    tables, lines = table_sizes(single.count(), cosine)
    distinct = materialize(distinct.withColumn("names", bucket_names(tables, lines)("vector")), "distinct-vectors")

    placed = distinct.select("node", F.posexplode("names").alias("table", "name"))
    buckets = placed.groupBy("table", "name").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    buckets = materialize(buckets.withColumn("blocks", F.ceil(F.col("held") / BLOCK).cast("int")), "buckets")
    # At most 1 / HOT_SHARE buckets can pass this limit.
    limit = max(HOT_ROWS, single.count() * tables * HOT_SHARE)
    hot = [r[0] for r in buckets.where(F.col("held") >= limit).select(F.xxhash64("table", "name")).collect()]
    shared = lookup(placed, {"table": "table", "name": "name"}, buckets, ["blocks"], ["node"], hot).where("blocks is not null")

    block = F.pmod(F.xxhash64(F.lit(7), "node"), F.col("blocks")).cast("int").alias("block")
    dealt = shared.join(distinct, "node").select("node", "vector", "copies", "table", "name", "blocks", block, F.slice("names", F.lit(1), F.col("table")).alias("earlier"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("table", "name", F.least("block", "other"), F.greatest("block", "other"))
    # A pair of blocks is one group; a block is compared with itself in the group of its own.
    dealt = dealt.select(group.alias("group"), "node", "vector", "copies", "block", "earlier", "other")
    dealt = dealt.withColumn("across", F.col("block") != F.col("other")).drop("other")
    found = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(cosine), "node bigint, links bigint, tied_to bigint")
    found = materialize(found.withColumn("node", F.col("node").cast(single.schema["id"].dataType)), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("tied_to").alias("b")))
    judged = distinct.select("node", "same1", "same2", "copies").join(links, "node", "left").join(groups, "node", "left")
    judged = judged.select(
        "same1", "same2", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"),
    )
    judged = materialize(judged, "judged-vectors")
    limit = max(HOT_ROWS, single.count() * HOT_SHARE)
    hot = [r[0] for r in judged.where(F.col("copies") >= limit).select(F.xxhash64("same1", "same2")).collect()]
    each = lookup(single.select("id", "same1", "same2"), {"same1": "same1", "same2": "same2"}, judged, ["n_links", "component"], ["id"], hot)
    each = each.select(F.col("id").alias("_id"), "n_links", "component")
    out = rows.select("id").join(each, F.col("id") == F.col("_id"), "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
