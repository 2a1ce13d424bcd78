"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard.

Vectors are spread over shards by a hash.  Each shard holds a hierarchical graph (HNSW) as flat arrays:
the vectors and, per level, a table of neighbour numbers.  Every query searches every shard, and the
shards' best are merged.  Insertion and search walk the graph for many vectors at once, one step of all
their beams at a time.

Inner product isn't a distance, so vectors get one more coordinate that brings all to the same length;
on those, the largest inner product is the nearest neighbour.  Next to a very long vector all others
would look alike, so a shard only holds vectors of similar magnitude.  Equal vectors are indexed once, as
copies would only point at each other.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.session import materialize

LINKS, BUILD_BEAM, SEARCH_BEAM, BATCH = 16, 96, 160, 1024
SHARD_ROWS = 10_000
NONE = -1


class Graph:
    """A navigable small-world graph over vectors of equal length, built in batches."""

    def __init__(self, vectors: np.ndarray, seed: int = 1) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        # Level l holds each vector of level l - 1 with probability 1 / LINKS.
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(LINKS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")  # numbers of the vectors, highest levels first
        self.vectors, levels = self.vectors[self.order], levels[self.order]
        self.sizes = [int((levels >= k).sum()) for k in range(levels.max() + 1)] if n else []
        self.links = [np.full((size, LINKS * (1 if k else 2)), NONE, np.int32) for k, size in enumerate(self.sizes)]
        for level in range(len(self.sizes) - 1, -1, -1):
            self._build(level)

    def _build(self, level: int) -> None:
        """Insert the vectors of a level; those above it are inserted first and serve as entries."""
        size, done = self.sizes[level], 0
        while done < size:
            stop = min(size, max(done * 2, 64), done + BATCH)
            new = self.vectors[done:stop]
            among = new @ new.T
            np.fill_diagonal(among, -np.inf)
            k = min(BUILD_BEAM // 2, stop - done)
            near = np.argpartition(-among, k - 1, axis=1)[:, :k] if k < stop - done else np.tile(np.arange(k), (stop - done, 1))
            ids, scores = near + done, np.take_along_axis(among, near, axis=1)
            if done:
                found, found_scores = self.beams(new, BUILD_BEAM, level, done)
                ids, scores = np.hstack([ids, found]), np.hstack([scores, found_scores])
            self._link(level, np.arange(done, stop), ids, scores)
            done = stop

    def _link(self, level: int, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        table = self.links[level]
        chosen = self._choose(nodes, ids, scores, LINKS)
        table[nodes, : chosen.shape[1]] = chosen
        # Links go both ways; a node with too many keeps the best spread ones.
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target != NONE], target[target != NONE]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(touched), count.max(initial=0)), NONE, np.int32)
        place = np.arange(len(target)) - np.repeat(first, count)
        wide[np.repeat(np.arange(len(touched)), count), place] = source
        for a in range(0, len(touched), BATCH):
            own, all_ids = touched[a : a + BATCH], np.hstack([table[touched[a : a + BATCH]], wide[a : a + BATCH]])
            all_ids = np.sort(all_ids, axis=1)
            all_ids[:, 1:][all_ids[:, 1:] == all_ids[:, :-1]] = NONE
            s = np.einsum("nd,nkd->nk", self.vectors[own], self.vectors[all_ids])
            s[all_ids == NONE] = -np.inf
            picked = self._choose(own, all_ids, s, table.shape[1])
            table[own] = NONE
            table[own, : picked.shape[1]] = picked

    def _choose(self, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours each: first those nearer to the node than to any chosen one, then the nearest."""
        width = min(ids.shape[1], 3 * most)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        ids = np.where(np.isfinite(scores), ids, NONE)
        v = self.vectors[ids]
        among = np.matmul(v, v.transpose(0, 2, 1))
        spread = np.zeros(ids.shape, bool)
        for k in range(width):
            blocked = (spread[:, :k] & (among[:, k, :k] > scores[:, k, None])).any(axis=1)
            spread[:, k] = ~blocked & (ids[:, k] != NONE)
        rank = np.where(ids == NONE, 2, np.where(spread, 0, 1))
        best = np.argsort(rank, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(ids, best, axis=1)

    def beams(self, queries: np.ndarray, beam: int, level: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and inner products of the best ``beam`` vectors found for each query, best first.

        Walks the graph of a level, of which the first ``size`` vectors are linked.  Level by level from
        the top, a narrow beam finds the entries.
        """
        size = self.sizes[level] if size is None else size
        if level + 1 < len(self.sizes):
            entries = self.beams(queries, 8, level + 1)[0]
            entries = np.hstack([entries, np.zeros((len(queries), 1), np.int64)]) if entries.shape[1] == 0 else entries
        else:
            entries = np.tile(np.arange(min(size, 8)), (len(queries), 1))
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for NONE
        row = np.arange(len(queries))[:, None]
        entries = np.where((entries == NONE) | (entries >= size), size, entries)
        seen[row, entries] = True
        seen[:, size] = True
        ids, scores = np.where(entries == size, NONE, entries), np.einsum("nd,nkd->nk", queries, self.vectors[np.minimum(entries, size - 1)])
        scores = np.where(ids == NONE, -np.inf, scores).astype(np.float32)
        fresh = ids != NONE
        table = self.links[level]
        live = np.arange(len(queries))
        out_ids, out_scores = np.full((len(queries), beam), NONE, np.int64), np.full((len(queries), beam), -np.inf, np.float32)
        while len(live):
            # The two best vectors of each beam that were not looked at yet.
            pick = np.argsort(np.where(fresh, -scores, np.inf), axis=1)[:, :2]
            use = np.take_along_axis(fresh, pick, axis=1)
            np.put_along_axis(fresh, pick, False, axis=1)
            at = np.where(use, np.take_along_axis(ids, pick, axis=1), 0)
            near = np.where(use[:, :, None], table[at], NONE).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
            near = np.where((near == NONE) | (near >= size), size, near)
            known = seen[live[:, None], near]
            seen[live[:, None], near] = True
            value = np.einsum("nd,nkd->nk", queries[live], self.vectors[np.minimum(near, size - 1)])
            value[known] = -np.inf
            ids = np.hstack([ids, np.where(known, NONE, near)])
            scores, fresh = np.hstack([scores, value]), np.hstack([fresh, ~known])
            if ids.shape[1] > beam:
                top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
                ids, scores, fresh = (np.take_along_axis(x, top, axis=1) for x in (ids, scores, fresh))
            over = ~fresh.any(axis=1)
            if over.any():
                out_ids[live[over], : ids.shape[1]], out_scores[live[over], : ids.shape[1]] = ids[over], scores[over]
                live, ids, scores, fresh = live[~over], ids[~over], scores[~over], fresh[~over]
        order = np.argsort(-out_scores, axis=1, kind="stable")
        return np.take_along_axis(out_ids, order, axis=1), np.take_along_axis(out_scores, order, axis=1)

    def search(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Numbers of up to ``count`` nearest vectors for each query, in the order they were given; else -1."""
        parts = [self.beams(queries[a : a + BATCH], max(SEARCH_BEAM, 2 * count))[0][:, :count] for a in range(0, len(queries), BATCH)]
        ids = np.vstack(parts) if parts else np.zeros((0, count), np.int64)
        return np.where(ids == NONE, NONE, self.order[ids])

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, order=self.order, sizes=np.array(self.sizes), **{f"links{k}": t for k, t in enumerate(self.links)})
        return out.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> Graph:
        graph, stored = cls.__new__(cls), np.load(io.BytesIO(packed))
        graph.vectors, graph.order, graph.sizes = stored["vectors"], stored["order"], stored["sizes"].tolist()
        graph.links = [stored[f"links{k}"] for k in range(len(graph.sizes))]
        return graph


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("first")
    vectors = np.stack(rows["v"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max()
    vectors /= np.sqrt((vectors**2).sum(axis=1).max()) * (1 + 1e-9)
    rest = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))
    graph = Graph(np.column_stack([vectors, rest])).pack()
    return rows[["width", "band", "shard"]].head(1).assign(ids=[rows["first"].tolist()], graph=[graph])


def _search_shards(count: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                graph, ids = Graph.unpack(row["graph"]), np.asarray(row["ids"])
                queries = np.stack(row["queries"]).astype(np.float64)
                queries /= np.abs(queries).max(axis=1, keepdims=True)  # the order of its neighbours stays
                queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
                found = graph.search(queries, count)
                at, hit = np.nonzero(found != NONE)
                yield pd.DataFrame({"query_id": np.asarray(row["query_ids"])[at], "first": ids[found[at, hit]]})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id``, ``rank``, ``key``, ``score``.

    Both tables hold ``key`` and ``vector``; a query doesn't find the row of its own key.  ``score`` is
    the inner product in double precision, ties go to the smaller key.  With no more than ``count``
    candidates, all are returned.  Null keys and vectors that are null, zero, or hold null or
    non-finite components take no part.  A query finds vectors with as many components as its own.
    """
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)

    def clean(table: DataFrame) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(sound & F.col("id").isNotNull())

    dot = F.aggregate(F.zip_with("v", "q", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    rows, asked = clean(vectors), clean(queries)
    # Equal vectors are one entry.  A query can use only the first count + 1 copies, its own among them.
    firsts = rows.groupBy("v").agg(F.min("id").alias("first"))
    # A band spans two orders of magnitude, and vectors of length 1 are in the middle of theirs.
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    band = F.round(F.log10(F.greatest(F.least(squares, F.lit(1e308)), F.lit(1e-307))) / 4).cast("int")
    firsts = materialize(firsts.select("v", "first", F.size("v").alias("width"), band.alias("band")), "vectors")
    bands = firsts.groupBy("width", "band").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    bands = materialize(bands, "vector-bands")
    placed = firsts.join(bands, ["width", "band"]).withColumn("shard", F.pmod(F.xxhash64(F.lit(5), "first"), "shards").cast("int"))
    place = ["width", "band", "shard"]
    index = placed.groupBy(*place).applyInPandas(_index_shard, "width int, band int, shard int, ids array<bigint>, graph binary")
    index = materialize(index, "vector-index")

    # Every block of queries meets every shard of vectors with as many components.
    block = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(max(1, math.ceil(asked.count() / (4 * BATCH)))))
    blocks = asked.groupBy(F.size("v").alias("width"), block.alias("block"))
    blocks = blocks.agg(F.collect_list("id").alias("query_ids"), F.collect_list("v").alias("queries")).join(bands, "width")
    blocks = blocks.select("width", "band", "query_ids", "queries", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    found = blocks.join(index, place).select("query_ids", "queries", "ids", "graph").mapInPandas(_search_shards(count + 1), "query_id bigint, first bigint")

    exact = found.join(firsts.select("first", "v"), "first").join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id").select("query_id", "first", dot.alias("score"))
    best = exact.withColumn("_n", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "first"))).where(F.col("_n") <= count + 1)
    ranked = Window.partitionBy("first").orderBy("id")
    copies = rows.join(firsts.select("first", "v"), "v").select("first", "id").withColumn("_c", F.row_number().over(ranked)).where(F.col("_c") <= count + 1)
    out = best.join(copies.select("first", "id"), "first").where("id <> query_id")
    out = out.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count)
    return out.select("query_id", "rank", F.col("id").alias(key), "score")
