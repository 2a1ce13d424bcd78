"""Near copies of made-up vectors against brute force."""

import math

import numpy as np
import pytest

from adstar.llm import vector_copies

SCHEMA = "vec_id bigint, embedding array<float>, node string, links int, id int"


def made_up_vectors():
    """Families of near copies, exact copies, and odd rows; the last columns clash with inner names."""
    rng = np.random.default_rng(5)
    rows = []
    for size, noise in ((60, 0.004), (30, 0.02), (25, 0.04), (1, 0), (1, 0)):
        centre = rng.standard_normal(32)
        centre /= np.linalg.norm(centre)
        rows += [(centre + noise * rng.standard_normal(32)).tolist() for _ in range(size)]
    rows += [rng.standard_normal(32).tolist() for _ in range(60)]
    rows += [rows[3]] * 20 + [[5 * x for x in rows[100]]]
    rows += [None, [], [0.0] * 32, [math.nan] * 32, [None] + rows[3][1:], [math.inf] + rows[3][1:], [1.0, 2.0], [1.0, 2.0], [1e-30] * 32, [1e-30] * 32]
    return [(int(i), v, "n", 1, 2) for i, v in zip(rng.permutation(len(rows)) * 3, rows)]


def brute_force(rows, cosine):
    ok = {k: np.array(v, np.float32).astype(float) for k, v, *_ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {k: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for k, v in ok.items()}
    links = {k: {j for j in unit if j != k and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= cosine} for k in unit}
    out = {}
    for k in sorted(r[0] for r in rows):
        if k not in out:
            new = [k]
            while new:
                node = new.pop()
                out[node] = (len(links.get(node, ())), k, node == k)
                new += [j for j in links.get(node, ()) if j not in out]
    return out


@pytest.mark.parametrize("block", [1024, 7])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    monkeypatch.setattr(vector_copies, "RECALL", 1 - 1e-9)  # so that no pair is missed by chance
    rows = made_up_vectors()
    got = vector_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows, 0.95) and len(got) == len(rows)


def test_rows_without_a_key_repeated_keys_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in vector_copies.near_copies(vectors).collect())
    assert got == [(0, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True)]
    assert vector_copies.near_copies(vectors.limit(0)).collect() == []
