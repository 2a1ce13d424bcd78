"""Parts of the corpus operators that only matter for very large or very long inputs; all texts are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstar.llm import jaccard_join, language, mixing, samples, toxicity


def test_blocks_of_a_source_of_1e14_words(spark):
    size, blocks = 10**14 + 7, math.ceil((10**14 + 7) / mixing.BLOCK_WORDS)
    at = [0, 1, 8191, 8192, 10**13 + 3, size - 1]
    rows = spark.createDataFrame([(w, size, blocks) for w in at], "word bigint, source_size bigint, _blocks bigint")
    rows = rows.withColumn("block", mixing._block_of(F.col("word"))).withColumn("start", mixing._block_start(F.col("block"))).withColumn("next", mixing._block_start(F.col("block") + 1))
    got = rows.collect()
    assert [(r.block, r.start) for r in got] == [(b := ((w + 1) * blocks - 1) // size, b * size // blocks) for w in at]
    assert all(r.start <= r.word < r.next for r in got)


@pytest.mark.parametrize("weigh, seed", [((5.0, 2.0, 1.0), 1), ((1.0, 1.0, 8.0), 2)])
def test_targets_equal_a_redistribution_loop(spark, weigh, seed):
    rng = random.Random(seed)
    size = {f"s{i}": rng.choice([0, 3, 50, 900, 20_000]) for i in range(9)}
    weight = {s: weigh[i % 3] for i, s in enumerate(size)}
    target, open_ = dict.fromkeys(size, 0.0), set(size)
    while open_:
        rest = sum(size.values()) - sum(t for s, t in target.items() if s not in open_)
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * size[s]}
        target.update({s: 3.0 * size[s] for s in over} if over else share)
        open_ = open_ - over if over else set()
    frame = spark.createDataFrame([(s, size[s], weight[s]) for s in size], "source string, source_size bigint, weight double")
    assert {r.source: r.target for r in mixing.fair_targets(frame).collect()} == pytest.approx(target)


def test_clauses_count_to_their_end():
    model = toxicity.ToxicityModel({"idiot": 1.0, "scum": 2.0})
    rng = random.Random(3)
    for filler in (2, 200, 5000):
        quoted, plain = (f"{start} {'tree ' * filler}you are an idiot" for start in ("He said that", "He thinks that"))
        assert model.features(quoted)[1] == pytest.approx(math.log1p(1.0)) and model.features(plain)[1] == pytest.approx(math.log1p(2.0))
    words = ["you", "idiot", "scum", "not", "but", "said", "will", "kill", "tree", ".", "?", "\n"]
    for _ in range(300):
        text = " ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 300])))
        clauses = [toxicity.WORD.findall(c) for c in toxicity.CLAUSE_END.split(text)]
        total = sum(toxicity.clause_score(c, [model.weight(w) for w in c]) for c in clauses)
        assert model.features(text)[1] == pytest.approx(math.log1p(total))


def test_samples_stay_bounded(spark, monkeypatch):
    rows = spark.range(20_000).select("id", F.lit("some words").alias("text"), F.lit("en").alias("lang"))
    hashed = F.xxhash64(F.lit(11), "id")
    kept = samples.least_hashes(rows, hashed, 500)
    assert 500 < kept.count() < 1500
    assert kept.orderBy(hashed).limit(500).collect() == rows.orderBy(hashed).limit(500).collect()
    assert samples.least_hashes(rows, hashed, 10_000).count() == 20_000
    taken = []
    monkeypatch.setattr(language, "fit", lambda texts, names: taken.append(len(texts)))
    language.fit_sample(rows, "text", "lang", "id", rows=300)
    assert taken == [300]


def test_large_unrelated_sets_are_told_apart_by_their_bitmaps():
    random = np.random.default_rng(1)
    shingles = lambda n: np.unique(random.integers(0, 2**63, n).astype(np.uint64))
    one, other = shingles(4000), shingles(4200)
    near = np.union1d(one[:-150], shingles(300))  # wider than ``one``: its bitmap is folded
    hashes, bounds = np.concatenate([one, other, near]), np.cumsum([0, len(one), len(other), len(near)])
    first, second, third = jaccard_join.wide_bitmaps(hashes, bounds)
    most = (len(one) + len(other)) * 20 / 180  # differences of sets that are 80% alike
    assert jaccard_join._differences(first, second) > most
    assert jaccard_join._differences(first, third) <= len(np.setxor1d(one, near)) < most
