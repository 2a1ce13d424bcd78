"""Periodic runs of made-up word sequences against brute force."""

import hashlib
import random

import numpy as np
import pytest

from adstar.llm import periodic_runs, queries


def brute_force(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_random_sequences(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([0, 1, 12, 40, 90, 200]))]
        if len(words) > 12:
            start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 3)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 9))):
                words[i] = words[i - period]
        seen = {}
        numbers = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
        assert [tuple(r) for r in periodic_runs.periodic_runs(numbers, least).tolist()] == brute_force(words, least)


def test_transform_gives_exact_convolutions():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, 8), np.uint64)
    product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME), inverse=True)
    want = [[sum(int(x[i]) * int(y[(k - i) % 8]) for i in range(8)) * 8 % periodic_runs.PRIME for k in range(8)] for x, y in zip(a, b)]
    assert product.tolist() == want


def test_digests_of_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TEXT_BYTES", 300)
    chorus = "la la la hey " * 5
    texts = [None, "", " \n\t", "a b c", "x " * 12, "x " * 12, "one two " * 6 + "end", chorus + "and " + chorus, "é ü é ü\x0b" * 40, "w" * 5000 + " v" * 3000]
    texts += ["start " + " ".join(str(i % 97) for i in range(1000)) + " stop"]
    rows = [(i, t, 1, "k") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in queries.periodic_passages(spark.createDataFrame(rows, "doc_id bigint, text string, runs int, found string")).collect()}
    assert len(got) == len(rows)
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        runs = brute_force(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        digest = lambda data: hashlib.sha256(data).hexdigest()
        want = (key, len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2])
        want += digest("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()), digest(b" ".join(kept))
        assert tuple(got[key]) == want
