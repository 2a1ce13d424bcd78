"""Phrase counts and scores of made-up texts against brute force."""

import collections
import random
import re

import pytest

from adstar.llm import phrases


def made_up_texts():
    rng = random.Random(4)
    stock = ["New York", "of the", "one two three four five six", "a a a a", "é ü", "to be, or not to be"]
    texts = []
    for i in range(240):
        words = [rng.choice([rng.choice(stock), rng.choice("abcdefgh"), rng.choice(".,;:!?") + " ", "\t", "\r\n"]) for _ in range(rng.choice([0, 3, 40]))]
        texts.append((i, " ".join(words), ["en", "fr", None][i % 3], 1, "x"))
    return texts + [(900, None, "en", 1, "x"), (901, "", "de", 1, "x"), (902, "of the " * 3000, "en", 1, "x")]


def brute_force(rows, least):
    counts = collections.defaultdict(collections.Counter)
    for _, text, kind, *_ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[kind][""] += len(words)
            counts[kind].update(" ".join(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    return {k: {p: a for p, a in c.items() if a >= least or not p} for k, c in counts.items()}


def brute_force_top(counts, top):
    out = []
    for kind, f in counts.items():
        scored = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            if len(words) < 2 or any(f" {phrase} " in f" {q} " and q != phrase and b >= a for q, b in f.items()):
                continue
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * f[""] // (f[x] * f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), l, r))
        out += [(kind, i, p.decode(), -a, l, r, f[""], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("portion, bits", [(1 << 19, 27), (50, 6)])
def test_counts_and_scores(spark, monkeypatch, portion, bits):
    monkeypatch.setattr(phrases, "TEXT_BYTES", 8 * portion)
    monkeypatch.setattr(phrases, "WORDS", portion)
    monkeypatch.setattr(phrases, "BITS", bits)  # a table too small for its phrases changes no result
    rows = made_up_texts()
    texts = spark.createDataFrame(rows, "doc_id int, text string, lang string, words int, code string").repartition(6)
    frequent = phrases.frequent_phrases(texts, "lang", "text", least=20)
    want = brute_force(rows, 20)
    assert {(r.lang, r.phrase): r["count"] for r in frequent.collect()} == {(k, p): a for k, c in want.items() for p, a in c.items() if a}
    assert sorted(map(tuple, phrases.top_phrases(frequent, "lang", top=15).collect()), key=str) == brute_force_top(want, 15)


def test_empty_table(spark):
    frequent = phrases.frequent_phrases(spark.createDataFrame([], "lang string, text string"), "lang", "text")
    assert phrases.top_phrases(frequent, "lang", 10).collect() == []


def test_a_word_listed_by_many_portions_is_in_the_dictionary_once(spark):
    listed = [(-1, "tea", None, 5), (-1, "tea", None, 5), (-1, "cup", None, 7), (0, "=en", b"", None), (-1, "tea", None, 5)]
    assert sorted(map(tuple, phrases._dictionary(spark.createDataFrame(listed, phrases.SPLIT)).collect())) == [(5, "tea"), (7, "cup")]
