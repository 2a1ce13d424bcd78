"""Corpus operators against brute force, round trips and held-out rows; all texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adstar.llm import fingerprints, jaccard_join, language, mixing, neighbours, piece_sampling, queries, repeated_text, token_files, toxicity, url_lists
from adstar.llm.huffman import Codebook, code_lengths, decode
from adstar.llm.suffix_sort import suffix_classes
from adstar.session import scratch_dir

DOCUMENTS = "doc_id bigint, text string, source string, n int, key string"


def made_up_documents(seed=3):
    """Texts with exact and near copies, shared passages, and odd rows; n and key clash with inner names."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [[word() for _ in range(rng.choice([2, 9, 30, 200]))] for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base[:18]:
        copy = list(b)
        copy[rng.randrange(len(copy))] = word()
        texts += [" ".join(copy), "Intro " + " ".join(b[len(b) // 3:])]
    texts += [texts[3], texts[3].upper(), "ab " * 150, "ab " * 150, None, "", " \n", "x", "x" * 5000]
    return [(7 * i, t, ["a", "b", None][i % 3], i, "k") for i, t in enumerate(texts)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size, percent, common", [(3, 90, False), (5, 80, False), (5, 80, True)])
def test_near_duplicate_classes(spark, monkeypatch, size, percent, common):
    if common:  # treat every shared key as one of a large family
        monkeypatch.setattr(jaccard_join, "LOOKED_AT", 1)
        monkeypatch.setattr(jaccard_join, "COMMON_SETS", 2)
    rows = made_up_documents()
    sets, part = {r[0]: shingles(r[1], size) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), size=size, percent=percent).collect()}
    assert got == {k: (len(sets[k]), part[k]) for k in sets}


@pytest.mark.parametrize("sets", [2e4, 4e5, 2e6, 2e7])
@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_of_unequal_size_share_a_key(percent, sets):
    rng, bands, parts = np.random.default_rng(6), jaccard_join.Bands(percent), []
    for small in [*range(4, 40), 90, 200]:
        for large in range(small + 1, 100 * small // percent + 1):
            for _ in range(150):
                whole = rng.integers(0, 2**64, large, np.uint64)
                parts += [np.sort(whole[:small]), np.sort(whole)]
    keys, bounds = jaccard_join.index_keys(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), bands, sets)
    found = [set(keys[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    assert len(found) > 1000 and not [len(p) for p, a, b in zip(parts[::2], found[::2], found[1::2]) if not a & b]


def test_repeated_passages(spark):
    rows, seen, want = made_up_documents(), set(), {}
    for key, text, *_ in rows:
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    frame = spark.createDataFrame([*rows, (None, "z" * 300, None, 0, "")], DOCUMENTS)
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(frame, carry=["n", "key"]).collect()}
    assert got == want | {None: b"z" * 300}


def test_near_copies_go_and_documents_without_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (3, "another text"), (4, None), (None, "a text without an id"), (None, text)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [r for r in rows if r[0] != 2]))


def test_only_characters_split_by_a_cut_go(spark):
    # Made up for the test: U+FFFD stands for decoding faults; é and ũ share their last byte, 日 and 旦 their first two.
    shared = "".join(chr(97 + i * i % 23) for i in range(120))
    rows = [(1, f"é{shared}日"), (2, f"fault \ufffd è{shared}旦 \ufffd"), (3, "clean \ufffd\ufffd text"), (4, f"a ũ{shared}!"), (None, "\ufffd")]
    frame = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_passages(spark, frame, "").collect()}
    want = dict(rows) | {2: "fault \ufffd è \ufffd", 4: "a !"}
    assert got == {k: (t, len(t)) for k, t in want.items()}


def test_suffix_classes_sort_and_match():
    text = np.frombuffer(b"abcabcabdabcabcabd" * 20 + b"q" * 64, np.uint8)
    starts = np.arange(len(text) - 40)
    order, same = suffix_classes(text, starts, 40)
    cut = [text[s : s + 40].tobytes() for s in starts]
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: (cut[i], i))
    assert same.tolist() == [False] + [cut[a] == cut[b] for a, b in zip(order, order[1:])]


def test_mix_meets_targets(spark):
    rows = [(i, s, 1 + i % 50) for s, n in (("a", 900), ("b", 300), (None, 30)) for i in range(len(s or "c") * 1000, len(s or "c") * 1000 + n)]
    rows = [(1000 * k + i, s, w) for k, (i, s, w) in enumerate(rows)] + [(-1, "a", 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("target", F.lit(0))
    sources = frame.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.when(F.col("source") == "a", 1.0).otherwise(4.0))
    targets = mixing.fair_targets(sources)
    got = mixing.mix(frame, targets).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r["size"] for r in got)
    total = sum(r[2] for r in rows)
    assert abs(sum({r.source: r.target for r in got}.values()) - total) < 1e-6 * total
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.02 * own[0].target
    again = mixing.mix(frame.repartition(7), targets).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    assert mixing.mix(frame.limit(0), targets.limit(0)).count() == 0


def test_url_lists_judge_by_fetch_time(spark):
    changes = [("l", "bad.example", True, "2024-01-10", True), ("l", "bad.example", True, "2024-02-10", False), ("l", "bad.example", True, "2024-03-10", True),
               ("ok", "bad.example/shop", False, "2024-01-20", True), ("l", None, True, "2024-01-01", True),
               ("l", "Case.example/Shop", True, "2024-01-01", True), ("l", "case.Example/Shop", True, "2024-02-01", False)]
    changes = spark.createDataFrame(changes, "list_name string, pattern string, blocks boolean, at string, active boolean").withColumn("changed_at", F.col("at").cast("timestamp"))
    pages = [(1, "http://www.BAD.example/x?q=1", "2024-01-09", None), (2, "http://www.BAD.example/x", "2024-01-10", "bad.example"), (3, "https://bad.example:80/shop/1", "2024-01-25", "ok"),
             (4, "https://bad.example/shopping", "2024-01-25", "bad.example"), (5, "//bad.example", "2024-02-10", None), (6, "//bad.example", "2025-01-01", "bad.example"),
             (6, "//bad.example", "2025-01-01", "bad.example"), (7, None, "2024-01-25", None), (8, "notbad.example", "2024-01-25", None), (9, "http://notbad.example/", "2024-01-25", None), (10, "http://bad.example", None, None),
             (11, "http://case.example/Shop/1", "2024-01-25", "case.example/Shop"), (12, "http://case.example/shop/1", "2024-01-25", None), (13, "http://case.example/Shop/1", "2024-02-25", None)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, t string, pattern string").withColumn("fetched_at", F.col("t").cast("timestamp"))
    got = url_lists.judge_captures(frame, changes).collect()
    assert len(got) == len(pages)
    want = {p[0]: p[3] for p in pages}
    assert all(r.blocked == (want[r.page_id] in ("bad.example", "case.example/Shop")) for r in got)
    assert {r.page_id for r in got if r.list_name == "ok"} == {3}


def test_toxicity_reads_clauses(spark):
    insulting = toxicity.clause_score("you are an idiot".split(), [0, 0, 0, 1.0])
    assert insulting > toxicity.clause_score("an idiot".split(), [0, 1.0]) > 0
    assert toxicity.clause_score("you are not an idiot".split(), [0, 0, 0, 0, 1.0]) == 0
    assert 0 < toxicity.clause_score("he said you are an idiot".split(), [0, 0, 0, 0, 0, 1.0]) < insulting
    assert toxicity.clause_score("i will kill you".split(), [0] * 4) > 0
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["tree", "river", "stone", "cloud", "grass"]) for _ in range(40))
    rows = [(i, plain() + (" you blorfhead. " if i % 3 == 0 else " ") + plain(), int(i % 3 == 0)) for i in range(200)]
    frame = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0), (902, "tree", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_sample(frame.where("doc_id % 2 = 0"), "text", "toxic", "doc_id")
    scored = frame.withColumn("score", toxicity.toxicity_score(model, "text")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored if r.doc_id < 900 and r.doc_id % 2)
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 900)


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    words = {"xx": ["thing", "there", "with"], "yy": ["über", "schön", "nicht"]}
    rows = [(i, " ".join(rng.choice(words[l]) for _ in range(12)), l) for i in range(240) for l in [["xx", "yy"][i % 2]]]
    frame = spark.createDataFrame([*rows, (-1, None, "xx"), (-2, "123 !?", None), (-3, "", "yy")], "doc_id bigint, text string, lang string")
    model = language.fit_sample(frame.where("doc_id % 4 < 2"), "text", "lang", "doc_id")
    got = frame.select("doc_id", "lang", language.language_of(model, "text").alias("f")).select("doc_id", "lang", "f.*").toDF("doc_id", "truth", "lang", "score", "rejected").collect()
    assert all(r.lang == r.truth and not r.rejected for r in got if r.doc_id >= 0)
    assert all((r.lang, r.score, r.rejected) == ("und", 0.0, True) for r in got if r.doc_id < 0)
    assert language.fit([], []).predict(pa.array(["abc"]))[0].tolist() == ["und"]


def test_fingerprints_estimate_and_merge():
    rng = random.Random(4)
    words = [f"{rng.getrandbits(40):x}" for _ in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    one, two, empty, null, short = fingerprints.sketch_texts(pa.array([a, b, "", None, "x"]))
    assert abs(fingerprints.likeness(one, two) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(one, two) - 1 / 2) < 0.2
    assert abs(fingerprints.distinct_shingles(one) / len(a) - 1) < 0.3
    assert fingerprints.likeness(one, one) == 1 and len(empty) == len(null) == 0 and len(short) == 1
    whole = fingerprints.merge(one, two)
    assert fingerprints.likeness(whole, one) > 0.5 and len(whole) == fingerprints.SIZE


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), count=10, shard_rows=1000).toPandas()
    hits = 0
    for query in range(0, 3000, 50):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, score[own.vec_id])
        hits += len(set(np.lexsort((np.arange(3000), -score.round(9)))[:10]) & set(own.vec_id))
    assert hits >= 0.9 * 600 and found.query_id.max() < 3000
    few = neighbours.nearest(frame.where("vec_id < 4"), frame.where("vec_id = 0"), count=10)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_neighbours_beside_very_long_and_shorter_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 1e6
    vectors[8] *= 1e200
    others = [(3000, [1.0, 2.0]), (3001, [3.0, 1.0]), (3002, [-1.0, 0.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + others, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0 or vec_id = 8"), count=10).toPandas()
    hits = 0
    for query in [8, *range(0, 2000, 50)]:
        score = vectors @ (vectors[query] / np.abs(vectors[query]).max())
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 410
    assert found[found.query_id == 3000].sort_values("rank")[["vec_id", "score"]].values.tolist() == [[3001, 5.0], [3002, -1.0]]


def test_huffman_codes_are_optimal_and_reversible():
    counts = np.array([2**i for i in range(24)] + [0, 5])
    lengths = code_lengths(counts)
    assert lengths.max() <= 20 and lengths[24] == 0 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]
    book, symbols = Codebook(lengths), np.random.default_rng(1).choice(24, 1000)
    bits, checkpoints = book.encode(symbols)
    assert decode(bits, checkpoints, 1000, book.decoder()).tolist() == symbols.tolist()


def test_token_file_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), [*made_up_documents(), (-5, "It's İstanbul, 42 ½ é <|endoftext|> don't\tstop 🙂 Wİ. Wİ!? \u0958. né... né ab.. ab\u0301. ab, <|endoftext|>.", "a", 0, "")]
    out = scratch_dir(spark, "tokens")
    token_files.write_token_file(spark.createDataFrame(rows, DOCUMENTS), out, path, end_id=2)
    start = 0
    for row, (key, text, *_) in zip(token_files.read_token_file(spark, out).orderBy("doc_id").collect(), sorted(rows), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)


def test_sampled_pieces_decode_and_repeat(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [*made_up_documents(), (-5, "  ▁ 日本 🙂\t\x00 a  b ", "a", 0, "")]
    frame = spark.createDataFrame(rows, DOCUMENTS).withColumn("pieces", piece_sampling.sampled_pieces("text", "doc_id", model))
    got = {r.doc_id: r for r in frame.withColumn("back", piece_sampling.decoded_text("pieces", model)).collect()}
    assert all(got[r[0]].back == (r[1] or "") for r in rows)
    checked = spark.createDataFrame(rows, DOCUMENTS).select("doc_id", piece_sampling.checked_pieces("text", "doc_id", model).alias("c")).collect()
    assert all(r.c.lossless and r.c.pieces == got[r.doc_id].pieces for r in checked) and len(checked) == len(rows)
    again = {r.doc_id: r.pieces for r in frame.repartition(5).collect()}
    assert all(again[k] == got[k].pieces for k in got)
    # Paths of one word come as often as their probabilities say.
    vocabulary = piece_sampling.vocabulary(model)
    number = {t: i for i, t in enumerate(vocabulary.text) if i > 258}
    weigh = lambda path: np.exp(sum(vocabulary.weights[number[p]] for p in path))
    ids, bounds = piece_sampling.sample_texts(vocabulary, ["then"] * 8000, np.arange(8000, dtype=np.uint64))
    drawn = [tuple(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    one, two = [b" then"], [b" th", b"en"]
    ratio = drawn.count(tuple(number[p] for p in two)) / drawn.count(tuple(number[p] for p in one))
    assert abs(ratio / (weigh(two) / weigh(one)) - 1) < 0.15


def test_sampled_segmentations_hold_the_pieces(spark, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark.createDataFrame(made_up_documents(), DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.sampled_segmentations(spark, str(tmp_path)).withColumn("back", piece_sampling.decoded_text("pieces", model)).collect()
    assert {r.doc_id: r.back for r in got} == {r[0]: r[1] or "" for r in made_up_documents()}
    assert all(r.n_pieces == len(r.pieces) for r in got)
