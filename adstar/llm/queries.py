"""Jobs over the corpus tables: each takes ``(spark, tables_dir)`` and returns its whole result.

``tables_dir`` holds one ``<table>.parquet`` per table: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.llm import jaccard_join, language, mixing, neighbours, periodic_runs, phrases, piece_sampling, repeated_text, samples, token_files, toxicity, vector_copies
from adstar.session import materialize, scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    """A document's fold for held-out measurement, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    # Which texts are learned from is decided on the labels alone, so that no other text is moved.
    drawn = samples.least_hashes(labels, toxicity.sample_hash("doc_id"), 12_000).orderBy(toxicity.sample_hash("doc_id")).limit(24_000)
    model = toxicity.fit_sample(documents.join(F.broadcast(drawn), "doc_id"), "text", "toxic", "doc_id")
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents with a language outside fold 2 of 4."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_sample(documents.where(_fold(4) != 2), "text", "lang", "doc_id")
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), language.language_of(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def with_turned_weights(documents: DataFrame) -> DataFrame:
    """One row per source with its ``source_size``, and weights 5, 2, 1 in turn by source name."""
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    return sources.withColumn("weight", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (turn + 1).cast("int")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a corpus-sized mix takes, sources weighing 5, 2, 1 in turn."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    documents = materialize(documents, "document-sizes")
    targets = mixing.fair_targets(with_turned_weights(documents))
    return mixing.mix(documents, targets).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingle sets are at least 90% alike."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicates(documents, size=3, percent=90)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    cut = repeated_text.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def periodic_passages(documents: DataFrame) -> DataFrame:
    """How each text (doc_id, text) repeats itself: its longest periodic run, and digests of all runs and of the rest.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the words
    that no run repeats.
    """
    found = documents.select("doc_id", periodic_runs.find_runs("text").alias("found")).select("doc_id", "found.*")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return vector_copies.near_copies(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", cosine=0.95)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    documents = _table(spark, tables_dir, "documents").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return phrases.top_phrases(phrases.frequent_phrases(documents, "lang", "text", least=100), "lang", top=2000)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from a token file."""
    path = scratch_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_file(_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document into pieces, and whether it decodes to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = _table(spark, tables_dir, "documents").select("doc_id", piece_sampling.checked_pieces("text", "doc_id", model).alias("drawn"))
    return drawn.select("doc_id", F.size("drawn.pieces").cast("long").alias("n_pieces"), F.xxhash64("drawn.pieces").alias("pieces_hash"), "drawn.lossless", "drawn.pieces")
