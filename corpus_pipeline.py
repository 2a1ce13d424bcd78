"""Prepare a text corpus for training: from raw documents to token pieces in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last return the
columns of ``documents``.  ``run`` writes each stage's result as Parquet and reads it back for the
next, so a lost executor never repeats more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import jaccard_join, language, mixing, piece_sampling, repeated_text
from adstar.llm.queries import with_turned_weights
from adstar.session import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; a missing ``lang`` is filled in."""
    model = language.fit_sample(docs, "text", "lang", "doc_id")
    found = docs.withColumn("_found", language.language_of(model, "text")).where("not _found.rejected")
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, 80% alike).

    Documents without an id belong to no group and are all kept.
    """
    classes = jaccard_join.near_duplicates(docs, size=5, percent=80)
    return docs.join(classes.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; a character cut in half goes as a whole."""
    cut = repeated_text.without_repeats(docs, carry=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")], whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents whole, as often as brings their sources to the target weights.

    A document of which the mix takes one and a half times its words is taken once or twice, as a hash
    of its id falls.
    """
    sized = docs.withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix(sized, mixing.fair_targets(with_turned_weights(sized)))
    chance = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + chance)).otherwise(0).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled pieces of each document, checked to decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = docs.select("doc_id", "lang", "source", piece_sampling.checked_pieces("text", "doc_id", model).alias("drawn"))
    return drawn.select("doc_id", "lang", "source", "drawn.pieces", "drawn.lossless")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``; returns the last one's result."""
    docs, root = spark.read.parquet(f"{str(tables_dir).rstrip('/')}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
