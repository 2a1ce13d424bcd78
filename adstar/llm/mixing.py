"""Mix sources to target weights with a low-discrepancy schedule of equal-sized text blocks.

Each source's documents are shuffled by a hash of their key and cut into blocks of equal word counts.
The schedule is a row of slots.  Slot ``i`` stands at the golden-ratio point ``frac(i * phi)`` of the
line on which sources hold stretches as long as their share, so every stretch of the schedule, not
only the whole of it, holds each source close to its share.  The slots of a source are ranked and take
its blocks in turn, from the first again after the last.

Everything is a join or a partial sum: documents are never gathered by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.session import materialize

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Words in a block of a large source; a small source has LEAST_BLOCKS blocks, as far as it has words.
BLOCK_WORDS, LEAST_BLOCKS = 8192, 2048
SHUFFLE_BUCKETS, RUN_SLOTS, LINE_CELLS = 1024, 1 << 16, 4096


def word_count(text: str | Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fair_targets(sources: DataFrame, weight: str = "weight", size: str = "source_size", most: int = 3) -> DataFrame:
    """Add ``target``: the total size shared out by weight, but no more than ``most`` times each size.

    What a source at its limit can't take is shared again among the others by weight.  Expects one row
    per source with a positive weight.  Sources fill up in the order of size over weight, so one
    ordered pass finds the level at which the rest stand.
    """
    limit, order = F.col(size) * most, [F.col(size) / F.col(weight), F.col("source").asc_nulls_last()]
    before = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum(size).over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(weight).over(rest)
    # Once a source stays under its limit at this level, so do all that follow it, at the same level.
    return (
        sources.withColumn("_level", level)
        .withColumn("_open", F.min(F.when(F.col("_level") * F.col(weight) < limit, F.struct(F.col(size) / F.col(weight), "_level"))).over(whole)["_level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("_open") * F.col(weight), limit.cast("double"))))
        .drop("_level", "_open")
    )


def _blocks(size: Column) -> Column:
    return F.greatest(F.ceil(size / BLOCK_WORDS), F.least(F.lit(LEAST_BLOCKS), size)).cast("long")


def _block_start(block: Column) -> Column:
    """The first word of a block of its source; the products pass 64 bits for sources of 10**11 words."""
    return F.call_function("div", block.cast("decimal(19,0)") * F.col("source_size"), F.col("_blocks").cast("decimal(19,0)"))


def _block_of(word: Column) -> Column:
    """The block that holds a word of its source."""
    return F.call_function("div", (word + 1).cast("decimal(19,0)") * F.col("_blocks") - 1, F.col("source_size").cast("decimal(19,0)"))


def mix(documents: DataFrame, targets: DataFrame, key: str = "doc_id", most: int = 3) -> DataFrame:
    """Take words from each source until the mix holds ``target`` words of it.

    ``documents``: ``key``, ``source`` and ``size`` (words).  Further columns are kept, but for those
    that have the names of the new ones.
    ``targets``: one row per source with ``source``, ``source_size`` and ``target``.
    Returns the documents with ``source_size``, ``target`` and ``taken``: how many of a document's words
    the mix takes, repeats counted, which is never over ``most`` times its size.  Null is a source like
    any other; documents without words are taken 0 times; equal keys are told apart by size only.
    The result depends on the rows alone, not on their order or partitions.
    """
    spark, documents = documents.sparkSession, documents.drop("source_size", "target", "taken")
    sources = materialize(
        targets.select("source", "source_size", "target")
        .withColumn("_blocks", _blocks(F.col("source_size")))
        .withColumn("_slots", F.when(F.col("source_size") > 0, F.col("target") * F.col("_blocks") / F.col("source_size")).otherwise(0.0)),
        "mix-sources",
    )
    line = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    total = sources.agg(F.sum("_slots")).first()[0] or 0.0
    stretches = sources.where("_slots > 0").withColumn("_to", F.sum("_slots").over(line) / F.lit(total or 1.0))
    stretches = stretches.withColumn("_from", F.coalesce(F.lag("_to").over(line), F.lit(0.0)))
    stretches = stretches.withColumn("_last", F.lead("_to").over(line).isNull())
    cells = stretches.select(
        "source", "_from", "_to", "_last",
        F.explode(F.sequence(F.floor(F.col("_from") * LINE_CELLS), F.least(F.floor(F.col("_to") * LINE_CELLS), F.lit(LINE_CELLS)))).alias("_cell"),
    )
    slots = spark.range(round(total)).withColumn("_at", F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)))
    slots = slots.withColumn("_cell", F.floor(F.col("_at") * LINE_CELLS))
    slots = slots.join(cells, "_cell").where((F.col("_at") >= F.col("_from")) & ((F.col("_at") < F.col("_to")) | F.col("_last")))

    # Rank the slots of each source: within runs of the schedule first, then the runs' counts summed up.
    slots = slots.select("source", "id", F.floor(F.col("id") / RUN_SLOTS).alias("_run"))
    in_run = Window.partitionBy("source", "_run").orderBy("id")
    runs = slots.groupBy("source", "_run").agg(F.count("*").alias("_n"))
    runs = runs.withColumn("_before", F.sum("_n").over(Window.partitionBy("source").orderBy("_run")) - F.col("_n"))
    ranked = slots.withColumn("_rank", F.row_number().over(in_run) - 1).join(
        runs.select(F.col("source").alias("_s"), F.col("_run").alias("_r"), "_before"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r"))
    )
    named = sources.select(F.col("source").alias("_s2"), "_blocks")
    times = (
        ranked.select("source", (F.col("_rank") + F.col("_before")).alias("_rank"))
        .join(named, F.col("source").eqNullSafe(F.col("_s2")))
        .where(F.col("_rank") < most * F.col("_blocks"))
        .groupBy("source", (F.col("_rank") % F.col("_blocks")).alias("_block"))
        .agg(F.count("*").alias("_times"))
    )

    # Where each document's words stand in its shuffled source: partial sums by hash bucket.
    kept = documents.select(key, "source", "size")
    placed = kept.where("size > 0").withColumn("_h", F.xxhash64(F.lit(3), key)).withColumn("_bucket", F.pmod("_h", F.lit(SHUFFLE_BUCKETS)))
    buckets = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_n"))
    buckets = buckets.withColumn("_before", F.sum("_n").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_n"))
    in_bucket = Window.partitionBy("source", "_bucket").orderBy("_h", key, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_end", F.sum("size").over(in_bucket)).join(
        buckets.select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_before"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b"))
    )
    placed = placed.join(sources.select(F.col("source").alias("_s2"), "_blocks", "source_size"), F.col("source").eqNullSafe(F.col("_s2")))
    end = F.col("_end") + F.col("_before")
    # Block b holds the words from floor(b * size / blocks) on.
    first, last = _block_of(F.col("_first")), _block_of(F.col("_stop") - 1)
    shares = placed.select(key, "source", "size", "_blocks", "source_size", (end - F.col("size")).alias("_first"), end.alias("_stop"))
    shares = shares.select("*", F.explode(F.sequence(first, last)).alias("_block"))
    shares = shares.withColumn("_words", F.least("_stop", _block_start(F.col("_block") + 1)) - F.greatest("_first", _block_start(F.col("_block"))))
    taken = (
        shares.join(times.select(F.col("source").alias("_s"), F.col("_block").alias("_k"), "_times"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_k")))
        .groupBy(F.col(key).alias("_key"), F.col("size").alias("_size"))
        .agg(F.sum(F.col("_words") * F.col("_times")).alias("taken"))
    )
    out = documents.join(taken, F.col(key).eqNullSafe(F.col("_key")) & (F.col("size") == F.col("_size")), "left")
    facts = sources.select(F.col("source").alias("_s"), "source_size", "target")
    out = out.join(facts, F.col("source").eqNullSafe(F.col("_s")), "left")
    return out.select(*documents.columns, "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
