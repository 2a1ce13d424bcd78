"""Token files: texts as token ids, entropy-coded in independent blocks, in ascending key order.

A token file is a folder with two Parquet tables.  ``codes`` holds the code length of every id, from
counts over the whole corpus.  ``blocks`` holds runs of whole documents: their keys and token counts,
the coded ids, and bit offsets at which decoding can start.  Any block can be read on its own.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adstar.llm.huffman import Codebook, code_lengths, decode
from adstar.llm.text_arrays import flat_bytes
from adstar.session import materialize

BLOCK_TOKENS = 1 << 18
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts word by word and remembers words, for tokenizers that never join across spaces."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.closing: dict[str, bool] = {}

    def _closes(self, letter: str) -> bool:
        """Whether punctuation after this character is tokenized apart from it, whatever the rest of the word."""
        if letter not in self.closing:
            both, alone, dot = (found.ids for found in self.tokenizer.encode_batch_fast([letter + ".", letter, "."], add_special_tokens=False))
            self.closing[letter] = both == alone + dot and bool(self.ends[alone[-1:]].all())
        return self.closing[letter]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; a word with punctuation behind it is put together from the two."""
        joined = []
        for word in words:
            core = word.rstrip(string.punctuation)
            if len(core) < len(word) and core.isalpha() and self._closes(core[-1]):
                joined.append((word, core, word[len(core) :]))
        parts = words.difference(word for word, _, _ in joined).union(*((core, tail) for _, core, tail in joined))
        self._encode_words(list(parts.difference(self.known)))
        self.known.update((word, self.known[core] + self.known[tail]) for word, core, tail in joined)

    def _encode_words(self, words: list[str]) -> None:
        """Plain words are encoded side by side in one text; each ends with the token that closes a word."""
        plain = [w for w in words if w.isalpha()]
        groups = [plain[a : a + 512] for a in range(0, len(plain), 512)]
        odd = [w for w in words if not w.isalpha()]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(group):
                odd += group
                continue
            packed, stops = ids.tobytes(), (4 * stops).tolist()
            self.known.update(zip(group, (packed[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)), strict=True))
        for word, found in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def token_ids(text: str | Column, tokenizer_path: str, end_id: int | None = None) -> Column:
    """Column function: the ids of each whole text as little-endian 32-bit integers, ``end_id`` last.

    ``tokenizer_path`` names a word-level tokenizer file that every executor can read.  A null text is
    empty.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        parts = [encoder.encode(texts.slice(a, 256).to_pylist()) for a in range(0, len(texts), 256)]
        return pa.array([ids + end for part in parts for ids in part], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def _narrow(texts: pa.Array) -> pa.Array:
    """Ids below 2**16 in two bytes each; the working table is half as large then."""
    return pa.array([np.frombuffer(x.as_py(), "<u4").astype("<u2").tobytes() for x in texts], pa.binary())


def _count_ids(dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(flat_bytes(batch.column(0))[0].view(dtype))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[: len(counts)] += counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["id", "n"])

    return run


def _code_blocks(lengths: np.ndarray, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, part, number = Codebook(lengths), TaskContext.get().partitionId(), 0
        keys, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            counts = np.array([len(t) for t in texts]) // np.dtype(dtype).itemsize
            bits, checkpoints = book.encode(np.frombuffer(b"".join(texts), dtype))
            row = {
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "keys": pa.array([keys], pa.list_(kind)),
                "counts": pa.array([counts.tolist()]), "tokens": pa.array([int(counts.sum())]),
                "checkpoints": pa.array([checkpoints.tobytes()]), "bits": pa.array([bits]),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            kind = batch.schema.field(0).type
            for i in range(batch.num_rows):
                keys.append(batch.column(0)[i].as_py())
                texts.append(batch.column(1)[i].as_py())
                size += len(texts[-1])
                if size >= BLOCK_TOKENS * np.dtype(dtype).itemsize:
                    yield block()
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield block()

    return run


def write_token_file(documents: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int | None = None) -> None:
    """Encode all texts and write them to a new token file at ``path``, ascending by ``key``, nulls first.

    Rows with equal keys are all written, in the order of their ids.
    """
    small = Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16
    dtype, ids = ("<u2", F.arrow_udf(_narrow, "binary")(token_ids(text, tokenizer_path, end_id))) if small else ("<u4", token_ids(text, tokenizer_path, end_id))
    tokens = materialize(documents.select(F.col(key).alias("key"), ids.alias("ids")), "token-ids")
    counts = tokens.select("ids").mapInArrow(_count_ids(dtype), "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = code_lengths(np.bincount(counts["id"], counts["n"]).astype(np.int64)) if len(counts) else np.zeros(1, np.uint8)
    spark = documents.sparkSession
    codes = [(i, int(n)) for i, n in enumerate(lengths) if n]
    spark.createDataFrame(codes, "id int, length int").coalesce(1).write.parquet(f"{path}/codes")
    kind = dict(tokens.dtypes)["key"]
    blocks = tokens.repartitionByRange("key").sortWithinPartitions("key", "ids").mapInArrow(
        _code_blocks(lengths, dtype), f"part int, block int, keys array<{kind}>, counts array<bigint>, tokens bigint, checkpoints binary, bits binary"
    )
    blocks.write.parquet(f"{path}/blocks")


def _read_blocks(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Codebook(lengths).decoder()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = row["counts"].values.to_numpy()
                ids = decode(row["bits"].as_py(), np.frombuffer(row["checkpoints"].as_py(), np.uint32), row["tokens"].as_py(), table)
                stops = np.cumsum(counts)
                packed = ids.astype("<u4").tobytes()
                texts = [packed[4 * a : 4 * b] for a, b in zip(stops - counts, stops, strict=True)]
                columns = [row["keys"].values, pa.array(row["start"].as_py() + stops - counts), pa.array(counts), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    return run


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` are little-endian 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["id"]] = codes["length"]
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("n")).alias("before"))
    places = blocks.select("part", "block", (F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")).alias("within"))
    places = places.join(parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    kind = dict(blocks.dtypes)["keys"].removeprefix("array<").removesuffix(">")
    placed = blocks.join(places, ["part", "block"])
    return placed.mapInArrow(_read_blocks(lengths), f"key {kind}, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key)
