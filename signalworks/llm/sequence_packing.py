"""Pack tokenised documents into fixed-length training sequences by concatenation and cutting.

The first pass tokenises every document once and keeps, for each partition, the
running token count. Prefix sums over the partition totals then give every
document its place in one endless token stream, and the second pass cuts that
stream every ``length`` tokens. Only the last sequence can be short.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


class WordEncoder:
    """Token ids of texts as little-endian 16-bit integers; each distinct word is encoded once.

    A token never spans the place where a visible character is followed by a
    space, so the words between such places can be encoded on their own. Texts
    with other white space at a word's edge are encoded as a whole.
    """

    def __init__(self, ranks: bytes):
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )
        self.words: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self.plain(text)
        try:
            return self.plain(first) + b"".join(map(self.words.__getitem__, rest))
        except KeyError:
            pass
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in rest:
            if word not in self.words:
                if not word or word[0].isspace() or word[-1].isspace():
                    return self.plain(text)
                self.words[word] = self.plain(" " + word)
        return self.plain(first) + b"".join(map(self.words.__getitem__, rest))


def tokenised(documents: DataFrame, ranks: bytes, end_id: int = 0) -> DataFrame:
    """``doc_id``, its 16-bit ``ids`` with ``end_id`` behind them, and its place in its partition."""
    end = np.array([end_id], "<u2").tobytes()

    def encode(batches):
        encoder, part, before = WordEncoder(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") + end for text in batch.column(1)]
            counts = np.array([len(x) // 2 for x in ids], np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part)), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "tokens", "ids"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, part long, before long, tokens long, ids binary")


def pack(spark: SparkSession, documents: DataFrame, ranks: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document within one sequence.

    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``.
    Null and empty texts hold ``end_id`` alone; rows that repeat a ``doc_id`` are
    packed as documents of their own.
    """
    tokens = stored(spark, tokenised(documents, ranks, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, first, ids in zip(*(column.to_pylist() for column in batch.columns)):
                wide = np.frombuffer(ids, "<u2").astype("<u4")
                at = 0
                while at < len(wide):
                    sequence, offset = divmod(first + at, length)
                    size = min(length - offset, len(wide) - at)
                    rows.append((doc_id, at, size, wide[at : at + size].tobytes(), len(wide), sequence, offset))
                    at += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), KINDS)], NAMES)

    # One short row for each partition of the first pass, so its size is bounded by the number of tasks.
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", F.col("base") + F.col("before"), "ids")
    return placed.mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in NAMES))


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
KINDS = [pa.binary() if name == "ids" else pa.int64() for name in NAMES]


def vocabulary_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark, read_table(spark, root, "documents"), vocabulary_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
