"""Which tokens of two tokenizers cover the same bytes, and which token pairs the corpus links most.

Each text is cut by both tokenizers. Their tokens end at byte offsets, and both
sequences are cut into groups where two tokens end together. Most groups are
one-to-one and come in long runs: at the current difference between the two
indexes, ever longer slices of the end offsets are compared and skipped at
once. Only where they differ are single tokens followed until both sides meet
again, which gives the next difference.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.sequence_packing import CACHED_WORDS, WordEncoder, vocabulary_ranks
from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

#: Token pairs whose counts every task gets, the commonest first: 16 MB. Links of other pairs are joined.
COMMON_PAIRS = 1 << 20
#: Links that a task gathers before it adds up equal ones.
GATHERED_LINKS = 1 << 22
#: One-to-one tokens that are compared at once where a stretch begins.
FIRST_JUMP = 8


class PieceEncoder:
    """Piece ids of texts as little-endian 16-bit integers; each distinct word is encoded once.

    No piece spans the place before a space, so words with one space between
    them can be encoded on their own. Other texts are encoded as a whole.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words: dict[str, bytes] = {}
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(at) else piece.replace("▁", " ").encode()
            for at, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ]

    def plain(self, text: str) -> bytes | None:
        ids = self.model.encode(text)
        whole = b"".join(map(self.token_bytes.__getitem__, ids))
        return np.array(ids, "<u2").tobytes() if whole == b" " + text.encode() else None

    def encode(self, text: str) -> bytes | None:
        """The ids, or nothing if the pieces don't make up a space and the text."""
        words = text.split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            pass
        if "" in words:
            return self.plain(text)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in words:
            if word not in self.words:
                ids = self.plain(word)
                if ids is None:
                    return None
                self.words[word] = ids
        return b"".join(map(self.words.__getitem__, words))



def stretches(a: list[int], b: list[int]) -> list[tuple[int, int, int, int, bool]]:
    """Where two tokenizers' end offsets agree; both lists rise to the same last value.

    Each stretch is ``start_a, stop_a, start_b, stop_b`` and whether its tokens
    correspond one to one; otherwise it is a single group whose last tokens end together.
    """
    found, i, shift, count = [], 0, 0, len(a)
    while i < count:
        start, width, growing = i, FIRST_JUMP, True
        while width:
            stop = i + width
            if stop <= count and a[i:stop] == b[i + shift : stop + shift]:
                i = stop
            else:
                growing = False
            width = width * 2 if growing else width // 2
        if i > start:
            found.append((start, i, start + shift, i + shift, True))
        if i < count:
            start, j = i, i + shift
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            found.append((start, i + 1, start + shift, j + 1, False))
            shift = j - i
            i += 1
    return found


def group_text(a: list[str], b: list[str], found: list[tuple[int, int, int, int, bool]]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3`` from the token ids and their stretches."""
    return ";".join(
        ";".join(map("|".join, zip(a[i:k], b[j:l]))) if single else ",".join(a[i:k]) + "|" + ",".join(b[j:l])
        for i, k, j, l, single in found
    )


class Aligner:
    """Aligns the byte-level tokens of a space and a text with the pieces of the text."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = WordEncoder(ranks), PieceEncoder(model)
        size_a = self.a.encoding.max_token_value + 1
        self.length_a = np.zeros(size_a, np.int64)
        for token in self.a.encoding.token_byte_values():
            self.length_a[self.a.encoding.encode_single_token(token)] = len(token)
        self.length_b = np.array(list(map(len, self.b.token_bytes)), np.int64)
        self.names = list(map(str, range(max(size_a, len(self.length_b)))))

    def align(self, text: str) -> tuple[int, int, np.ndarray, str] | None:
        """Numbers of tokens, one link for each group (first id in the upper 16 bits) and the groups as text."""
        pieces = self.b.encode(text) if text else None
        if pieces is None:
            return None
        # The full stop is a token of its own; behind it, the words are read from the encoder's memory.
        ids_a, ids_b = np.frombuffer(self.a.encode(". " + text), "<u2")[1:], np.frombuffer(pieces, "<u2")
        found = stretches(np.cumsum(self.length_a[ids_a]).tolist(), np.cumsum(self.length_b[ids_b]).tolist())
        stop_a, stop_b, groups = np.array([(k, l, k - i if single else 1) for i, k, _, l, single in found]).T
        back = np.repeat(np.cumsum(groups), groups) - np.arange(groups.sum())
        last_a, last_b = np.repeat(stop_a, groups) - back, np.repeat(stop_b, groups) - back
        name = self.names.__getitem__
        text_of_groups = group_text(list(map(name, ids_a.tolist())), list(map(name, ids_b.tolist())), found)
        return len(ids_a), len(ids_b), ids_a[last_a].astype("<u4") << 16 | ids_b[last_b], text_of_groups


def aligned(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``row`` (a key), ``doc_id``, ``n_a``, ``n_b``, ``links`` (unsigned 32-bit pairs) and ``groups_sha256`` of each document."""

    def align(batches):
        aligner = Aligner(ranks, model)
        for batch in batches:
            rows = []
            for text in batch.column(2):
                found = aligner.align(text.as_py() or "")
                if found:
                    rows.append((found[0], found[1], found[2].tobytes(), hashlib.sha256(found[3].encode()).hexdigest()))
                else:
                    rows.append((0, 0, b"", ""))
            columns = zip(*rows) if rows else [[]] * 4
            arrays = [pa.array(list(values), kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["row", "doc_id", "n_a", "n_b", "links", "groups_sha256"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, "row long, doc_id long, n_a long, n_b long, links binary, groups_sha256 string")


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair`` and how many ``links`` hold it; equal links are added up before they leave a task."""

    def count(batches):
        pairs, counts, waiting, size = np.empty(0, "<u4"), np.empty(0, np.int64), [], 0

        def merged():
            fresh, times = np.unique(np.concatenate([np.empty(0, "<u4"), *waiting]), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, fresh]), return_inverse=True)
            sums = np.zeros(len(both), np.int64)
            np.add.at(sums, place, np.concatenate([counts, times]))
            return both, sums

        for batch in batches:
            for value in batch.column(0):
                waiting.append(np.frombuffer(value.as_py(), "<u4"))
                size += len(waiting[-1])
            if size > GATHERED_LINKS:
                (pairs, counts), waiting, size = merged(), [], 0
        pairs, counts = merged()
        for at in range(0, len(pairs), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part].astype(np.int64)), pa.array(counts[part])], ["pair", "n"])

    return links.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_pair_counts(spark: SparkSession, rows: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` rows with ``n_best`` and ``count_sum`` over their links.

    A pair's count is how many links of the whole table hold it; ``n_best``
    counts the links whose pair is the commonest of its second id, ties included.
    """
    counts = stored(spark, pair_counts(rows), "pair-counts")
    best = np.zeros(1 << 16, np.int64)
    for row in counts.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("n").alias("n")).collect():
        best[row.b] = row.n
    top = counts.orderBy(F.desc("n"), "pair").limit(common).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((top["pair"].to_numpy(np.int64).astype("<u4"), top["n"].to_numpy(np.int64), best))

    def look_up(batches):
        pairs, times, best = shared.value
        for batch in batches:
            sums, bests, others = [], [], []
            for value in batch.column("links"):
                links = np.frombuffer(value.as_py(), "<u4")
                place = np.searchsorted(pairs, links).clip(max=max(len(pairs) - 1, 0))
                known = pairs[place] == links if len(pairs) else np.zeros(len(links), bool)
                number = times[place[known]]
                sums.append(int(number.sum()))
                bests.append(int((number == best[links[known] & 0xFFFF]).sum()))
                others.append(links[~known].astype(np.int64))
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([len(x.as_py()) // 4 for x in batch.column("links")], pa.int64()), pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), pa.array(others, pa.list_(pa.int64()))],
                [*names, "n_links", "n_best", "count_sum", "others"],
            )

    names = [name for name in rows.columns if name != "links"]
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)
    found = rows.mapInArrow(look_up, f"{kinds}, n_links long, n_best long, count_sum long, others array<long>")
    if len(top) < common:
        return found.drop("others")
    found = stored(spark, found, "common-links")
    bests = spark.createDataFrame([(at, int(n)) for at, n in enumerate(best)], "b int, best long")
    rare = found.select("row", F.explode("others").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(counts, "pair")
    rare = rare.withColumn("b", F.col("pair").bitwiseAND(0xFFFF).cast("int")).join(F.broadcast(bests), "b")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    return found.drop("others").join(more, "row", "left").select(
        *names, "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )


def align_tokens(spark: SparkSession, documents: DataFrame, ranks: bytes, model: bytes, common: int = COMMON_PAIRS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``ranks`` cut a space and the text into byte-level tokens, ``model`` cuts the
    text into pieces. Texts that are null or empty, and texts that the pieces
    don't reproduce, have no tokens: their numbers are 0 and their digest is
    empty. Rows that repeat a ``doc_id``, or have none, are documents of their
    own; other columns are not read.
    """
    rows = stored(spark, aligned(documents, ranks, model), "aligned")
    return with_pair_counts(spark, rows, common).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece model from the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document cut by both tokenizers, with its groups and how common its token pairs are."""
    return align_tokens(spark, read_table(spark, root, "documents"), vocabulary_ranks(), piece_model())
