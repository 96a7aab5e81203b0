"""Byte-level BPE encoding and decoding with a segment tree per piece of text.

The tree's leaves are byte positions and hold the rank of the pair that starts
there; its root is the leftmost pair of the smallest rank. A merge changes the
leaves of the merged pair, of the token it swallowed and of the token before it,
each in logarithmic time. Many short pieces are encoded in step with each
other, one array row per tree; every distinct piece is encoded once per task.
"""

from __future__ import annotations

import base64
import hashlib
import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.sequence_packing import SPLIT_PATTERN, vocabulary_ranks
from signalworks.sources.tables import read_table

NO_PAIR = 1 << 40
WIDEST_ROW = 64
ROWS_AT_ONCE = 4096
CACHED_PIECES = 700_000
CHARACTERS_AT_ONCE = 1_000_000
#: Unicode white space; ``str.isspace`` and ``\\s`` also hold four control characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class BytePairCodec:
    """Encodes by merge ranks, where a token's rank is its id; ``ranks`` holds a base64 token and a rank per line."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.byte_ids = np.array([self.ids[bytes([value])] for value in range(256)])
        pairs = {
            self.ids[token[:cut]] << 20 | self.ids[token[cut:]]: rank
            for token, rank in self.ids.items() for cut in range(1, len(token)) if token[:cut] in self.ids and token[cut:] in self.ids
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in sorted(pairs)], np.int64)
        self.split = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]"))
        self.words: dict[str, bytes] = {}
        self.decimals = {rank: str(rank) for rank in self.tokens}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; negative ids stand for no token."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((right >= 0) & (left >= 0) & (self.pair_keys[at] == key), self.pair_ranks[at], NO_PAIR)

    def merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two, one segment tree per row."""
        count, rows = len(pieces), np.arange(len(pieces))
        sizes = np.array([len(piece) for piece in pieces])
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(count, width)
        place = np.arange(width)
        token = np.full((count, width + 2), -1)
        token[:, :width] = np.where(place < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 3), (count, 1))
        before = np.tile(np.arange(-1, width + 1), (count, 1))
        tree = np.empty((count, 2 * width), np.int64)
        tree[:, width:] = self.ranks_of(token[:, :width], token[:, 1 : width + 1]) * width + place
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] < NO_PAIR * width]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            token[rows, at], token[rows, gone] = rank, -1
            after[rows, at], before[rows, following] = following, at
            first = np.maximum(previous, 0)
            for leaf, value in (
                (gone, NO_PAIR), (at, self.ranks_of(rank, token[rows, following])),
                (first, np.where(previous >= 0, self.ranks_of(token[rows, first], rank), self.ranks_of(rank, token[rows, following]))),
            ):
                node = leaf + width
                tree[rows, node] = value * width + leaf
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        live = token[:, :width] >= 0
        ids = token[:, :width][live].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length, by the same merges in a single tree."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        token = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist() + [-1]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pairs = self.pairs

        def value(at: int) -> int:
            right = token[after[at]] if after[at] < size else -1
            return (pairs.get(token[at] << 20 | right, NO_PAIR) if right >= 0 else NO_PAIR) * width + at

        tree = [0] * width + [value(at) for at in range(size)] + [NO_PAIR * width + at for at in range(size, width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NO_PAIR * width:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone], after[at] = rank, -1, after[gone]
            if after[gone] < size:
                before[after[gone]] = at
            for leaf in (gone, at, before[at]):
                if leaf >= 0:
                    node = leaf + width
                    tree[node] = NO_PAIR * width + leaf if leaf == gone else value(leaf)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([x for x in token if x >= 0], np.int32).tobytes()

    def merge(self, texts: set[str]) -> dict[str, bytes]:
        """Ids of distinct pieces as 32-bit integers; a piece that is a token itself needs no merges."""
        done, left = {}, []
        for text in texts:
            piece = text.encode()
            if piece in self.ids:
                done[text] = self.ids[piece].to_bytes(4, sys.byteorder)
            elif len(piece) > WIDEST_ROW:
                done[text] = self.merge_long(piece)
            else:
                left.append((len(piece), text, piece))
        left.sort()
        for start in range(0, len(left), ROWS_AT_ONCE):
            some = left[start : start + ROWS_AT_ONCE]
            width = 1 << max(1, (some[-1][0] - 1).bit_length())
            done.update(zip([text for _, text, _ in some], self.merge_rows([piece for _, _, piece in some], width)))
        return done

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        No piece spans a visible character followed by a space, so texts are cut
        there and each distinct word is encoded once. Where white space meets a
        cut, the whole text is split by the pattern instead.
        """
        cut = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in cut)).difference(self.words)
        uneven = {word for word in new if not word or word[0].isspace() or word[-1].isspace()}
        whole = [not words[0] or words[0][-1].isspace() or bool(uneven) and not uneven.isdisjoint(words) for words in cut]
        heads = [self.split.findall(text if alone else words[0]) for text, words, alone in zip(texts, cut, whole)]
        new = list(new - uneven)
        pieces = [self.split.findall(" " + word) for word in new]
        merged = self.merge({piece for found in (*heads, *pieces) for piece in found})
        fresh = {word: merged[found[0]] if len(found) == 1 else b"".join([merged[piece] for piece in found]) for word, found in zip(new, pieces)}
        self.words.update(fresh)
        words = self.words.__getitem__
        ids = [
            b"".join([merged[piece] for piece in head]) + (b"" if alone else b"".join(map(words, some[1:])))
            for head, some, alone in zip(heads, cut, whole)
        ]
        if len(self.words) > CACHED_PIECES:
            self.words.clear()
        return [np.frombuffer(x, np.int32) for x in ids]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded(documents: DataFrame, ranks: bytes, columns: dict[str, pa.DataType] | None = None, derive=None) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, null counting as empty.

    ``derive`` may turn a codec and a text's ids into other ``columns`` where the ids
    themselves aren't wanted.
    """
    columns = columns or {"ids": pa.list_(pa.int32())}
    derive = derive or (lambda codec, ids: (ids,))

    def encode(batches):
        codec = BytePairCodec(ranks)
        for batch in batches:
            texts, rows, start, size = batch.column(1), [], 0, 0
            for at in range(len(texts)):
                size += len(texts[at].as_buffer() or b"") if texts[at].is_valid else 0
                if size > CHARACTERS_AT_ONCE or at == len(texts) - 1:
                    some = [text or "" for text in texts[start : at + 1].to_pylist()]
                    rows += [derive(codec, ids.tolist()) for ids in codec.encode(some)]
                    start, size = at + 1, 0
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), columns.values())], ["doc_id", *columns])

    schema = pa.schema([("doc_id", pa.int64()), *columns.items()])
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, documents.sparkSession.createDataFrame(schema.empty_table()).schema)


def decoded(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` bytes of rows with ``ids``; null ids give no bytes."""

    def decode(batches):
        codec = BytePairCodec(ranks)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, text binary")


def _digests(codec: BytePairCodec, ids: list[int]) -> tuple[int, str, str]:
    decimal = ",".join(map(codec.decimals.__getitem__, ids)).encode()
    return len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every landed document with digests of its ids and of the text decoded from them."""
    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return encoded(read_table(spark, root, "documents"), vocabulary_ranks(name="byte_bpe_multi_50k.tiktoken"), columns, _digests)
