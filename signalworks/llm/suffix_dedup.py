"""Remove every passage of at least 50 bytes that an earlier document already has.

Candidate passages meet in shards (see ``repeated_windows``). Each shard sorts
its suffixes by bucket-pointer refinement: buckets of equal 8-byte beginnings
are refined by the bucket pointers of later offsets, and as refined pointers are
used at once, the sorted depth doubles with every pass until it covers a window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.repeated_windows import LAST_ID, Chunk, Pieces, Windows, repeated_ranges
from signalworks.sources.tables import read_table

WIDTH = 50
FIRST_DEPTH = 8
#: A random value for each byte; the lowest 8 bits are the byte itself.
BYTE_VALUES = np.random.default_rng(50).integers(0, 1 << 56, 256, np.uint64) << np.uint64(8) | np.arange(256, dtype=np.uint64)


def byte_tokens(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def bucket_pointers(text: np.ndarray, starts: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """A number for each start, equal exactly if the ``width`` bytes from there are equal.

    Pointers are the first places of buckets in the suffix array. Only buckets
    with several suffixes are sorted again.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    code = np.zeros(size, np.uint64)
    for offset in range(FIRST_DEPTH):
        code = code << np.uint64(8) | padded[offset : offset + size]
    order = np.argsort(code, kind="stable")
    pointer = np.empty(size + width, np.int64)
    pointer[size:] = size
    pointer[order] = _firsts(code[order])
    depth = FIRST_DEPTH
    while depth < width:
        step = min(depth, width - depth)
        members = np.bincount(pointer[:size], minlength=size + 1)
        at = starts if depth + step == width else np.arange(size)
        at = at[members[pointer[at]] > 1]
        key = pointer[at] * (size + 1) + pointer[at + step]
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        pointer[at] = pointer[at] + _firsts(key) - _firsts(pointer[at])
        depth += step
    return pointer[starts]


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, the first place with the same value."""
    first = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    return np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))


def piece_bytes(chunk: Chunk, start: np.ndarray, count: np.ndarray) -> list[bytes]:
    raw = (chunk.values & np.uint64(255)).astype(np.uint8).tobytes()
    return [raw[a : a + n + WIDTH - 1] for a, n in zip(start.tolist(), count.tolist())]


def first_of_each(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The first piece of each content, smallest document first, and each piece's content number."""
    order = np.lexsort((pieces.doc, pieces.content))
    new = np.append(True, pieces.content[order][1:] != pieces.content[order][:-1])[: len(order)]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def spread(piece: np.ndarray, place: np.ndarray, pieces: Pieces, first: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat the findings on first pieces for equal pieces elsewhere in the same document."""
    twins = np.flatnonzero(pieces.doc == pieces.doc[first][number])
    twins = twins[np.argsort(number[twins], kind="stable")]
    begin, end = (np.searchsorted(number[twins], number[piece], side) for side in ("left", "right"))
    times = end - begin
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return twins[np.repeat(begin, times) + nth], np.repeat(place, times)


def repeated_windows(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of each window whose bytes a smaller document has in this shard."""
    first, number = first_of_each(pieces)
    rivals = np.unique(pieces.anchor[first], return_inverse=True, return_counts=True)
    picked = first[rivals[2][rivals[1]] > 1]
    sizes = pieces.count.astype(np.int64) + WIDTH - 1
    begin = (np.cumsum(sizes) - sizes)[picked]
    if not len(picked):
        return picked, picked
    raw = np.frombuffer(pieces.body, np.uint8)
    size = sizes[picked]
    base = np.cumsum(size) - size
    text = raw[np.repeat(begin - base, size) + np.arange(size.sum())]
    count = size - WIDTH + 1
    piece = np.repeat(np.arange(len(picked)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    bucket = bucket_pointers(text, base[piece] + place)
    doc = pieces.doc[picked][piece]
    lowest = np.full(len(text) + 1, LAST_ID)
    np.minimum.at(lowest, bucket, doc)
    hit = doc > lowest[bucket]
    return spread(picked[piece[hit]], place[hit], pieces, first, number)


def kept_parts(length: int, ranges: list[tuple[int, int]], width: int = WIDTH) -> list[tuple[int, int]]:
    """What is left of a text when all windows that start in the ranges are removed."""
    left, at = [], 0
    for start, end in sorted(ranges):
        if start > at:
            left.append((at, start))
        at = max(at, end + width - 1)
    return left + [(at, length)] if at < length else left


def row_key() -> Column:
    """``doc_id``, or for a null one a number near the largest possible id that only rows with the same text share."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID) - F.shiftrightunsigned(F.xxhash64(text), 10))


def keyed(documents: DataFrame) -> DataFrame:
    """Documents as ``id``, ``text`` bytes and ``doc_id``; rows with a null ``doc_id`` come after all others and a null text is empty."""
    return documents.select(row_key().alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"))


def with_ranges(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each document with the ``starts`` and ``ends`` of its repeated windows, null if it has none."""
    return documents.join(_by_document(ranges), "id", "left")


def _by_document(ranges: DataFrame) -> DataFrame:
    found = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return found.select("id", F.col("found.start").alias("starts"), F.col("found.end").alias("ends"))


def repeated_passages(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Ranges of 50-byte windows of ``id, text`` rows that also start under a smaller id."""
    return repeated_ranges(spark, texts, Windows(byte_tokens, WIDTH), piece_bytes, repeated_windows)


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller ``doc_id``; matches never cross documents. Null texts count as empty, a
    null ``doc_id`` as larger than all others, each different text with one as a
    document of its own; rows that repeat a ``doc_id`` must repeat its text.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                left = kept_parts(len(text), list(zip(starts or [], ends or [])))
                kept = b"".join(text[a:b] for a, b in left)
                spans = len(left) + 1 - (left[0][0] == 0) - (left[-1][1] == len(text)) if left else int(bool(text))
                rows.append((doc, len(text), len(text) - len(kept), spans, kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])], NAMES)

    texts = keyed(documents)
    return with_ranges(texts, repeated_passages(spark, texts)).select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def with_shortened_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with repeated passages taken out of ``text`` and ``n_chars`` counted anew.

    Characters that a passage's edge would cut in two stay whole. Texts without
    repeats, null ones too, are left as they are.
    """

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_shortened(*row) for row in zip(texts, starts, ends)], dtype=object)

    found = _by_document(repeated_passages(spark, keyed(documents))).select(*(F.col(name).alias(f"__{name}") for name in ("id", "starts", "ends")))
    joined = documents.join(found, row_key() == F.col("__id"), "left")
    text = F.when(F.col("__starts").isNull(), F.col("text")).otherwise(shorten("text", "__starts", "__ends"))
    size = F.char_length("text").cast("long")
    return joined.withColumn("text", text).select(*(size.alias(name) if name == "n_chars" else F.col(name) for name in documents.columns))


def _shortened(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> str | None:
    if text is None or starts is None:
        return text
    raw = text.encode()
    return b"".join(raw[a:b] for a, b in _whole(raw, kept_parts(len(raw), list(zip(starts.tolist(), ends.tolist()))))).decode()


NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]


def _whole(text: bytes, parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Kept parts widened to character boundaries, joined where they then meet."""
    wide: list[tuple[int, int]] = []
    for start, end in parts:
        while start > 0 and start < len(text) and text[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if wide and start <= wide[-1][1]:
            start = wide.pop()[0]
        wide.append((start, end))
    return wide


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every landed document keeps once passages of earlier documents are removed."""
    kept = without_repeats(spark, read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
