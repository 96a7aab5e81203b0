"""Remove every word of a 50-word window that an earlier document already has.

A count-min sketch over the corpus estimates which windows repeat (see
``repeated_windows``); only those are grouped exactly, by two independent 64-bit
hashes of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.repeated_windows import Chunk, Pieces, Windows, mixed, repeated_ranges, rolling
from signalworks.llm.suffix_dedup import BYTE_VALUES, kept_parts, keyed, with_ranges
from signalworks.sources.tables import read_table

WIDTH = 50
GRAM = 12
FACTOR, INVERSE = 0xF1357AEA2E62A9C5, pow(0xF1357AEA2E62A9C5, -1, 1 << 64)
SECOND_FACTOR = 0xD1342543DE82EF95
IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < count:
        for at, factor in enumerate((FACTOR, INVERSE)):
            steps = np.full(2 * count, factor, np.uint64)
            steps[0] = 1
            _POWERS[at] = np.multiply.accumulate(steps)
    return _POWERS


def word_tokens(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, words being parted by ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[raw], [True]])))
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers(len(raw) + 1)
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * power[: len(raw)], dtype=np.uint64)])
        return mixed((total[end] - total[start]) * inverse[start])


def window_hashes(chunk: Chunk, start: np.ndarray, count: np.ndarray) -> list[bytes]:
    both = np.stack([rolling(chunk.values, WIDTH), rolling(chunk.values, WIDTH, SECOND_FACTOR)], axis=1).tobytes()
    return [both[16 * a : 16 * (a + n)] for a, n in zip(start.tolist(), count.tolist())]


def repeated_windows(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of each window whose words a smaller document has in this shard."""
    count = pieces.count.astype(np.int64)
    piece = np.repeat(np.arange(len(count)), count)
    if not len(piece):
        return piece, piece
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first, second = np.frombuffer(pieces.body, np.uint64).reshape(-1, 2).T
    doc = pieces.doc[piece]
    order = np.lexsort((doc, second, first))
    new = np.append(True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1]))
    lowest = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    hit = order[doc[order] > lowest]
    return piece[hit], place[hit]


def without_repeated_words(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every document, joined by spaces.

    A word goes if a window of 50 consecutive words over it also starts in a
    document with a smaller ``doc_id``. Null texts have no words, a null ``doc_id``
    counts as larger than all others, each different text with one as a document of
    its own; rows that repeat a ``doc_id`` must repeat its text.
    """
    texts = keyed(documents)
    ranges = repeated_ranges(spark, texts, Windows(word_tokens, WIDTH, GRAM), window_hashes, repeated_windows)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.split()
                kept = [word for a, b in kept_parts(len(words), list(zip(starts or [], ends or []))) for word in words[a:b]]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])], NAMES)

    return with_ranges(texts, ranges).select("doc_id", "text", "starts", "ends").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")


NAMES = ["doc_id", "n_words", "n_removed", "kept"]


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What every landed document keeps once 50-word windows of earlier documents are removed."""
    kept = without_repeated_words(spark, read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
