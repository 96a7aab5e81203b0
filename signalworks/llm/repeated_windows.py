"""Windows of consecutive tokens that an earlier document already has, found without comparing documents.

A token is a byte or a word. Every window is represented by an anchor, its
smallest-hashed run of ``gram`` tokens, so equal windows have equal anchors.

1. Count-min sketches of the anchors, one per batch and merged block by block,
   overestimate how often a window occurs. Windows estimated to be unique are
   left alone; no repeated one is lost. The sketch has a fixed size.
2. Neighbouring windows with the same anchor form a piece. Equal pieces are
   resolved within their batch; the others meet in shards dealt by anchor.
   Anchors with very many pieces, such as those of a common line between ever
   new neighbours, would overfill a shard: their windows are dealt one by one, by
   a hash of the whole window, so that only equal ones meet.
3. Each shard compares its windows exactly and returns the ranges that a
   document with a smaller id has too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.stored import stored

CELL_BITS, BLOCK_BITS, ROWS = 27, 16, 2
ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
CHUNK = 1 << 18
ANCHORS_PER_SHARD = 1 << 20
#: Every so many anchors one is sampled; an anchor sampled ``FREQUENT`` times (some 16,000 pieces) has its windows dealt one by one.
SAMPLED, FREQUENT = 256, 64
LAST_ID = (1 << 63) - 1


class Windows(NamedTuple):
    """``tokens`` turns a text into 64-bit token values; a window has ``width`` of them, an anchor ``gram``."""

    tokens: Callable[[bytes], np.ndarray]
    width: int = 50
    gram: int = 24


class Chunk(NamedTuple):
    """Tokens of some documents behind each other; ``first`` and ``size`` give each document's windows."""

    values: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    size: np.ndarray
    base: np.ndarray


class Pieces(NamedTuple):
    """Runs of windows: document, first window, number of windows, anchor, content hash, window payload."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    body: list | np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(values: np.ndarray, width: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values, built from runs of doubling length."""
    length, power, run, done, total = 1, np.uint64(factor), values, 0, None
    count = len(values) - width + 1
    with np.errstate(over="ignore"):
        while length <= width:
            if width & length:
                part = run[done : done + count]
                total = part if total is None else total * power + part
                done += length
            if 2 * length <= width:
                run = run[:-length] * power + run[length:]
            length, power = 2 * length, power * power
    return mixed(total)


def chunks(rows: Iterator[tuple[int, bytes]], windows: Windows) -> Iterator[Chunk]:
    """Documents in chunks of bounded size; long ones are cut so that every window lies in one chunk."""
    held, size = [], 0
    for doc, text in rows:
        values = windows.tokens(text)
        for base in range(0, len(values) - windows.width + 1, CHUNK):
            part = values[base : base + CHUNK + windows.width - 1]
            held.append((doc, part, base))
            size += len(part)
            if size >= CHUNK:
                yield _chunk(held, windows.width)
                held, size = [], 0
    if held:
        yield _chunk(held, windows.width)


def _chunk(held: list, width: int) -> Chunk:
    sizes = np.array([len(part) for _, part, _ in held])
    return Chunk(
        np.concatenate([part for _, part, _ in held]), np.array([doc for doc, _, _ in held], np.int64),
        np.cumsum(sizes) - sizes, sizes - width + 1, np.array([base for _, _, base in held], np.int64),
    )


def anchored(chunk: Chunk, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For every place in a chunk the anchor's place and, by place, the hash of each possible anchor."""
    grams = rolling(chunk.values, windows.gram)
    places = np.uint64((1 << 20) - 1)
    low, length, span = (grams & ~places) | np.arange(len(grams), dtype=np.uint64), 1, windows.width - windows.gram + 1
    while 2 * length <= span:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    low = np.minimum(low[: len(low) - (span - length)], low[span - length :])
    return (low & places).astype(np.int64), grams


def runs(chunk: Chunk, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and document (by its position in the chunk) of each piece."""
    inside = np.zeros(len(places) + 1, np.int64)
    np.add.at(inside, chunk.first, 1)
    np.add.at(inside, np.minimum(chunk.first + chunk.size, len(places)), -1)
    valid = np.cumsum(inside[:-1]) > 0
    begins = valid.copy()
    begins[1:] &= (places[1:] != places[:-1]) | ~valid[:-1]
    begins[chunk.first] = True
    start = np.flatnonzero(begins)
    owner = np.searchsorted(chunk.first, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(places)), (chunk.first + chunk.size)[owner])
    return start, end - start, owner


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (anchors * np.uint64(ROW_FACTORS[row])) >> np.uint64(64 - CELL_BITS)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    return ((doc, text.as_py() or b"") for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)))


class Sketch(NamedTuple):
    """By row, the bits of the cells counted at least twice and the numbers of the cells with very many anchors."""

    repeated: np.ndarray
    frequent: list[np.ndarray]


def repeated_anchors(rows: DataFrame, windows: Windows) -> tuple[Sketch, int]:
    """Sketch of the anchors, and how many there were."""

    def count(batches):
        for batch in batches:
            found = []
            for chunk in chunks(_texts(batch), windows):
                places, grams = anchored(chunk, windows)
                found.append(grams[places[runs(chunk, places)[0]]])
            if not found:
                continue
            anchors = np.concatenate(found)
            slots, blocks, samples = [], [], []
            offset = int(np.bitwise_xor.reduce(anchors) % np.uint64(SAMPLED))
            for row in range(ROWS):
                at = np.sort(cells(anchors, row).astype(np.uint32))
                sample = at[offset::SAMPLED]
                at = at[np.append([True, True], at[2:] != at[:-2])[: len(at)]]
                block = at >> BLOCK_BITS
                cuts = np.flatnonzero(np.diff(block)) + 1
                slots.append(block[np.append(0, cuts)].astype(np.int32) + (row << (CELL_BITS - BLOCK_BITS)))
                blocks += [part.astype(np.uint16).tobytes() for part in np.split(at, cuts)]
                bounds = np.searchsorted(sample >> BLOCK_BITS, block[np.append(0, cuts)], "right")[:-1]
                samples += [part.astype(np.uint16).tobytes() for part in np.split(sample, bounds)]
            slot = np.concatenate(slots)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(blocks, pa.binary()), pa.array(samples, pa.binary())], ["slot", "cells", "sample"])

    def merge(table: pa.Table) -> pa.Table:
        at = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint16)
        bits = np.packbits(np.bincount(at, minlength=1 << BLOCK_BITS) > 1, bitorder="little").tobytes()
        sample = np.frombuffer(b"".join(table.column("sample").to_pylist()), np.uint16)
        frequent = np.flatnonzero(np.bincount(sample) >= FREQUENT).astype(np.uint16).tobytes()
        return pa.table({"slot": table.column("slot")[:1], "anchors": [len(at)], "bits": [bits], "frequent": [frequent]})

    counted = rows.mapInArrow(count, "slot int, cells binary, sample binary").groupBy("slot")
    merged = counted.applyInArrow(merge, "slot int, anchors long, bits binary, frequent binary").toArrow()
    sketch = np.zeros((ROWS << (CELL_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    frequent: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in range(ROWS)]
    for slot, bits, many in zip(merged.column("slot").to_pylist(), merged.column("bits"), merged.column("frequent").to_pylist()):
        sketch[slot] = np.frombuffer(bits.as_buffer(), np.uint8)
        row, block = divmod(slot, 1 << (CELL_BITS - BLOCK_BITS))
        frequent[row].append(np.frombuffer(many, np.uint16).astype(np.uint64) + np.uint64(block << BLOCK_BITS))
    return Sketch(sketch.reshape(ROWS, -1), [np.concatenate(parts) for parts in frequent]), sum(merged.column("anchors").to_pylist()) // ROWS


def are_frequent(frequent: list[np.ndarray], anchors: np.ndarray) -> np.ndarray:
    hit = np.full(len(anchors), all(map(len, frequent)))
    if hit.any():
        for row in range(ROWS):
            hit &= np.isin(cells(anchors, row), frequent[row])
    return hit


def estimated_repeated(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    hit = np.ones(len(anchors), bool)
    for row in range(ROWS):
        at = cells(anchors, row)
        hit &= (sketch[row][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return hit


def earlier_copies(content: np.ndarray, doc: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Whether equal content, told by one hash or two, occurs under a smaller document id."""
    order = np.lexsort((doc, content) if second is None else (doc, second, content))
    new = np.append(True, content[order][1:] != content[order][:-1])[: len(doc)]
    if second is not None:
        new[1:] |= second[order][1:] != second[order][:-1]
    lowest = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(doc), bool)
    later[order] = doc[order] > lowest
    return later


def joined_ranges(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of windows with those that touch in the same document made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[: len(doc)]
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(end, first) if len(first) else end


def dealt_pieces(documents: DataFrame, windows: Windows, body: Callable[[Chunk, np.ndarray, np.ndarray], list], sketch: Sketch, shards: int) -> DataFrame:
    """What each shard compares: pieces below ``shards``, single windows from there on, and settled ranges below zero."""
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def deal(batches):
        for batch in batches:
            both = [_pieces(chunk, windows, shared.value, body) for chunk in chunks(_texts(batch), windows)]
            if not both:
                continue
            for parts, single in ([pieces for pieces, _ in both], False), ([singles for _, singles in both], True):
                doc, start, count, anchor, content = (np.concatenate([part[i] for part in parts]) for i in range(5))
                if single:
                    second = np.concatenate([part.body for part in parts])
                    known = earlier_copies(content, doc, second)
                else:
                    bodies = [x for part in parts for x in part.body]
                    known = earlier_copies(content, doc)
                done = joined_ranges(doc[known], start[known], (start + count)[known])
                if len(done[0]):
                    yield _rows(-1 - (done[0] % shards), done[0], done[1], done[2])
                left = np.flatnonzero(~known)
                shard = (anchor[left] >> np.uint64(20)) % np.uint64(shards) + np.uint64(shards * single)
                left = left[np.argsort(shard, kind="stable")]
                shard = np.sort(shard)
                for some in np.split(np.arange(len(left)), np.flatnonzero(np.diff(shard)) + 1):
                    if len(some):
                        at = left[some]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(shard[some[0]])], pa.int32())]
                            + [pa.array([x.tobytes()]) for x in (doc[at], start[at].astype(np.uint32), count[at].astype(np.uint8), anchor[at], content[at])]
                            + [pa.array([second[at].tobytes() if single else b"".join([bodies[i] for i in at])])],
                            COLUMNS,
                        )

    return documents.mapInArrow(deal, "shard int, " + ", ".join(f"{name} binary" for name in COLUMNS[1:]))


def repeated_ranges(
    spark: SparkSession, documents: DataFrame, windows: Windows,
    body: Callable[[Chunk, np.ndarray, np.ndarray], list], compare: Callable[[Pieces], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """``id``, ``start``, ``end``: ranges of windows that also start in a document with a smaller id.

    ``documents`` has ``id`` (never null) and ``text`` as bytes. ``body`` gives each piece
    what ``compare`` needs to tell which of its windows an earlier document has; that
    returns the piece and the position in it of each such window.
    """
    sketch, anchors = repeated_anchors(documents, windows)
    shards = max(1, -(-anchors // ANCHORS_PER_SHARD)) * 4

    def resolve(table: pa.Table) -> pa.Table:
        raw = {name: b"".join(table.column(name).to_pylist()) for name in COLUMNS[1:]}
        pieces = Pieces(*(np.frombuffer(raw[name], kind) for name, kind in zip(COLUMNS[1:], KINDS)), raw["body"])
        doc, start, count = pieces.doc, pieces.start.astype(np.int64), pieces.count.astype(np.int64)
        if table.column("shard")[0].as_py() < 0:
            ranges = doc, start, np.frombuffer(raw["body"], np.int64)
        elif table.column("shard")[0].as_py() >= shards:
            known = earlier_copies(pieces.content, doc, np.frombuffer(raw["body"], np.uint64))
            ranges = joined_ranges(doc[known], start[known], start[known] + 1)
        else:
            known = earlier_copies(pieces.content, doc)
            piece, place = compare(pieces)
            single = start[piece] + place
            ranges = joined_ranges(
                np.concatenate([doc[known], doc[piece]]), np.concatenate([start[known], single]), np.concatenate([(start + count)[known], single + 1])
            )
        return pa.table(dict(zip(("id", "start", "end"), map(pa.array, ranges))))

    return stored(spark, dealt_pieces(documents, windows, body, sketch, shards).groupBy("shard").applyInArrow(resolve, "id long, start long, end long"), "repeated-ranges")


COLUMNS = ["shard", "doc", "start", "count", "anchor", "content", "body"]
KINDS = [np.int64, np.uint32, np.uint8, np.uint64, np.uint64]


def _rows(shard: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Ranges that are settled already, on their way past the shards."""
    order = np.argsort(shard, kind="stable")
    groups = [x for x in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(x)]
    pick = lambda values, kind: pa.array([values[x].astype(kind).tobytes() for x in groups], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([int(shard[x[0]]) for x in groups], pa.int32()), pick(doc, np.int64), pick(start, np.uint32), pick(start * 0, np.uint8)]
        + [pa.array([b""] * len(groups), pa.binary())] * 2 + [pick(end, np.int64)],
        COLUMNS,
    )


def _pieces(chunk: Chunk, windows: Windows, sketch: Sketch, body: Callable) -> tuple[Pieces, Pieces]:
    """Pieces that may be repeated, and the single windows of those with a frequent anchor."""
    places, grams = anchored(chunk, windows)
    start, count, owner = runs(chunk, places)
    anchor = grams[places[start]]
    kept = estimated_repeated(sketch.repeated, anchor)
    start, count, owner, anchor = start[kept], count[kept], owner[kept], anchor[kept]
    whole = rolling(chunk.values, windows.width)
    many = are_frequent(sketch.frequent, anchor)
    singles = _singles(chunk, windows, whole, start[many], count[many], owner[many])
    start, count, owner, anchor = start[~many], count[~many], owner[~many], anchor[~many]
    with np.errstate(over="ignore"):
        content = mixed(whole[start] * np.uint64(ROW_FACTORS[1]) + whole[start + count - 1] + count.astype(np.uint64))
    return Pieces(chunk.doc[owner], start - chunk.first[owner] + chunk.base[owner], count, anchor, content, body(chunk, start, count)), singles


def _singles(chunk: Chunk, windows: Windows, whole: np.ndarray, start: np.ndarray, count: np.ndarray, owner: np.ndarray) -> Pieces:
    """Each window of some pieces by itself, told by two hashes of all its tokens."""
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.repeat(owner, count)
    second = rolling(chunk.values, windows.width, ROW_FACTORS[1])[at] if len(at) else np.zeros(0, np.uint64)
    return Pieces(chunk.doc[owner], at - chunk.first[owner] + chunk.base[owner], np.ones_like(at), whole[at], whole[at], second)
