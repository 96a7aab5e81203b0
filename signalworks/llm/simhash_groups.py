"""Near-duplicate groups of texts whose SimHash fingerprints differ in few bits.

Fingerprints are compared through vantage-point trees. A small tree over a
sample deals the distinct fingerprints into shards by their Hamming distance
from vantage points; a fingerprint close to a boundary also visits the shard
behind it, which the triangle inequality proves to be enough. Each shard then
prunes its own pairs the same way. Shards return chains, not pairs, so a dense
group costs no more than its size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.exact_dedup import survivors
from signalworks.operators.components import connected_components
from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

SHARD_SIZE = 16_384
SAMPLES_PER_SHARD = 16
MAX_SAMPLE = 1 << 20
BRUTE_FORCE = 256
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' XXH64 values.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A text shorter than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, BLOCK):
        part = words[start : min(start + BLOCK, last) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if last > 1 or len(words) == shingle_words else [b" ".join(words)]
        values = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        ones += _set_bits(values)
    return int.from_bytes(np.packbits(ones * 2 > last, bitorder="little").tobytes(), "little")


def _set_bits(values: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255
    total = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        total += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return total


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a 64-bit integer; a null text counts as empty."""

    def score(batches):
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, "doc_id long, fingerprint long")


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def split(own: np.ndarray, guests: np.ndarray, vantage: np.uint64, radius: int, max_bits: int):
    """Both sides of a boundary: each with the points that live there and the guests that may have a partner there."""
    near, far = distances(own, vantage), distances(guests, vantage)
    inside = near <= radius
    return (
        (own[inside], np.concatenate([own[~inside & (near <= radius + max_bits)], guests[far <= radius + max_bits]])),
        (own[~inside], guests[far > radius - max_bits]),
    )


def build_tree(sample: np.ndarray, leaves: int):
    """Nested ``(vantage, radius, inside, outside)``; None is a leaf. A sample that can't be parted stays one leaf."""
    if leaves < 2 or len(sample) < 2:
        return None
    vantage = sample[0]
    away = distances(sample, vantage)
    radius = int(np.sort(away)[(len(away) - 1) // 2])
    inside = away <= radius
    if inside.all():
        return None
    return vantage, radius, build_tree(sample[inside], leaves // 2), build_tree(sample[~inside], leaves - leaves // 2)


def deal(tree, own: np.ndarray, guests: np.ndarray, max_bits: int, path: int = 1):
    """The shards that a tree gives to some fingerprints: ``(shard, own, guests)``."""
    if tree is None:
        yield path, own, guests
        return
    vantage, radius, inside, outside = tree
    for side, (child, (a, b)) in enumerate(zip((inside, outside), split(own, guests, vantage, radius, max_bits))):
        if len(a) or len(b):
            yield from deal(child, a, b, max_bits, 2 * path + side)


def close_chains(own: np.ndarray, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits``: each linked point with the smallest of its local group."""
    left, right, todo = [], [], [(own, guests)]
    while todo:
        own, guests = todo.pop()
        if not len(own) or len(own) + len(guests) < 2:
            continue
        if len(own) > BRUTE_FORCE:
            vantage = own[len(own) // 2]
            away = distances(own, vantage)
            radius = int(np.sort(away)[(len(away) - 1) // 2])
            if not (away <= radius).all():
                todo += split(own, guests, vantage, radius, max_bits)
                continue
        everyone = np.concatenate([own, guests])
        for start in range(0, len(own), BRUTE_FORCE):
            block = own[start : start + BRUTE_FORCE]
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ everyone) <= max_bits)
            other = a + start != b
            if other.any():
                nodes, roots = local_groups(block[a[other]], everyone[b[other]])
                left.append(nodes), right.append(roots)
    if not left:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return local_groups(np.concatenate(left), np.concatenate(right))


def local_groups(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every point of some links, with the smallest point that it reaches."""
    nodes, code = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = code[: len(left)], code[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for at in (a, b, root[a], root[b]):
            np.minimum.at(after, at, low)
        after = after[after]
        if (after == root).all():
            return nodes, nodes[root]
        root = after


def near_groups(spark: SparkSession, documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest reachable ``doc_id``) and ``root`` (a fingerprint that names the group).

    Documents link if their fingerprints differ in at most ``max_bits`` bits. Texts
    without words (null, empty) have fingerprint 0 and link like any other. Repeated
    ``doc_id`` rows each get their own row; a null ``doc_id`` never names a group
    unless all of its members are null.
    """
    prints = stored(spark, with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = _links(spark, distinct, max_bits)
    groups = connected_components(spark, links)
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "root"
    )


def _links(spark: SparkSession, distinct: DataFrame, max_bits: int) -> DataFrame:
    count = distinct.count()
    shards = -(-count // SHARD_SIZE)
    step = max(SHARD_SIZE // SAMPLES_PER_SHARD, -(-count // MAX_SAMPLE))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(step)) == 0).select("fingerprint").sort("fingerprint") if shards > 1 else None
    points = np.array([row[0] for row in sample.collect()], np.int64).view(np.uint64) if sample is not None else np.empty(0, np.uint64)
    tree = build_tree(np.random.default_rng(0).permutation(points), shards)

    def to_shards(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, own, guests in deal(tree, values, values[:0], max_bits):
                both = np.concatenate([own, guests]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(both), shard)), pa.array(both), pa.array(np.arange(len(both)) < len(own))], ["shard", "fingerprint", "own"]
                )

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        own = table.column("own").to_numpy()
        left, right = close_chains(values[own], values[~own], max_bits)
        return pa.table({"a": left.view(np.int64), "b": right.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(to_shards, "shard long, fingerprint long, own boolean")
    return dealt.groupBy("shard").applyInArrow(compare, "a long, b long")


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of every group, with all its columns: the one with the smallest ``doc_id``.

    Among rows that share this id, the one with the smallest fingerprint stays.
    Documents without an id stay only where their whole group has none.
    """

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text or b"") for text in texts], np.uint64).view(np.int64))

    rows = stored(spark, near_groups(spark, documents), "near-groups")
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias("first"))
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("fingerprint") == F.col("first.fingerprint"))
    verdicts = rows.join(first, "root").select("doc_id", F.col("fingerprint").alias("mark"), kept.alias("kept"))
    return survivors(spark, documents, verdicts, mark(F.col("text").cast("binary")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every landed document, fingerprints as 16 hexadecimal digits."""
    groups = near_groups(spark, read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
