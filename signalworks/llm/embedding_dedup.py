"""Near-duplicate embeddings through binary codes learnt by iterative quantisation.

A rotation is learnt so that the signs of the rotated vectors form balanced codes
that keep neighbours together. Codes are cut into substrings, one hash table
each; vectors that share a substring are candidates and are compared by their
original values. Equal vectors count as one with several copies.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.simhash_groups import local_groups
from signalworks.operators.components import connected_components
from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

#: Vectors that the rotations are fitted on; every vector is indexed.
FIT_ROWS = 10_000
BUCKET_ROWS = 64
BLOCK_ROWS = 2048
MISSED_SHARE = 5e-4
MOST_TABLES, LEAST_BITS = 64, 4
#: Share of the vectors that may be shorter, after centring, than the plan assumes.
SHORTEST = 0.01


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """An orthogonal matrix whose product with centred vectors lies close to the corners of a cube."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds if len(vectors) else 0):
        left, _, right = np.linalg.svd(np.where(vectors @ rotation > 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def table_plan(rows: int, least_cosine: float) -> tuple[int, int]:
    """Bits per substring and number of tables.

    Substrings grow with the data to keep buckets small; there are as many tables as
    it takes for a pair at the threshold to share one almost surely. Where that
    would take very many tables, substrings are shorter and buckets larger.
    """
    bits = min(24, max(8, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS))))
    equal = 1 - math.acos(least_cosine) / math.pi
    tables = lambda bits: math.ceil(math.log(MISSED_SHARE) / math.log(1 - equal**bits))
    while bits > LEAST_BITS and tables(bits) > MOST_TABLES:
        bits -= 1
    return bits, tables(bits)


def centred_cosine(vectors: list[np.ndarray], least_cosine: float) -> float:
    """The cosine that pairs at ``least_cosine`` still have once the mean vector is taken away.

    What vectors have in common makes them look alike; without it they are shorter,
    and the same distance is a wider angle. Nearly the shortest of the vectors counts.
    """
    if not vectors:
        return least_cosine
    left = np.linalg.norm(np.array(vectors) - np.mean(vectors, axis=0), axis=1)
    return max(0.0, 1 - (1 - least_cosine) / max(np.quantile(left, SHORTEST), 1e-9) ** 2)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, unit ``vector`` as 64-bit bytes and a ``key`` that equal vectors share; null if it can't link."""

    def unit(batches):
        for batch in batches:
            vectors, keys = [], []
            for values in batch.column(2).to_pylist():
                vector = np.array([np.nan if x is None else x for x in values or []], np.float64)
                norm = np.linalg.norm(vector) if len(vector) and np.isfinite(vector).all() else 0.0
                good = 0 < norm < np.inf
                vectors.append((vector / norm).tobytes() if good else None)
                keys.append(hashlib.sha1(vector.tobytes()).digest() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "label", "vector", "key"])

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(unit, "vec_id long, label string, vector binary, key binary")


def near_embeddings(spark: SparkSession, embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link if their labels are equal and their cosine reaches ``least_cosine``.
    Vectors that are null, empty, zero or hold null or non-finite values, and those
    without a label or id, link with nothing; so do vectors of different lengths.
    """
    rows = stored(spark, usable(embeddings), "unit-vectors")
    linkable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(
        spark, rows.where(linkable).groupBy("label", "key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector-classes"
    )
    found = stored(spark, _compared(spark, classes, least_cosine), "vector-links")
    chains = found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(spark, chains)
    known = classes.select("label", "key", "id", "copies").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "label", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    joined = rows.withColumn("label", F.when(linkable, F.col("label"))).join(known, ["label", "key"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _compared(spark: SparkSession, classes: DataFrame, least_cosine: float) -> DataFrame:
    """``id``, ``links`` (copies of its partners) and ``other`` (a member of its group) from every bucket."""
    count = classes.count()
    part = min(1.0, FIT_ROWS / max(1, count))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(part * (1 << 20))).orderBy("id").select("vector").toArrow().column(0).to_pylist()
    by_size: dict[int, list] = {}
    for vector in sample:
        by_size.setdefault(len(vector) // 8, []).append(np.frombuffer(vector))
    widest = min((centred_cosine(vectors, least_cosine) for vectors in by_size.values() if len(vectors) > 1), default=least_cosine)
    bits, tables = table_plan(count // max(1, classes.select("label").distinct().count()), min(widest, least_cosine))
    models = {}
    for size, vectors in by_size.items():
        centre = np.mean(vectors, axis=0)
        turns = -(-bits * tables // size)
        models[size] = centre, np.hstack([learn_rotation(np.array(vectors) - centre, seed) for seed in range(turns)])[:, : bits * tables]

    def codes(vector: np.ndarray) -> np.ndarray:
        size = len(vector)
        if size not in models:
            turns = -(-bits * tables // size)
            models[size] = np.zeros(size), np.hstack([learn_rotation(np.empty((0, size)), seed) for seed in range(turns)])[:, : bits * tables]
        centre, rotation = models[size]
        return ((vector - centre) @ rotation > 0).reshape(tables, bits) @ (1 << np.arange(bits))

    def index(batches):
        for batch in batches:
            found = [codes(np.frombuffer(vector)).astype(np.int32).tolist() for vector in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["id", "codes"])

    coded = classes.join(classes.select("id", "vector").mapInArrow(index, "id long, codes array<int>"), "id")
    coded = stored(spark, coded.select("id", "label", F.octet_length("vector").alias("size"), "copies", "vector", "codes"), "vector-codes")
    key = ["label", "size", "table", "code"]
    places = coded.select("id", "label", "size", F.posexplode("codes").alias("table", "code"))
    blocks = places.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").select(*key, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    entries = coded.select("*", F.posexplode("codes").alias("table", "code")).join(blocks, key)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = entries.withColumn("block", own).withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "copies", "vector", "codes", *key, "block", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(name).to_numpy() for name in ("id", "copies", "block"))
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        code = np.array(table.column("codes").to_pylist())
        at, low, high = (table.column(name)[0].as_py() for name in ("table", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, chains = np.zeros(len(ids), np.int64), []
        for start in range(0, len(left), 512):
            some = left[start : start + 512]
            a, b = np.nonzero(vectors[some] @ vectors[right].T >= least_cosine)
            a, b = some[a], right[b]
            a, b = (a[a < b], b[a < b]) if low == high else (a, b)
            new = ~(code[a, :at] == code[b, :at]).any(axis=1)
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
            if new.any():
                chains.append(local_groups(ids[a[new]], ids[b[new]]))
        counted = np.flatnonzero(links)
        nodes, roots = (np.concatenate(x) for x in zip(*chains)) if chains else (ids[:0], ids[:0])
        return pa.table({
            "id": np.concatenate([ids[counted], nodes]), "links": np.concatenate([links[counted], np.zeros(len(nodes), np.int64)]),
            "other": pa.array(np.concatenate([ids[counted], roots]), mask=np.arange(len(counted) + len(nodes)) < len(counted)),
        })

    return dealt.groupBy(*key, "low", "high").applyInArrow(compare, "id long, links long, other long")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and survivor for every landed embedding."""
    return near_embeddings(spark, read_table(spark, root, "embeddings"))
