"""Exact duplicate removal for corpora that arrive in batches.

What has been admitted is an immutable snapshot: its distinct text digests lie
in exact buckets, each with a static binary-fuse filter. An incoming batch is
first grouped by digest within itself; only its distinct digests are screened
by the filters, and only the few that pass are joined with the exact buckets
and compared byte by byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.llm.fuse_filter import FuseFilter, build, contains
from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

DIGESTS_PER_BUCKET = 50_000
#: Size of the bitmap that says which documents' texts may be needed: 16 MB for any input.
MARK_BITS, MARK_BLOCK_BITS = 27, 16


class Snapshot(NamedTuple):
    """``groups``: bucket, digest, keep_id, copies. ``filters``: one fuse filter per bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def with_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of its normalised text."""
    return documents.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.hash("digest"), F.lit(buckets))).withColumn("key", F.xxhash64("digest"))


def build_snapshot(spark: SparkSession, digests: DataFrame) -> Snapshot:
    """Freeze the distinct digests of ``doc_id, digest`` rows into buckets with a filter each."""
    plain = stored(spark, _groups(digests), "snapshot-groups")
    buckets = max(1, -(-plain.count() // DIGESTS_PER_BUCKET))
    groups = _in_buckets(plain, buckets)

    def to_filter(table: pa.Table) -> pa.Table:
        fuse = build(table.column("key").to_numpy().view(np.uint64))
        return pa.table({"bucket": table.column("bucket")[:1], **{name: [value] for name, value in fuse._asdict().items()}})

    filters = groups.select("bucket", "key").groupBy("bucket").applyInArrow(
        to_filter, "bucket int, seed long, segment_length long, segment_count long, cells binary"
    )
    return Snapshot(groups, stored(spark, filters, "snapshot-filters"), buckets)


def screen(snapshot: Snapshot, groups: DataFrame) -> DataFrame:
    """The groups of a batch whose digest passes the snapshot's filters: all known ones and few others."""

    def passing(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return left.slice(0, 0)
        row = right.to_pylist()[0]
        fuse = FuseFilter(*(row[name] for name in FuseFilter._fields))
        return left.filter(pa.array(contains(fuse, left.column("key").to_numpy().view(np.uint64))))

    batch = _in_buckets(groups, snapshot.buckets).select("digest", "keep_id", "copies", "bucket", "key")
    return batch.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(passing, batch.schema)


def possibly_among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, and few others.

    Ids are marked in a bitmap of fixed size, put together block by block, so that
    texts which nobody asks for are left out before a join has to move them.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << MARK_BITS))

    def merge(table: pa.Table) -> pa.Table:
        marks = np.zeros(1 << MARK_BLOCK_BITS, bool)
        marks[table.column("place").to_numpy() % len(marks)] = True
        return pa.table({"block": table.column("block")[:1], "bits": [np.packbits(marks, bitorder="little").tobytes()]})

    places = ids.select(place.alias("place")).distinct().withColumn("block", F.shiftright("place", MARK_BLOCK_BITS))
    bitmap = np.zeros((1 << (MARK_BITS - MARK_BLOCK_BITS), 1 << (MARK_BLOCK_BITS - 3)), np.uint8)
    for row in places.groupBy("block").applyInArrow(merge, "block long, bits binary").toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return documents.where(marked(place))


def known_groups(spark: SparkSession, snapshot: Snapshot, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Batch groups whose text is in the snapshot byte by byte.

    ``digest``, ``new_copies``, ``keep_id`` and ``old_copies``. ``documents`` holds the
    texts of both sides under their ids.
    """
    new = screen(snapshot, groups).select("digest", F.col("keep_id").alias("new_id"), F.col("copies").alias("new_copies"))
    old = snapshot.groups.select("digest", "keep_id", F.col("copies").alias("old_copies"))
    matched = stored(spark, new.join(old, "digest"), "matched-digests")
    sides = matched.select("digest", F.explode(F.array("new_id", "keep_id")).alias("doc_id"))
    needed = possibly_among(documents.select(F.col("doc_id").cast("long"), "text"), sides)
    texts = needed.join(sides, "doc_id").select(
        "digest", "doc_id", normalised(F.col("text")).alias("body")
    )
    unnamed = documents.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), normalised(F.col("text")).alias("body"))
    unnamed = unnamed.withColumn("digest", F.unhex(F.sha2("body", 256))).join(matched.where("new_id is null").select("digest"), "digest", "left_semi")
    texts = texts.unionByName(unnamed)
    texts = stored(spark, texts.where(F.unhex(F.sha2("body", 256)) == F.col("digest")), "matched-texts")
    right = texts.select("digest", F.col("doc_id").alias("keep_id"), F.col("body").alias("old_body"))
    left = texts.select(F.col("digest").alias("new_digest"), F.col("doc_id").alias("text_id"), "body")
    same = matched.join(left, (F.col("digest") == F.col("new_digest")) & F.col("new_id").eqNullSafe(F.col("text_id"))).join(right, ["digest", "keep_id"])
    return same.where("body = old_body").select("digest", "new_copies", "keep_id", "old_copies").distinct()


def duplicate_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal if they are identical after each run of ASCII white space
    became one space; null counts as empty. Of equal texts the smallest
    ``doc_id`` stays. The lower half of the ids forms the snapshot, the rest
    arrives as a batch, so the survivor is always the older document. Rows that
    repeat a ``doc_id`` share its verdict; a null ``doc_id`` belongs to the
    batch and stays only if all documents of its group have none.
    """
    digests = stored(spark, with_digests(documents), "digests")
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_old = F.coalesce(F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    snapshot = build_snapshot(spark, digests.where(is_old))
    batch = stored(spark, _groups(digests.where(~is_old)), "batch-groups")
    known = stored(spark, known_groups(spark, snapshot, batch, documents), "known-groups")
    both = F.col("new_copies") + F.col("old_copies")
    old = snapshot.groups.join(known.select("digest", "new_copies"), "digest", "left").select(
        "digest", F.lit(True).alias("old"), "keep_id", (F.col("copies") + F.coalesce("new_copies", F.lit(0))).alias("group_size")
    )
    new = batch.join(known.select("digest", F.col("keep_id").alias("old_id"), both.alias("all_copies")), "digest", "left").select(
        "digest", F.lit(False).alias("old"), F.coalesce("old_id", "keep_id").alias("keep_id"), F.coalesce("all_copies", "copies").alias("group_size")
    )
    rows = digests.withColumn("old", is_old).join(old.unionByName(new), ["digest", "old"])
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with all its columns.

    It has the group's smallest ``doc_id``; among several rows with that id any
    one stays. Rows that share an id but not their text are judged separately,
    and so are rows without an id: they stay only if no equal text has one.
    """
    groups = duplicate_groups(spark, documents).select("doc_id", F.col("digest").alias("mark"), "kept")
    return survivors(spark, documents, groups, F.unhex(F.sha2(normalised(F.col("text")), 256)))


def survivors(spark: SparkSession, documents: DataFrame, verdicts: DataFrame, mark: Column) -> DataFrame:
    """The documents whose ``doc_id`` and ``mark`` have a ``kept`` verdict, one row for each such pair.

    ``verdicts`` holds a row for each document. ``mark`` tells apart texts under the
    same id; it is only computed where an id is missing or repeated, so that the
    other texts are left out by their id alone.
    """
    verdicts = stored(spark, verdicts, "verdicts")
    ids = verdicts.groupBy("doc_id").agg((F.isnull("doc_id") | (F.count("*") > 1)).alias("shared"), F.count_if("kept").alias("stay"))
    touched = stored(spark, ids.where("shared OR stay = 0").select(F.col("doc_id").alias("__doc_id"), "shared"), "touched-ids")
    plain = documents.join(touched, F.col("doc_id").eqNullSafe(F.col("__doc_id")), "left_anti")
    shared = touched.where("shared")
    if shared.isEmpty():
        return plain
    pairs = verdicts.where("kept").select(F.col("doc_id").alias("__kept_id"), F.col("mark").alias("__kept_mark")).distinct()
    marked = documents.join(shared, F.col("doc_id").eqNullSafe(F.col("__doc_id")), "left_semi").withColumn("__mark", mark)
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__mark") == F.col("__kept_mark"))
    picked = marked.join(pairs, same, "left_semi").dropDuplicates(["doc_id", "__mark"])
    return plain.unionByName(picked.select(*documents.columns))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which landed documents repeat another's text, and which one stays; digests in hexadecimal."""
    groups = duplicate_groups(spark, read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
