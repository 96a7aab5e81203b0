"""Ranked search of a whole corpus for every item of a benchmark, by the words they share.

The index is partitioned by term: each term owner holds the postings of terms
about equally rare. Items travel in bundles. A bundle visits the owners one
after another, from rare to common terms, and carries sparse accumulators, the
score that each document has gathered so far. Every owner adds integer
contributions. Accumulators that can't reach the best places any more, even
with all terms still to come, are left behind, so the common terms, which most
documents hold, are only added where they matter.

Documents are dealt into blocks of bounded size and a bundle visits the owners
once for each block, so neither a common term nor a large corpus makes a task
large. Items are searched in lots whose words fit into every task's memory; a
larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

#: Words of a text: its bytes with A-Z in lower case and every other ASCII character but a-z and 0-9 turned into a space.
WORD_BYTES = bytes(at if at > 127 or chr(at).isalnum() else 32 for at in range(256)).lower()
#: Term owners, by the largest share of all documents that may hold one of their terms.
OWNER_SHARES = (1 / 256, 1 / 16, 1.0)
DOCUMENTS_PER_BLOCK = 4096
#: Words of the items that are searched in one pass; one longer item is searched alone.
WORDS_PER_LOT = 500_000
POSTINGS = "row long, doc_id long, n long, terms array<int>, counts array<int>"
BUNDLE = "block long, items array<int>, rows array<long>, doc_ids array<long>, scores array<long>"


class Lot(NamedTuple):
    """Items with their ids, the terms they hold (repeats included) and the number of each term."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


class Statistics(NamedTuple):
    """What a score needs from the whole corpus."""

    documents: int
    words: int
    weights: np.ndarray
    owners: np.ndarray


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def lots(items: DataFrame, words_per_lot: int = WORDS_PER_LOT):
    """The items in lots of at most ``words_per_lot`` words; one lot at a time is in memory."""
    ids, terms, numbers, size = [], [], {}, 0
    for row in items.select("item_id", F.col("text").cast("string").cast("binary")).toLocalIterator():
        words = words_of(row[1] or b"")
        if not words:
            continue
        if ids and size + len(words) > words_per_lot:
            yield Lot(ids, terms, numbers)
            ids, terms, numbers, size = [], [], {}, 0
        ids.append(row[0])
        terms.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
        size += len(words)
    if ids:
        yield Lot(ids, terms, numbers)


def postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with any word: a key ``row``, ``doc_id``, its words ``n`` and how often it holds which of the lot's terms."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(2):
                words = words_of(text.as_py() or b"")
                known = np.array([at for at in map(number, words) if at is not None], np.int32)
                found, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times)
            arrays = [pa.array(sizes, pa.int64()), _lists(terms, np.int32), _lists(counts, np.int32)]
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["row", "doc_id", "n", "terms", "counts"])
            yield found.filter(pa.array(np.array(sizes, np.int64) > 0))

    text = F.col("text").cast("string").cast("binary")
    return documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text).mapInArrow(count, POSTINGS)


def _lists(values: list[np.ndarray], kind) -> pa.Array:
    """A list column from one array for each row."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, kind), *values]).astype(kind)))


def statistics(index: DataFrame, terms: int) -> Statistics:
    """Numbers of documents and words, and each term's weight and owner."""

    def holders(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(terms, np.int64)
    counts = index.select("terms").mapInArrow(holders, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    for term, found in counts.toLocalIterator():
        frequency[term] = found
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    limits = np.array(OWNER_SHARES[:-1]) * documents
    return Statistics(documents, words, weights, np.searchsorted(limits, frequency, side="left"))


def contributions(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What terms with these weights and counts add to the scores of documents of these lengths."""
    relative = 25 + 75 * lengths * documents // max(words, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * relative))


def owned_postings(index: DataFrame, known: Statistics, blocks: int) -> DataFrame:
    """One row per document and owner that has terms of it: ``owner``, ``block``, ``row``, ``doc_id``, ``terms``, ``adds``."""
    shared = index.sparkSession.sparkContext.broadcast(known)

    def deal(batches):
        known = shared.value
        for batch in batches:
            row, doc, n, terms, counts = batch.columns
            sizes = terms.value_lengths().to_numpy()
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            place = np.repeat(np.arange(len(sizes)), sizes)
            adds = contributions(known.weights[terms], counts, n.to_numpy()[place], known.documents, known.words)
            owners = known.owners[terms]
            for owner in range(len(OWNER_SHARES)):
                own = owners == owner
                held = np.bincount(place[own], minlength=len(sizes))
                rows = np.flatnonzero(held)
                ends = pa.array(np.cumsum([0, *held[rows]]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), owner, np.int32)), row.take(pa.array(rows)), doc.take(pa.array(rows)),
                     pa.ListArray.from_arrays(ends, pa.array(terms[own])), pa.ListArray.from_arrays(ends, pa.array(adds[own]))],
                    ["owner", "row", "doc_id", "terms", "adds"],
                )

    rows = index.select("row", "doc_id", "n", "terms", "counts").mapInArrow(deal, "owner int, row long, doc_id long, terms array<int>, adds array<long>")
    return rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))


def owner_stage(lot_terms: list[np.ndarray], known: Statistics, owner: int, top: int):
    """What one term owner does with the bundle of a block."""
    last = owner == len(OWNER_SHARES) - 1
    terms_here = [terms[known.owners[terms] == owner] for terms in lot_terms]
    # A term adds less than its weight times a million.
    later = [int(known.weights[terms[known.owners[terms] > owner]].sum()) * 1_000_000 for terms in lot_terms]

    def visit(key: tuple, bundle: pa.Table, held: pa.Table) -> pa.Table:
        """The bundle with this owner's contributions; behind the last owner, each item's best documents."""
        old = [np.concatenate([np.empty(0, np.int64), *map(np.asarray, bundle.column(name).to_pylist())]).astype(np.int64) for name in ("items", "rows", "scores")]
        old_ids = [doc for row in bundle.column("doc_ids").to_pylist() for doc in row]
        own_rows = held.column("row").to_numpy()
        rows = np.unique(np.concatenate([old[1], own_rows]))
        ids = np.full(len(rows), None, object)
        ids[np.searchsorted(rows, old[1])] = old_ids
        ids[np.searchsorted(rows, own_rows)] = held.column("doc_id").to_pylist()
        # Rows in the order in which equal scores are ranked: by id, those without one last.
        order = np.array(sorted(range(len(rows)), key=lambda at: (ids[at] is None, ids[at] or 0, at)), np.int64)
        rank = np.empty(len(rows), np.int64)
        rank[order] = np.arange(len(rows))

        lists = held.column("terms").combine_chunks()
        flat = lists.flatten().to_numpy()
        place = np.repeat(rank[np.searchsorted(rows, own_rows)], lists.value_lengths().to_numpy())
        by_term = np.argsort(flat, kind="stable")
        flat, place = flat[by_term], place[by_term]
        adds = held.column("adds").combine_chunks().flatten().to_numpy()[by_term]

        carried = np.searchsorted(old[0], np.arange(len(terms_here) + 1))
        old_place = rank[np.searchsorted(rows, old[1])]
        found = []
        for item, terms in enumerate(terms_here):
            scores = np.zeros(len(rows), np.int64)
            own = slice(carried[item], carried[item + 1])
            scores[old_place[own]] = old[2][own]
            for low, high in zip(np.searchsorted(flat, terms, "left"), np.searchsorted(flat, terms, "right")):
                scores[place[low:high]] += adds[low:high]
            kept = np.flatnonzero(scores)
            if len(kept) > top:
                least = np.partition(scores[kept], -top)[-top]
                kept = kept[scores[kept] + later[item] >= least]
                if last:
                    kept = kept[np.argsort(-scores[kept], kind="stable")[: top]]
            if len(kept):
                found.append((np.full(len(kept), item), order[kept], scores[kept]))
        items, at, scores = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(
            {
                "block": pa.array([key[0].as_py()], pa.int64()), "items": pa.array([items], pa.list_(pa.int32())), "rows": pa.array([rows[at]], pa.list_(pa.int64())),
                "doc_ids": pa.array([list(ids[at])], pa.list_(pa.int64())), "scores": pa.array([scores], pa.list_(pa.int64())),
            }
        )

    return visit


def search_lot(spark: SparkSession, lot: Lot, documents: DataFrame, top: int) -> DataFrame:
    """``item`` (its place in the lot), ``doc_id`` and ``score`` of each item's best documents."""
    index = stored(spark, postings(documents, lot.numbers), "words")
    known = statistics(index, len(lot.numbers))
    blocks = max(1, -(-known.documents // DOCUMENTS_PER_BLOCK))
    owned = stored(spark, owned_postings(index, known, blocks), "owned-postings")
    bundles = spark.createDataFrame([], BUNDLE)
    for owner in range(len(OWNER_SHARES)):
        visit = owner_stage(lot.terms, known, owner, top)
        held = owned.where(F.col("owner") == owner).select("block", "row", "doc_id", "terms", "adds")
        bundles = bundles.groupBy("block").cogroup(held.groupBy("block")).applyInArrow(visit, BUNDLE)
    best = bundles.select(F.explode(F.arrays_zip("items", "rows", "doc_ids", "scores")).alias("found"))
    return best.select(F.col("found.items").alias("item"), F.col("found.doc_ids").alias("doc_id"), F.col("found.rows").alias("row"), F.col("found.scores").alias("score"))


def search(spark: SparkSession, items: DataFrame, documents: DataFrame, top: int = 10, words_per_lot: int = WORDS_PER_LOT) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` best documents for every item.

    Only documents with a score above 0 are returned; equal scores are ranked by
    ascending ``doc_id``. Texts that are null or have no words find nothing and
    are never found. Rows that repeat an ``item_id`` or ``doc_id``, or have
    none, count as items and documents of their own; documents without an id are
    ranked behind others with the same score. Other columns are not read.
    """
    found = None
    for lot in lots(items, words_per_lot):
        best = search_lot(spark, lot, documents, top)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(lot.ids)), "item int, item_id long")
        best = stored(spark, best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "found")
        found = best if found is None else found.unionByName(best)
    return found if found is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten landed documents that share most with each benchmark item."""
    return search(spark, read_table(spark, root, "benchmark"), read_table(spark, root, "documents"))
