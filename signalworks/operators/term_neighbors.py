"""Exact closest rows by weighted terms: the references with the highest dot product for every query.

Queries and references are packed into blocks, and each block of queries meets
each block of references in a task of its own. A task adds up the scores of
one slice of rows against another and keeps only each query's best, so a term that
many rows share never turns into a table of pairs. Blocks grow with the square
root of the table; slices have a fixed size. Where a table is compared with itself,
two blocks meet once, for both directions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from signalworks.operators.stored import stored

#: Two tables of this many postings meet in one task; the number of tasks grows with the tables.
POSTINGS_PER_TASK = 1 << 16
QUERY_ROWS, REFERENCE_ROWS = 1024, 4096
#: Frequent terms that are multiplied at once, and products of rare ones that are added at once.
FREQUENT_TERMS, RARE_PRODUCTS = 1024, 1 << 21
#: Scores this close count as equal; sums of the same weights differ by their order.
DECIMALS = 12


class Slice(NamedTuple):
    """Postings of ``rows`` rows from row ``first`` on, in ascending order of their terms."""

    first: int
    rows: int
    place: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def _packed(spark: SparkSession, postings: DataFrame, terms: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``id, term, weight`` rows as one row per block, and the number of blocks."""
    rows = stored(spark, postings.where("id IS NOT NULL").join(terms, "term").select("id", "term_id", "weight"), name)
    count = max(1, int(np.ceil(np.sqrt(rows.count() / POSTINGS_PER_TASK))))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids = pc.unique(table.column("id").combine_chunks())
        ids = ids.take(pc.sort_indices(ids))
        place, term = pc.index_in(table.column("id"), ids).to_numpy(), table.column("term_id").to_numpy()
        order = np.lexsort((place, term))
        packed = {"place": place.astype(np.int32), "term": term, "weight": table.column("weight").to_numpy()}
        return pa.table({
            "block": pa.array([key[0].as_py()], pa.int64()), "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            **{column: [values[order].tobytes()] for column, values in packed.items()},
        })

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return dealt.groupBy("block").applyInArrow(pack, f"block long, ids array<{kind}>, place binary, term binary, weight binary"), count


def _slices(table: pa.Table, size: int) -> tuple[pa.Array, list[Slice]]:
    """The ids of a packed block and its postings, ``size`` rows at a time."""
    ids = table.column("ids").combine_chunks().flatten()
    place, term, weight = (np.frombuffer(table.column(name)[0].as_py(), kind) for name, kind in (("place", np.int32), ("term", np.int64), ("weight", np.float64)))
    part = place // size
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(-(-len(ids) // size) + 1))
    chosen = [order[low:high] for low, high in zip(ends, ends[1:])]
    return ids, [Slice(at * size, min(size, len(ids) - at * size), place[own] - at * size, term[own], weight[own]) for at, own in enumerate(chosen)]


def _dense(part: Slice, terms: np.ndarray) -> np.ndarray:
    """A row for each of ``terms`` with its weight in every row of the slice."""
    at = np.searchsorted(terms, part.term)
    known = at < len(terms)
    known[known] = terms[at[known]] == part.term[known]
    out = np.zeros((len(terms), part.rows))
    out[at[known], part.place[known]] = part.weight[known]
    return out


def _scores(asked: Slice, offered: Slice, rare: int) -> np.ndarray:
    """Dot products of all rows of two slices; terms in at most ``rare`` offered rows are looked up one by one."""
    scores = np.zeros((asked.rows, offered.rows))
    low, high = np.searchsorted(offered.term, asked.term), np.searchsorted(offered.term, asked.term, side="right")
    found = high - low
    frequent = np.unique(asked.term[found > rare])
    for at in range(0, len(frequent), FREQUENT_TERMS):
        terms = frequent[at : at + FREQUENT_TERMS]
        scores += _dense(asked, terms).T @ _dense(offered, terms)
    single = np.flatnonzero((found > 0) & (found <= rare))
    lots = np.cumsum(found[single]) // RARE_PRODUCTS
    for own in np.split(single, np.flatnonzero(np.diff(lots)) + 1):
        count = found[own]
        other = np.arange(count.sum()) + np.repeat(low[own] - np.cumsum(count) + count, count)
        cell = np.repeat(asked.place[own].astype(np.int64) * offered.rows, count) + offered.place[other]
        np.add.at(scores.reshape(-1), cell, np.repeat(asked.weight[own], count) * offered.weight[other])
    return scores


def _first(row: np.ndarray, column: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, equal ones by ascending column."""
    order = np.lexsort((column, -score, row))
    row = row[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[order][kept], score[order][kept]


def closest(spark: SparkSession, queries: DataFrame, references: DataFrame, terms: DataFrame, k: int, rare: int = 256, others_only: bool = False) -> DataFrame:
    """``query``, ``rank`` (from 1), ``reference`` and ``score`` of up to ``k`` references that share a term with each query.

    Both tables hold ``id, term, weight`` with positive weights and one row per id and
    term, ``terms`` a row for each ``term`` of the references. Equal scores are placed by ascending reference. ``others_only`` leaves
    out the reference with the query's own id.
    """
    terms = stored(spark, terms.withColumn("term_id", F.monotonically_increasing_id()), "terms")
    kinds_of = [to_arrow_type(side.schema["id"].dataType) for side in (queries, references)]
    empty = pa.table({"query": pa.array([], kinds_of[0]), "reference": pa.array([], kinds_of[1]), "score": pa.array([], pa.float64())})
    asked, parts = _packed(spark, queries, terms, "query-postings")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return empty
        (names, own), (ids, others) = _slices(left, QUERY_ROWS), _slices(right, REFERENCE_ROWS)
        self_at = pc.fill_null(pc.index_in(names, ids), -1).to_numpy(zero_copy_only=False) if others_only else np.full(len(names), -1)
        best = []
        for part in own:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for other in others:
                scores = _scores(part, other, rare)
                away = self_at[part.first : part.first + part.rows] - other.first
                inside = np.flatnonzero((away >= 0) & (away < other.rows))
                scores[inside, away[inside]] = 0
                least = np.partition(scores, -k, axis=1)[:, -k, None] if other.rows > k else 0
                row, column = np.nonzero((scores > 0) & (scores >= least - 10.0**-DECIMALS))
                found.append(_first(row + part.first, column + other.first, np.round(scores[row, column], DECIMALS), k))
            best.append(_first(*map(np.concatenate, zip(*found)), k))
        row, column, score = map(np.concatenate, zip(*best))
        return pa.table({"query": names.take(pa.array(row)), "reference": ids.take(pa.array(column)), "score": score})

    def meet_both_ways(pair: pa.Table) -> pa.Table:
        if pair.num_rows == 2:
            one, two = pair.slice(0, 1), pair.slice(1)
            return pa.concat_tables([meet(one, two), meet(two, one)])
        return meet(pair, pair) if pair.column("block")[0] == pair.column("other")[0] else empty

    numbered = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")))
    kinds = [side.schema["id"].dataType.simpleString() for side in (queries, references)]
    schema = f"query {kinds[0]}, reference {kinds[1]}, score double"
    if references is queries:
        pairs = asked.withColumn("other", numbered(parts)).groupBy(F.least("block", "other"), F.greatest("block", "other")).applyInArrow(meet_both_ways, schema)
    else:
        offered, blocks = _packed(spark, references, terms, "reference-postings")
        left = asked.withColumn("other", numbered(blocks)).groupBy("block", "other")
        right = offered.withColumn("other", numbered(parts)).groupBy("other", "block")
        pairs = left.cogroup(right).applyInArrow(meet, schema)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "reference"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "reference", "score")
