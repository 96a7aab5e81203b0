"""Exact k nearest neighbours, and the local outlier factor built on them.

Queries and points are dealt into blocks, and each block of queries meets each
block of points in a task of its own, which keeps the k nearest of every
query. Far outliers and crowded places cost no more than other rows, and no pairs
are written beyond those k. Blocks grow with the square root of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from signalworks.operators.stored import stored

LRD_EPS = 1e-10
#: Two tables of this many rows meet in one task; the number of tasks grows with the tables.
ROWS_PER_TASK = 1 << 12
#: Distances that a task holds at a time.
DISTANCES = 1 << 21


def _nearest(asked: np.ndarray, own: np.ndarray, points: np.ndarray, k: int):
    """(query, point, distance) of the ``k`` nearest points, ties by their order; ``own`` is each query's own point or -1."""
    step = max(1, DISTANCES // len(points))
    for at in range(0, len(asked), step):
        part, self_at = asked[at : at + step], own[at : at + step]
        distance = np.sqrt(sum((part[:, i, None] - points[None, :, i]) ** 2 for i in range(points.shape[1])))
        known = np.flatnonzero(self_at >= 0)
        distance[known, self_at[known]] = np.inf
        limit = np.partition(distance, k - 1, axis=1)[:, k - 1, None] if len(points) > k else np.inf
        row, column = np.nonzero((distance <= limit) & (distance < np.inf))
        order = np.lexsort((column, distance[row, column], row))
        row, column = row[order], column[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[kept] + at, column[kept], distance[row[kept], column[kept]]


def knn(queries: DataFrame, points: DataFrame, qid: str, pid: str, features: Sequence[str], k: int,
        exclude_self: bool = False) -> DataFrame:
    """(qid, pid, dist, rank) for the exact ``k`` nearest points of every query (Euclidean), ties by pid."""
    sides, counts, kinds = [], [], []
    for table, key in ((queries, qid), (points, pid)):
        counts.append(max(1, math.ceil(math.sqrt(table.count() / ROWS_PER_TASK))))
        kinds.append(table.schema[key].dataType)
        sides.append(table.select(F.col(key).alias("id"), *[F.col(c).cast("double") for c in features]))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = sides[0].withColumn("part", block(counts[0])).withColumn("block", every(counts[1]))
    offered = sides[1].withColumn("block", block(counts[1])).withColumn("part", every(counts[0]))
    schema = pa.schema([("q", to_arrow_type(kinds[0])), ("p", to_arrow_type(kinds[1])), ("dist", pa.float64())])

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return schema.empty_table()
        right = right.sort_by("id")
        x, y = (np.column_stack([side.column(c).to_numpy() for c in features]) for side in (left, right))
        own = np.full(len(x), -1)
        if exclude_self:
            own = pc.fill_null(pc.index_in(left.column("id"), right.column("id").combine_chunks()), -1).to_numpy()
        row, column, distance = map(np.concatenate, zip(*_nearest(x, own, y, k)))
        return pa.table([left.column("id").take(pa.array(row)), right.column("id").take(pa.array(column)), pa.array(distance)], schema=schema)

    ddl = f"q {kinds[0].simpleString()}, p {kinds[1].simpleString()}, dist double"
    met = asked.groupBy("part", "block").cogroup(offered.groupBy("part", "block")).applyInArrow(meet, ddl)
    rank = F.row_number().over(Window.partitionBy("q").orderBy("dist", "p"))
    best = met.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("q").alias(qid), F.col("p").alias(pid), "dist", "rank")


def local_outlier_factor(train: DataFrame, queries: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """LOF of every query row against the training rows (novelty scoring): (key, score), higher is more unusual."""
    points = train.select(F.col(key).alias("_o"), *features)
    nn_train = stored(train.sparkSession, knn(train, points, key, "_o", features, k, exclude_self=True), "neighbours")
    kdist = nn_train.filter(F.col("rank") == k).select(F.col(key).alias("_o"), F.col("dist").alias("_kdist"))
    reach = F.greatest(F.col("dist"), F.col("_kdist"))
    lrd_train = nn_train.join(kdist, "_o").groupBy(key).agg((F.lit(1.0) / (F.avg(reach) + F.lit(LRD_EPS))).alias("_lrd"))
    nn_q = knn(queries, points, key, "_o", features, k)
    lrd_o = lrd_train.select(F.col(key).alias("_o"), F.col("_lrd").alias("_lrd_o"))
    j = nn_q.join(kdist, "_o").join(lrd_o, "_o")
    per_q = j.groupBy(key).agg(
        (F.lit(1.0) / (F.avg(reach) + F.lit(LRD_EPS))).alias("_lrd_q"), F.avg("_lrd_o").alias("_mean_lrd_o")
    )
    return per_q.select(key, (F.col("_mean_lrd_o") / F.col("_lrd_q")).alias("score"))
