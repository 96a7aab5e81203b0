"""Isolation forest on Spark: trees grown per subsample group, scored with a broadcast node table.

Each tree sees a random subsample of at most ``sample_size`` rows. Rows are
assigned to trees by a seeded hash, so a row joins only the trees that pick
it and the subsamples together hold about ``trees x sample_size`` rows
whatever the table size. Trees grow in ``applyInPandas``, one group per tree;
the node table they produce is bounded by ``trees x (2 x sample_size - 1)``
rows, checked before it is broadcast. Scoring streams Arrow batches through
all trees with vectorised NumPy in ``mapInPandas``.

Score = 2 ** (-E[h(x)] / c(n)), with h the path length (plus c(size) at an
external node) and c the average unsuccessful-search length of a binary
search tree, so higher means more isolated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"
EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Grow one tree over ``x``; nodes are (node, feature, threshold, left, right, size), -1 for leaves."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, 0)]
    while stack:
        idx, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx)])
        if parent >= 0:
            nodes[parent][3 + side] = me
        if depth >= height_limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        nodes[me][1], nodes[me][2] = f, t
        go_left = sub[:, f] < t
        stack.append((idx[~go_left], depth + 1, me, 1))
        stack.append((idx[go_left], depth + 1, me, 0))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(df: DataFrame, key_cols: Sequence[str], features: Sequence[str], trees: int = 250,
                         sample_size: int = 256, seed: int = 7) -> DataFrame:
    """Node table of an isolation forest over ``df`` (features must be non-null)."""
    n = df.count()
    psi = min(sample_size, n)
    # Keep each row for a tree with probability 2 psi / n, then cap each tree at psi rows by hash order.
    rate = min(1.0, 2.0 * psi / max(n, 1))
    key = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    u = lambda t: (F.abs(F.xxhash64(key, t)) % F.lit(1 << 30)) / F.lit(float(1 << 30))
    picks = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: u(t) < F.lit(rate))
    sampled = df.select(F.explode(picks).alias("tree"), F.xxhash64(key, F.lit(-1)).alias("_order"), *features)
    capped = sampled.withColumn("_rn", F.row_number().over(Window.partitionBy("tree").orderBy("_order"))).filter(
        F.col("_rn") <= psi
    ).drop("_rn", "_order")
    height = int(math.ceil(math.log2(max(psi, 2))))
    cols = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1_000_003 + tree)
        nodes = _grow(pdf[cols].to_numpy(dtype="float64"), rng, height)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32", "size": "int32"})

    return capped.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).withColumn("psi", F.lit(psi))


def score_isolation_forest(df: DataFrame, nodes: DataFrame, features: Sequence[str], out_col: str = "score",
                           max_nodes: int = 250 * 511) -> DataFrame:
    """Append the anomaly score to every row of ``df`` using a fitted node table."""
    table = nodes.toPandas()
    if len(table) > max_nodes:
        raise ValueError(f"node table has {len(table)} rows, above the broadcast bound {max_nodes}")
    psi = int(table["psi"].iloc[0]) if len(table) else 1
    forest = []
    for _, t in table.sort_values(["tree", "node"]).groupby("tree"):
        leaf_extra = np.array([average_path(s) for s in t["size"]], dtype="float64")
        forest.append((t["feature"].to_numpy(), t["threshold"].to_numpy(), t["left"].to_numpy(), t["right"].to_numpy(), leaf_extra))
    bc = df.sparkSession.sparkContext.broadcast((forest, average_path(psi)))
    cols = list(features)
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, T.DoubleType())])

    def score(batches):
        trees, norm = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            total = np.zeros(len(x))
            for feat, thr, left, right, extra in trees:
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    idx = np.flatnonzero(active)
                    cur = node[idx]
                    go_left = x[idx, feat[cur]] < thr[cur]
                    node[idx] = np.where(go_left, left[cur], right[cur])
                    depth[idx] += 1.0
                    active[idx] = feat[node[idx]] >= 0
                total += depth + extra[node]
            mean_path = total / max(len(trees), 1)
            pdf[out_col] = np.power(2.0, -mean_path / norm) if norm > 0 else 0.5
            yield pdf

    return df.mapInPandas(score, schema)
