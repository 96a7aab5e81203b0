"""Grid-join nearest neighbours and local outlier factor against brute force; filing anomaly flags."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from signalworks.operators import neighbors
from signalworks.operators.neighbors import knn, local_outlier_factor
from signalworks.plans import filing_anomalies as fa


def _points(seed, n, spread):
    rnd = random.Random(seed)
    pts = [(i, rnd.gauss(0, spread), rnd.gauss(0, spread), rnd.gauss(0, 1)) for i in range(n)]
    return pts + [(n, 40.0, -30.0, 5.0), (n + 1, 41.0, -29.0, 5.5)]


def _brute_knn(queries, points, k, exclude_self):
    out = {}
    for q in queries:
        d = sorted((math.dist(q[1:], p[1:]), p[0]) for p in points if not (exclude_self and p[0] == q[0]))
        out[q[0]] = [pid for _, pid in d[:k]]
    return out


def test_knn_is_exact_including_far_points(spark):
    pts = _points(1, 120, 1.0)
    df = spark.createDataFrame(pts, "id int, a double, b double, c double")
    got = {}
    points = df.withColumnRenamed("id", "pid")
    for r in knn(df, points, "id", "pid", ["a", "b", "c"], 5, exclude_self=True).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append(r["pid"])
    assert got == _brute_knn(pts, pts, 5, True)


def _brute_lof(train, queries, k):
    x = np.array([p[1:] for p in train])
    def nn(v, skip=None):
        d = [(math.dist(v, x[j]), j) for j in range(len(x)) if j != skip]
        return sorted(d)[:k]
    kdist = [nn(x[i], i)[-1][0] for i in range(len(x))]
    lrd = [1 / (np.mean([max(d, kdist[j]) for d, j in nn(x[i], i)]) + 1e-10) for i in range(len(x))]
    out = {}
    for q in queries:
        neigh = nn(np.array(q[1:]))
        lrd_q = 1 / (np.mean([max(d, kdist[j]) for d, j in neigh]) + 1e-10)
        out[q[0]] = np.mean([lrd[j] for _, j in neigh]) / lrd_q
    return out


def test_lof_matches_brute_force(spark):
    train = _points(2, 60, 1.0)[:60]
    queries = [(1000 + i, *p[1:]) for i, p in enumerate(_points(3, 10, 1.5))]
    schema = "id int, a double, b double, c double"
    got = {r["id"]: r["score"] for r in local_outlier_factor(
        spark.createDataFrame(train, schema), spark.createDataFrame(queries, schema), "id", ["a", "b", "c"], 6).collect()}
    want = _brute_lof(train, queries, 6)
    assert set(got) == set(want)
    assert all(abs(got[i] - want[i]) < 1e-6 * max(1.0, want[i]) for i in want)
    assert got[1010] > 3 and got[1011] > 3


def test_filing_flags(spark, sf001):
    out = fa.filing_anomaly_scores(spark, sf001).persist()
    assert out.count() == out.select("cik", "period").distinct().count() > 0
    assert {r["split"] for r in out.select("split").distinct().collect()} <= {"calibration", "test"}
    cal = out.filter(F.col("split") == "calibration")
    assert cal.filter("flagged").count() < cal.count()


def test_query_far_outside_finds_its_neighbours(spark):
    grid = [(5 * a + b, float(a), float(b)) for a in range(5) for b in range(5)]
    points = spark.createDataFrame(grid, "pid int, a double, b double")
    far = spark.createDataFrame([(0, 100.0, 100.0), (1, -3.0, 2.0)], "id int, a double, b double")
    found = knn(far, points, "id", "pid", ["a", "b"], 3).orderBy("id", "rank").collect()
    assert [row["pid"] for row in found] == [24, 19, 23, 2, 1, 3]


def test_knn_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_PER_TASK", 20)
    pts = _points(5, 150, 1.0)
    df = spark.createDataFrame(pts, "id int, a double, b double, c double")
    got = {}
    for r in knn(df, df.withColumnRenamed("id", "pid"), "id", "pid", ["a", "b", "c"], 4, exclude_self=True).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append(r["pid"])
    assert got == _brute_knn(pts, pts, 4, True)
