import math
import random

import numpy as np
import pytest

from signalworks.operators.evaluation import budget_capture, classification_report, ranking_quality, reliability_table, selective_accuracy
from signalworks.operators.ordering import with_sums_before
from signalworks.operators.stats import grouped_quantiles, higher_quantile


def test_sums_before_with_extreme_values_and_a_null_group(spark):
    values = [-math.inf, -3.0, -1e300, 0.0, 1e-9, 2.0, 2.5, 1e12, math.inf, math.nan]
    rows = [(g, v, i + 1) for g in ("a", None) for i, v in enumerate(values)]
    got = with_sums_before(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"]).collect()
    assert len(got) == 20
    place = {repr(v): i for i, v in enumerate(sorted(values[:-1]) + [math.nan])}
    weight = {repr(v): i + 1 for i, v in enumerate(values)}
    for r in got:
        assert r["total_n"] == 55
        assert r["before_n"] == sum(weight[v] for v, p in place.items() if p < place[repr(r["v"])])


def test_quantiles_match_numpy_on_skewed_values(spark):
    rng = random.Random(5)
    rows = [("hot", rng.paretovariate(0.6)) for _ in range(900)] + [("one", 4.0)] + [(None, float(i)) for i in range(10)] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99]).collect()}
    higher = {r["g"]: r["h"] for r in higher_quantile(df, ["g"], "v", 0.9, "h").collect()}
    for g in ("hot", "one", None):
        values = [v for k, v in rows if k == g and v is not None]
        assert [got[g][f"q{i}"] for i in range(3)] == pytest.approx(list(np.quantile(values, [0.1, 0.5, 0.99])))
        assert higher[g] == np.quantile(values, 0.9, method="higher")


def test_ranking_quality_counts_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(20) / 20, int(rng.random() < 0.3)) for _ in range(200)]
    got = ranking_quality(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    pos, neg = [s for s, y in rows if y], [s for s, y in rows if not y]
    assert got["auc"] == pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg))
    steps = [sum(1 for q in pos if q >= p) / sum(1 for s, _ in rows if s >= p) for p in pos]
    assert got["average_precision"] == pytest.approx(sum(steps) / len(pos))
    assert got["brier"] == pytest.approx(sum((s - y) ** 2 for s, y in rows) / 200)


def test_budget_counts_ties_in_proportion(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.5, 1)] + [(0.1, 0)] * 5
    got = budget_capture(spark.createDataFrame(rows, "s double, y int"), "s", "y", 0.3).first()
    assert (got["budget"], got["captured"], got["recall"]) == (3, 2.0, pytest.approx(2 / 3))


def test_class_report_and_reliability(spark):
    rows = [("a", "a", 0.9), ("a", "b", 0.6), ("b", "b", 0.8), ("c", "b", 1.0)]
    df = spark.createDataFrame(rows, "y string, p string, c double").selectExpr("*", "y = p AS ok")
    got = {r["class"]: r for r in classification_report(df, "y", "p").collect()}
    assert (got["a"]["precision"], got["a"]["recall"], got["b"]["precision"]) == (1.0, 0.5, pytest.approx(1 / 3))
    assert (got["c"]["precision"], got["c"]["recall"], got["c"]["support"]) == (None, 0.0, 1)
    assert sum(r["weighted_gap"] for r in reliability_table(df, "c", "ok").collect()) == pytest.approx(0.425)
    kept = {r["threshold"]: r for r in selective_accuracy(df, "c", "ok", [0.0, 0.85]).collect()}
    assert (kept[0.0]["accuracy"], kept[0.85]["coverage"], kept[0.85]["accuracy"]) == (0.5, 0.5, 0.5)
