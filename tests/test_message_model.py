"""The spam model is judged on held-out test groups; metrics are checked against a brute-force version."""

import pytest

from signalworks.operators.evaluation import ranking_quality
from signalworks.plans import message_model as mm


@pytest.fixture(scope="module")
def model(spark, sf001):
    return mm.train_spam_model(spark, sf001)


def test_scores_every_kept_line_once(spark, sf001, model):
    out = model.scored
    assert out.count() == out.select("line_no").distinct().count()
    assert out.filter("p_spam < 0 or p_spam > 1").count() == 0
    assert {r[0] for r in out.select("decision").distinct().collect()} <= {"block", "review", "allow"}
    assert model.allow < model.block


def test_held_out_average_precision(model):
    q = mm.spam_model_report(model)["test_quality"].first()
    assert q["average_precision"] >= 0.90, q


def test_ranking_quality_matches_brute_force(spark):
    rows = [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.8, 0.0), (0.2, 1.0)]
    df = spark.createDataFrame(rows, "s double, y double")
    q = ranking_quality(df, "s", "y").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    order = sorted(set(s for s, _ in rows), reverse=True)
    ap, tp, fp = 0.0, 0, 0
    for s in order:
        p_here = sum(1 for x, y in rows if x == s and y == 1)
        n_here = sum(1 for x, y in rows if x == s and y == 0)
        tp += p_here
        fp += n_here
        ap += p_here * tp / (tp + fp)
    assert abs(q["auc"] - auc) < 1e-12 and abs(q["average_precision"] - ap / len(pos)) < 1e-12
