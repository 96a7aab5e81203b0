"""The delay model is judged on held-out later months."""

import pytest

from signalworks.plans import flight_model as fm


@pytest.fixture(scope="module")
def model(spark, sf001):
    return fm.train_delay_model(spark, sf001)


def test_test_flights_are_scored_in_range(spark, sf001, model):
    out = model.scored.filter("split = 'test'")
    assert out.count() > 0 and out.filter("p_delay < 0 or p_delay > 1").count() == 0
    assert out.filter("flight_date < date'2025-10-01'").count() == 0


def test_held_out_ranking_beats_chance(model):
    report = fm.delay_model_report(model)
    q = report["test_quality"].first()
    importance = {r["feature"]: r["importance"] for r in report["importance"].collect()}
    assert set(importance) == {*fm.CATEGORICAL, *fm.NUMERIC} and max(importance.values()) > 0
    assert {r["feature"] for r in report["category_psi"].collect()} == set(fm.CATEGORICAL)
    assert q["auc"] >= 0.60 and q["average_precision"] > q["prevalence"], q
