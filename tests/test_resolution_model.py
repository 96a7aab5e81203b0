"""Resolution quantiles: ordered bounds, calibrated coverage, and better than the quantiles of groups."""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from signalworks.operators.quantile_boosting import fit_quantile
from signalworks.plans import resolution_model as rm
from tests.oracle import data_root


def test_bounds_are_ordered_and_one_row_per_request(spark, sf001):
    out = rm.service_request_resolution_quantiles(spark, sf001)
    bad = out.filter((F.col("p50") < 0) | (F.col("p90") < F.col("p50")) | (F.col("upper") < F.col("p90"))).count()
    assert bad == 0
    assert out.count() == out.select("unique_key").distinct().count() > 0


def test_scorecard_quality(spark, sf001):
    card = rm.resolution_scorecard(spark, sf001).first()
    assert 0.85 <= card["upper_coverage"] <= 0.95, card
    assert card["p50_median_abs_error"] <= card["baseline_median_abs_error"], card


def test_beats_the_quantiles_of_groups(spark):
    card = rm.resolution_scorecard(spark, data_root("sf0.1")).first()
    assert card["pinball_50"] < card["group_pinball_50"] and card["pinball_90"] < 0.98 * card["group_pinball_90"], card


def test_trees_follow_the_quantile_not_the_mean(spark):
    """The spread grows with the feature, so the quantiles fan out."""
    numbers = np.random.default_rng(3)
    x = numbers.uniform(0, 4, 4000)
    y = 10 * np.floor(x) + numbers.exponential(1 + np.floor(x))
    rows = spark.createDataFrame([(Vectors.dense(float(a)), float(b)) for a, b in zip(x, y)] + [(Vectors.dense(1.0), None)], ["features", "y"])
    for quantile in (0.5, 0.9):
        model = fit_quantile(spark, rows, "y", quantile, rounds=10, depth=3, step=0.5)
        middles = spark.createDataFrame([(Vectors.dense(part + 0.5),) for part in range(4)], ["features"])
        found = {int(row.features[0]): row.guess for row in model.predict(middles, "guess").collect()}
        for part in range(4):
            assert abs(found[part] - np.quantile(y[np.floor(x) == part], quantile)) < 0.5 + 0.2 * part
    assert fit_quantile(spark, rows.limit(0), "y", 0.5).predict(rows.limit(2), "guess").first().guess == 0


def test_unseen_category_backs_off_to_coarser_level(spark):
    train = spark.createDataFrame(
        [("A", "noise", "X", "night", False, float(h)) for h in range(1, 30)], "agency string, complaint_type string, borough string, day_part string, is_weekend boolean, actual double"
    )
    rows = spark.createDataFrame([("k1", "A", "heat", "Y", "night", True), ("k2", "B", "heat", "Y", "day", False)],
                                 "unique_key string, agency string, complaint_type string, borough string, day_part string, is_weekend boolean")
    got = {r["unique_key"]: (r["level"], r["p50"]) for r in rm.predict_quantiles(rows, rm._level_tables(train)).collect()}
    assert got["k1"] == (1, 15.0) and got["k2"] == (0, 15.0)
