"""Recursive page-view forecast: per-series roll-forward agrees with the Spark feature path; calibrated test quality."""

import numpy as np
from pyspark.sql import functions as F

from signalworks.plans import page_view_forecast as pf
from tests.oracle import data_root


def test_roll_forward_matches_spark_features(spark):
    rng = np.random.default_rng(2)
    rows = []
    for series in ("a", "b"):
        for d in range(100, 130):
            if series == "b" and d in (127, 121):
                continue  # a gap near the end
            rows.append(("p", series, "all-access", "user", d, float(rng.uniform(1, 5))))
    cols = "project string, article string, access string, agent string, day_no int, y double"
    hist = spark.createDataFrame(rows, cols)
    coef = rng.normal(0, 0.3, len(pf.NUMERIC) + len(pf.WEEKDAYS))
    intercept = 0.4
    last = 129
    rolled = {(r["article"], r["day_no"]): r["_pred"] for r in pf.roll_forward(hist.filter(F.col("day_no") > last - 14), last, coef, intercept).collect()}
    assert len(rolled) == 2 * pf.HORIZON
    day_before = hist.filter((F.col("article") == "b") & F.col("day_no").isin(120, 126)).withColumn("day_no", F.col("day_no") + 1)
    history = hist.unionByName(day_before)  # what a missing day takes
    for step in (1, 2, 3):
        targets = hist.select(*pf.SERIES_KEY).distinct().withColumn("day_no", F.lit(last + step))
        feats = pf.lag_features(targets, history).collect()
        for r in feats:
            x = np.array([r[c] for c in pf.NUMERIC + pf.WEEKDAYS])
            assert abs(rolled[(r["article"], last + step)] - (intercept + coef @ x)) < 1e-9
        step_rows = [(r["project"], r["article"], r["access"], r["agent"], last + step, rolled[(r["article"], last + step)]) for r in feats]
        history = history.unionByName(spark.createDataFrame(step_rows, cols))


def test_stopped_series_gets_future_days(spark):
    rows = [("p", "old", "all-access", "user", day, 3.0) for day in range(60, 90)]
    hist = spark.createDataFrame(rows, "project string, article string, access string, agent string, day_no int, y double")
    rolled = pf.roll_forward(hist, 129, np.array([1.0] + [0.0] * (len(pf.NUMERIC) + len(pf.WEEKDAYS) - 1)), 0.0).collect()
    assert [(row["day_no"], row["_pred"]) for row in rolled] == [(130 + at, 3.0) for at in range(pf.HORIZON)]


def test_forecast_quality(spark):
    fc = pf.page_view_recursive_forecast(spark, data_root("sf0.1")).persist()
    bad = fc.filter((F.col("prediction") < 0) | (F.col("lower") > F.col("prediction")) | (F.col("upper") < F.col("prediction")))
    assert bad.count() == 0
    assert fc.filter("kind = 'future'").filter(F.col("actual").isNotNull()).count() == 0
    full = pf.forecast(spark, data_root("sf0.1"))
    card = pf.forecast_scorecard(full).first()
    assert 0.70 <= card["coverage"] <= 0.90, card
    assert card["mae"] <= card["persistence_mae"], card
    per_series = fc.filter("kind = 'future'").groupBy(*pf.SERIES_KEY).count()
    assert per_series.filter(F.col("count") != pf.HORIZON).count() == 0
