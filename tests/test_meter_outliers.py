"""Isolation-forest meter outliers: exact rank counts, exact top-share flags, planted outliers found."""

import math

from pyspark.sql import functions as F

from signalworks.operators.isolation import fit_isolation_forest, score_isolation_forest
from signalworks.operators.ordering import rank_counts
from signalworks.plans import meter_outliers as mo


def test_rank_counts_match_brute_force_with_ties(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 5.0, 2.0, 1.0, 9.5, None, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, score double")
    got = {r["id"]: (r["_below"], r["_ties"], r["_n"]) for r in rank_counts(df, "score", bins=4).collect()}
    known = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None, None)
        else:
            assert got[i] == (sum(x < v for x in known), sum(x == v for x in known), len(known))


def test_top_share_flag_is_exact_at_ties(spark):
    scores = [0.9, 0.8, 0.8, 0.8, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "meter_id int, score double").withColumn("hour", F.lit(0))
    flagged = mo.top_share_flag(rank_counts(df, "score"), 0.3, ["meter_id", "hour"]).filter("flagged")
    assert sorted(r["meter_id"] for r in flagged.collect()) == [0, 1, 2]


def test_planted_outlier_scores_highest(spark):
    import random
    rnd = random.Random(3)
    rows = [(i, rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(300)] + [(999, 12.0, -11.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    scored = score_isolation_forest(df, fit_isolation_forest(df, ["id"], ["a", "b"], trees=100), ["a", "b"])
    top = scored.orderBy(F.desc("score")).first()
    assert top["id"] == 999 and top["score"] > 0.6
