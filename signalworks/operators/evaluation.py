"""Evaluation of scored tables: ranking quality, capture at a budget and threshold searches.

Everything works on any table with a score and a 0/1 label, so it is
independent of the model that produced the scores. Curves are computed over
the table of distinct scores (one row per score value, with its positive and
negative counts), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalworks.operators.ordering import with_sums_before

#: Rows that hand on their values to each other when a feature's importance is measured.
SHUFFLED_ROWS = 4096


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(score, pos, neg) per distinct score: the only input the curves need."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def ranking_quality(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC (ties count half), step-wise average precision, Brier score, prevalence and rows, per group or in one row."""
    squares = df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.sum(F.pow(F.col(score) - F.col(label), 2)).alias("_squares"),
    )
    c = with_sums_before(squares, list(by), "score", ["pos", "neg"])
    tp, fp = F.col("total_pos") - F.col("before_pos"), F.col("total_neg") - F.col("before_neg")
    positives, negatives = F.sum("pos"), F.sum("neg")
    return c.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / 2.0)), positives * negatives).alias("auc"),
        F.try_divide(F.sum(F.when(F.col("pos") > 0, F.col("pos") * tp / (tp + fp))), positives).alias("average_precision"),
        F.try_divide(F.sum("_squares"), positives + negatives).alias("brier"),
        F.try_divide(positives, positives + negatives).alias("prevalence"),
        (positives + negatives).alias("rows"),
    )


def permutation_importance(rows: DataFrame, features: Sequence[str], label: str, key: Sequence[str], score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Loss of average precision per feature when its values are handed on to another row.

    ``score`` adds a column ``score`` to rows with the features. Rows fall at random,
    by ``key``, into groups and pass the value along within them, so each feature
    keeps its distribution but loses its tie to the label. There are more groups the more rows there are.
    """
    groups = max(1, -(-rows.count() // SHUFFLED_ROWS))
    place = F.xxhash64(*key)
    group = Window.partitionBy(F.pmod(place, F.lit(groups))).orderBy(F.xxhash64(place))
    moved = rows.select(label, *features, *[F.coalesce(F.lag(f).over(group), F.last(f).over(group.rowsBetween(0, Window.unboundedFollowing))).alias(f"_other_{f}") for f in features])
    variants = F.array(F.struct(F.lit("").alias("feature"), *features), *[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"_other_{g}").alias(g) if g == f else F.col(g) for g in features]) for f in features
    ])
    quality = ranking_quality(score(moved.select(label, F.inline(variants))), "score", label, ["feature"])
    whole = quality.where("feature = ''").select(F.col("average_precision").alias("whole"), F.lit(1).alias("one"))
    return quality.where("feature <> ''").withColumn("one", F.lit(1)).join(F.broadcast(whole), "one").select(
        "feature", (F.col("whole") - F.col("average_precision")).alias("importance")
    )


def threshold_grid(lo: float = 0.01, hi: float = 0.99, step: float = 0.01) -> list[float]:
    """Thresholds built from integers, so every value is the exact decimal it names."""
    n = round((hi - lo) / step)
    return [round(lo + i * step, 10) for i in range(n + 1)]


def confusion_by_threshold(df: DataFrame, score: str, label: str, grid: list[float]) -> DataFrame:
    """(threshold, tp, fp, fn, tn) for predicting positive at score >= threshold, from one pass."""
    spark = df.sparkSession
    t = spark.createDataFrame([(float(x),) for x in grid], "threshold double")
    counts = score_counts(df, score, label)
    # Assign each distinct score to the highest grid threshold at or below it, then cumulate downwards.
    arr = F.array(*[F.lit(float(x)) for x in grid])
    binned = counts.withColumn("threshold", F.array_max(F.filter(arr, lambda x: x <= F.col("score")))).groupBy("threshold").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).withColumn("_one", F.lit(1))
    desc = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = t.join(binned, "threshold", "left").select(
        "threshold",
        F.sum(F.coalesce("pos", F.lit(0))).over(desc).alias("tp"),
        F.sum(F.coalesce("neg", F.lit(0))).over(desc).alias("fp"),
    )
    return j.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").select(
        "threshold", "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn")
    )


def budget_capture(df: DataFrame, score: str, label: str, share: float = 0.10) -> DataFrame:
    """Recall and precision among the top ``share`` of rows by score (at least one row, rounded up).

    Rows tied at the cut count in proportion, so the result doesn't depend on their order.
    """
    counts = score_counts(df, score, label).withColumn("n", F.col("pos") + F.col("neg"))
    c = with_sums_before(counts, [], "score", ["n"])
    budget = F.greatest(F.lit(1), F.ceil(F.round(F.lit(share) * F.col("total_n"), 9)))
    above = F.col("total_n") - F.col("before_n") - F.col("n")
    taken = F.greatest(F.lit(0), F.least(F.col("n"), budget - above))
    captured, size = F.sum(F.col("pos") * F.try_divide(taken, F.col("n"))), F.max(budget)
    return c.agg(
        F.lit(share).alias("share"), size.alias("budget"), captured.alias("captured"),
        F.try_divide(captured, F.sum("pos")).alias("recall"), F.try_divide(captured, size).alias("precision"),
    )


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support per class that occurs as label or prediction."""
    cells = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count("*").alias("n"))
    hit = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("actual").alias("class"), F.col("n").alias("support"), F.lit(0).cast("long").alias("claimed"), hit.cast("long").alias("hits")),
        F.struct(F.col("predicted").alias("class"), F.lit(0).cast("long").alias("support"), F.col("n").alias("claimed"), F.lit(0).cast("long").alias("hits")),
    )
    per_class = cells.select(F.inline(sides)).groupBy("class").agg(*[F.sum(c).alias(c) for c in ("support", "claimed", "hits")])
    return per_class.select(
        "class",
        F.try_divide("hits", "claimed").alias("precision"),
        F.try_divide("hits", "support").alias("recall"),
        (2 * F.col("hits") / (F.col("support") + F.col("claimed"))).alias("f1"),
        "support",
    )


def reliability_table(df: DataFrame, probability: str, correct: str, bins: int = 10) -> DataFrame:
    """Mean probability against the observed share of ``correct`` per equal-width bin.

    The expected calibration error is the sum of ``weighted_gap``.
    """
    place = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).alias("bin")
    observed = F.avg(F.col(correct).cast("double"))
    table = df.groupBy(place).agg(F.count("*").alias("rows"), F.avg(probability).alias("mean_probability"), observed.alias("observed"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return table.withColumn("weighted_gap", share * F.abs(F.col("observed") - F.col("mean_probability")))


def selective_accuracy(df: DataFrame, confidence: str, correct: str, thresholds: Sequence[float]) -> DataFrame:
    """Share of rows at or above each confidence threshold, and the accuracy among them."""
    passed = df.select(
        F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"),
        F.col(confidence).alias("_confidence"), F.col(correct).cast("double").alias("_correct"),
    )
    kept = F.col("_confidence") >= F.col("threshold")
    return passed.groupBy("threshold").agg(
        F.avg(kept.cast("double")).alias("coverage"), F.count_if(kept).alias("rows"), F.avg(F.when(kept, F.col("_correct"))).alias("accuracy")
    )
