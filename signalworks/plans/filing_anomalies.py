"""Unusual company-quarters by local outlier factor against training quarters.

Features are net margin, leverage and the year-on-year relative change of
revenue and assets. Missing values take training medians and each feature is
scaled by its training 10-90% range. Quarters are split in calendar order:
the earliest 60% of periods train, the next 20% calibrate, the last 20%
test. Each calibration and test company-quarter is scored by its local
outlier factor among the training rows (exact nearest neighbours), and is
flagged above the 95th percentile of calibration scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.neighbors import local_outlier_factor
from signalworks.operators.publish import publish
from signalworks.operators.stats import grouped_quantiles
from signalworks.plans.filings import filing_current_facts, filing_quarter_pivot, filing_robust_zscore, filing_seasonal_change
from signalworks.session import ensure_checkpoint_dir, run_dir

FEATURES = ["net_margin", "leverage", "revenue_change", "assets_change"]
TRAIN_SHARE, CAL_SHARE = 0.60, 0.20
FLAG_QUANTILE = 0.95
K_DIVISOR, K_MIN, K_MAX = 8, 12, 30


def anomaly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Company-quarters with raw features and a split by the calendar order of periods."""
    pivot = filing_quarter_pivot(spark, root).select("cik", "period", "net_margin", "leverage")
    change = filing_seasonal_change(spark, root).filter(F.col("metric").isin("revenue", "assets")).groupBy("cik", "period").agg(
        F.max(F.when(F.col("metric") == "revenue", F.col("rel_change"))).alias("revenue_change"),
        F.max(F.when(F.col("metric") == "assets", F.col("rel_change"))).alias("assets_change"),
    )
    rows = pivot.join(change, ["cik", "period"], "left")
    periods = rows.select("period").distinct().withColumn("_all", F.lit(0))
    # Periods are few (one per quarter), so they are numbered in one small window.
    numbered = periods.select(
        "period",
        F.row_number().over(Window.partitionBy("_all").orderBy("period")).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("_all")).alias("_n"),
    )
    split = (
        F.when(F.col("_i") <= F.floor(F.lit(TRAIN_SHARE) * F.col("_n")), F.lit("train"))
        .when(F.col("_i") <= F.floor(F.lit(TRAIN_SHARE + CAL_SHARE) * F.col("_n")), F.lit("calibration"))
        .otherwise(F.lit("test"))
    )
    return rows.join(F.broadcast(numbered.select("period", split.alias("split"))), "period")


def scaled_features(rows: DataFrame) -> DataFrame:
    """Fill missing features with training medians and scale each by its training 10-90% range."""
    train = rows.filter(F.col("split") == "train").withColumn("_all", F.lit(0))
    out = rows.withColumn("_all", F.lit(0))
    for c in FEATURES:
        q = grouped_quantiles(train, ["_all"], c, [0.1, 0.5, 0.9], [f"_p10_{c}", f"_p50_{c}", f"_p90_{c}"]).drop("n")
        out = out.join(F.broadcast(q), "_all", "left")
        rng = F.col(f"_p90_{c}") - F.col(f"_p10_{c}")
        filled = F.coalesce(F.col(c), F.col(f"_p50_{c}"), F.lit(0.0))
        out = out.withColumn(c, (filled - F.coalesce(F.col(f"_p50_{c}"), F.lit(0.0))) / F.when(rng > 0, rng).otherwise(F.lit(1.0)))
        out = out.drop(f"_p10_{c}", f"_p50_{c}", f"_p90_{c}")
    return out.drop("_all").withColumn("_key", F.concat_ws("|", F.col("cik").cast("string"), "period"))


def neighbour_count(n_train: int) -> int:
    return max(K_MIN, min(K_MAX, n_train // K_DIVISOR))


def filing_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """LOF score and flag for every calibration and test company-quarter."""
    ensure_checkpoint_dir(spark)
    rows = scaled_features(anomaly_rows(spark, root)).checkpoint()
    train = rows.filter(F.col("split") == "train")
    queries = rows.filter(F.col("split") != "train")
    n_train = train.count()
    if n_train <= K_MIN:
        return spark.createDataFrame([], "cik bigint, period string, split string, score double, flagged boolean")
    scores = local_outlier_factor(train, queries, "_key", FEATURES, neighbour_count(n_train))
    scored = queries.select("_key", "cik", "period", "split").join(scores, "_key")
    cal = scored.filter(F.col("split") == "calibration").withColumn("_all", F.lit(0))
    cut = grouped_quantiles(cal, ["_all"], "score", [FLAG_QUANTILE], ["_cut"]).drop("n")
    return scored.withColumn("_all", F.lit(0)).join(F.broadcast(cut), "_all", "left").select(
        "cik", "period", "split", "score", F.coalesce(F.col("score") > F.col("_cut"), F.lit(False)).alias("flagged")
    )


def company_filing_product(spark: SparkSession, root: str) -> DataFrame:
    """Publish current facts, the quarter pivot, seasonal changes, robust z-scores and anomaly flags; return the flags."""
    layers = {
        "current_facts": filing_current_facts(spark, root),
        "quarter_pivot": filing_quarter_pivot(spark, root),
        "seasonal_change": filing_seasonal_change(spark, root),
        "robust_zscore": filing_robust_zscore(spark, root),
        "anomaly_scores": filing_anomaly_scores(spark, root),
    }
    return publish(spark, layers, run_dir(spark, "company_filing_product"), "anomaly_scores")
