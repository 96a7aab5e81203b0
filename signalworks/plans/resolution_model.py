"""Resolution-time quantiles per service request, with a calibrated upper bound.

Boosted trees predict the median and the 90th percentile of the logarithm of a
request's hours from its calendar features and from how long requests of its
agency, complaint and borough took in training; a category never seen in
training counts as average. Upper bounds widen the 90th percentile by a factor
chosen on the calibration split (split conformal), so about 90% of calibration
actuals fall below it.

The plain quantiles of the most specific known group are scored beside them: the
model must do better than these.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ordering import time_split
from signalworks.operators.publish import read_layer, write_layers
from signalworks.operators.quantile_boosting import fit_quantile
from signalworks.operators.stats import grouped_median, grouped_quantiles, higher_quantile
from signalworks.operators.stored import stored
from signalworks.plans.service_requests import mature_requests, service_request_backoff_baseline
from signalworks.session import run_dir

TRAIN_SHARE, CAL_SHARE = 0.70, 0.15
MIN_GROUP_ROWS = 20
CALENDAR = ["hour", "weekday", "month"]
#: Categories whose usual hours in training are features.
ENCODED = [["agency"], ["complaint_type"], ["borough"], ["agency", "complaint_type"]]
BOOSTING = {"rounds": 15, "depth": 4, "step": 0.2}
UPPER_COVERAGE = 0.90
# Group levels, most specific first; the last is the global level.
LEVELS = [
    ["agency", "complaint_type", "borough", "day_part", "is_weekend"],
    ["agency", "complaint_type", "borough"],
    ["agency", "complaint_type"],
    ["agency"],
    [],
]


def resolution_rows(spark: SparkSession, root: str) -> DataFrame:
    """Closed mature requests with calendar features and a 70/15/15 split by creation time."""
    t = mature_requests(spark, root).filter("is_closed")
    hour = F.hour("created_date")
    t = t.select(
        "unique_key", "created_date", hour.cast("double").alias("hour"), F.weekday("created_date").cast("double").alias("weekday"),
        F.month("created_date").cast("double").alias("month"), "agency", "complaint_type",
        F.coalesce(F.col("borough"), F.lit("Unspecified")).alias("borough"),
        F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon").otherwise("evening").alias("day_part"),
        (F.weekday("created_date") >= 5).alias("is_weekend"),
        F.col("duration_hours").alias("actual"),
    )
    return time_split(t, ["created_date", "unique_key"], F.to_date("created_date"), TRAIN_SHARE, CAL_SHARE)


def _level_tables(train: DataFrame) -> list[DataFrame]:
    """Per level: group keys with exact p50 and p90 of training hours, only groups with enough rows."""
    tables = []
    for i, keys in enumerate(LEVELS):
        g = train.withColumn("_all", F.lit(0)) if not keys else train
        by = keys or ["_all"]
        q = grouped_quantiles(g, by, "actual", [0.5, 0.9], [f"p50_{i}", f"p90_{i}"])
        if keys:
            q = q.filter(F.col("n") >= MIN_GROUP_ROWS)
        tables.append(q.drop("n"))
    return tables


def predict_quantiles(rows: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Attach p50 and p90 of the first level whose group is known."""
    out = rows.withColumn("_all", F.lit(0))
    for i, (keys, tab) in enumerate(zip(LEVELS, tables)):
        by = keys or ["_all"]
        out = out.join(F.broadcast(tab) if not keys else tab, by, "left")
    p50 = F.coalesce(*[F.col(f"p50_{i}") for i in range(len(LEVELS))])
    p90 = F.coalesce(*[F.col(f"p90_{i}") for i in range(len(LEVELS))])
    level = F.coalesce(*[F.when(F.col(f"p50_{i}").isNotNull(), F.lit(len(LEVELS) - 1 - i)) for i in range(len(LEVELS))])
    drop = [f"p50_{i}" for i in range(len(LEVELS))] + [f"p90_{i}" for i in range(len(LEVELS))] + ["_all"]
    return (
        out.withColumn("p50", F.greatest(p50, F.lit(0.0)))
        .withColumn("p90", F.greatest(p90, F.col("p50")))
        .withColumn("level", level.cast("int"))
        .drop(*drop)
    )


def with_features(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add the vector ``features``: calendar numbers and the mean log hours of each category in ``train``, drawn to the overall mean if it has few rows."""
    log_hours = F.log1p("actual")
    mean = train.agg(F.avg(log_hours)).first()[0] or 0.0
    names = []
    for keys in ENCODED:
        names.append("_mean_" + "_".join(keys))
        means = train.groupBy(*keys).agg(((F.sum(log_hours) + MIN_GROUP_ROWS * mean) / (F.count("*") + MIN_GROUP_ROWS)).alias(names[-1]))
        rows = rows.join(means, keys, "left").fillna({names[-1]: mean})
    return VectorAssembler(inputCols=[*CALENDAR, *names], outputCol="features").transform(rows).drop(*names)


def boosted_quantiles(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p50`` and ``p90`` hours from trees fitted to those of the training split."""
    known = stored(spark, with_features(rows, rows.where("split = 'train'")), "resolution-features")
    train = known.where("split = 'train'").select("features", F.log1p("actual").alias("log_hours"))
    for name, quantile in (("_p50", 0.5), ("_p90", 0.9)):
        known = fit_quantile(spark, train, "log_hours", quantile, **BOOSTING).predict(known, name)
    p50 = F.greatest(F.expm1("_p50"), F.lit(0.0))
    return known.withColumns({"p50": p50, "p90": F.greatest(F.expm1("_p90"), p50)}).drop("_p50", "_p90", "features")


def fit_and_score(spark: SparkSession, root: str) -> DataFrame:
    rows = stored(spark, resolution_rows(spark, root), "resolution-rows")
    grouped = predict_quantiles(rows, _level_tables(rows.filter(F.col("split") == "train"))).select(
        "unique_key", F.col("p50").alias("group_p50"), F.col("p90").alias("group_p90")
    )
    scored = stored(spark, boosted_quantiles(spark, rows).join(grouped, "unique_key"), "resolution-scores")
    cal = scored.filter(F.col("split") == "calibration").withColumn(
        "_gap", F.log1p("actual") - F.log1p("p90")
    ).withColumn("_all", F.lit(0))
    widen = higher_quantile(cal, ["_all"], "_gap", UPPER_COVERAGE, "widen")
    upper = F.expm1(F.log1p("p90") + F.greatest(F.coalesce(F.col("widen"), F.lit(0.0)), F.lit(0.0)))
    return (
        scored.withColumn("_all", F.lit(0))
        .join(F.broadcast(widen), "_all", "left")
        .withColumn("upper", F.greatest(upper, F.col("p90")))
        .drop("_all", "widen")
    )


def service_request_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Actual hours, p50, p90 and a calibrated upper bound for every test request."""
    return read_layer(spark, publish_resolution_forecast(spark, root)["predictions"])


def resolution_scorecard(spark: SparkSession, root: str, scored: DataFrame | None = None) -> DataFrame:
    """Test coverage of p90 and upper, p50 median absolute error against the backoff baseline, pinball losses against those of plain group quantiles."""
    scored = scored if scored is not None else fit_and_score(spark, root)
    test = scored.filter(F.col("split") == "test")
    base = service_request_backoff_baseline(spark, root).select("unique_key", F.col("prediction").alias("baseline"))
    t = test.join(base, "unique_key", "left")

    def pinball(q: float, pred: str):
        e = F.col("actual") - F.col(pred)
        return F.avg(F.greatest(F.lit(q) * e, F.lit(q - 1.0) * e))

    t = t.withColumn("_all", F.lit(0))
    summary = t.groupBy("_all").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("actual") <= F.col("p90")).cast("double")).alias("p90_coverage"),
        F.avg((F.col("actual") <= F.col("upper")).cast("double")).alias("upper_coverage"),
        pinball(0.5, "p50").alias("pinball_50"),
        pinball(0.9, "p90").alias("pinball_90"),
        pinball(0.5, "group_p50").alias("group_pinball_50"),
        pinball(0.9, "group_p90").alias("group_pinball_90"),
    )
    model_err = grouped_median(t.withColumn("_e", F.abs(F.col("actual") - F.col("p50"))), ["_all"], "_e", "p50_median_abs_error")
    base_err = grouped_median(t.withColumn("_e", F.abs(F.col("actual") - F.col("baseline"))), ["_all"], "_e", "baseline_median_abs_error")
    return summary.join(model_err, "_all", "left").join(base_err, "_all", "left").drop("_all")


def publish_resolution_forecast(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Write the test predictions and their scorecard."""
    base = base or run_dir(spark, "service_request_resolution_quantiles")
    scored = fit_and_score(spark, root)
    return write_layers({
        "predictions": scored.filter(F.col("split") == "test").select("unique_key", "actual", "p50", "p90", "upper"),
        "scorecard": resolution_scorecard(spark, root, scored),
    }, base)
