"""Day-ahead hourly load forecast per meter with an 80% interval, scored against persistence.

The target at hour t is the load at t + 24 h. Lag features are equi-joins of
the hourly grid with itself on shifted hours, and the previous day's mean
comes from a (meter, day) aggregate, so no window ever holds a whole meter's
history. One global linear model serves all meters, blended with persistence by a
weight chosen on the calibration split; the interval half-width
is the 80th percentile of absolute calibration residuals (split conformal).
An input envelope, fitted on training rows, withholds rows whose features
fall outside the training range before they are scored; missing lags take
training medians.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ordering import time_split
from signalworks.operators.publish import read_layer, write_layers
from signalworks.operators.stats import grouped_quantiles
from signalworks.operators.stored import stored
from signalworks.plans.meters import meter_gap_interpolation
from signalworks.session import run_dir

HORIZON_H = 24
TRAIN_SHARE, CAL_SHARE = 0.70, 0.15
COVERAGE = 0.80
ENVELOPE_MARGIN = 0.25
PEAK_SHARE = 0.10
LAGS_H = {"lag_0": 0, "lag_24": 24, "lag_144": 144}
NUMERIC = ["lag_0", "lag_24", "lag_144", "prev_day_mean", "profile"]


def _shift(series: DataFrame, hours: int, name: str) -> DataFrame:
    """``load_kw`` of hour h - ``hours`` keyed by hour h (negative ``hours`` looks ahead)."""
    return series.select("meter_id", (F.col("hour") + F.make_interval(hours=F.lit(hours))).alias("hour"), F.col("load_kw").alias(name))


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (meter, hour) with lag features, the day-ahead target and a split by distinct hour."""
    series = stored(spark, meter_gap_interpolation(spark, root).select("meter_id", "hour", "load_kw"), "hourly-load")
    rows = series.select("meter_id", "hour")
    for name, lag in LAGS_H.items():
        rows = rows.join(_shift(series, lag, name), ["meter_id", "hour"], "left")
    rows = rows.join(_shift(series, -HORIZON_H, "actual"), ["meter_id", "hour"], "left")
    daily = series.groupBy("meter_id", F.to_date("hour").alias("_day")).agg(F.avg("load_kw").alias("prev_day_mean"))
    rows = rows.withColumn("_day", F.to_date("hour")).join(
        daily.withColumn("_day", F.date_add("_day", 1)), ["meter_id", "_day"], "left"
    ).drop("_day")
    target_hour = F.hour(F.col("hour") + F.make_interval(hours=F.lit(HORIZON_H)))
    rows = rows.withColumn("target_hod", target_hour).withColumn(
        "target_weekend", (F.weekday(F.col("hour") + F.make_interval(hours=F.lit(HORIZON_H))) >= 5).cast("int")
    )
    hours = series.select("hour").distinct()
    split = time_split(hours, ["hour"], F.to_date("hour"), TRAIN_SHARE, CAL_SHARE)
    return rows.join(split, "hour")


def _with_profile(rows: DataFrame) -> DataFrame:
    """Training mean load per (meter, hour of day), keyed by the target's hour of day."""
    train = rows.filter((F.col("split") == "train") & F.col("actual").isNotNull())
    prof = train.groupBy("meter_id", "target_hod").agg(F.avg("actual").alias("profile"))
    return rows.join(prof, ["meter_id", "target_hod"], "left")


def _envelope(train: DataFrame) -> tuple[list[Column], dict[str, float]]:
    """Per numeric feature: a check that a present value lies in the training [min, max] widened by a
    margin of the range, and the training median that fills a missing value."""
    agg = train.agg(
        *[F.min(c).alias(f"lo_{c}") for c in NUMERIC],
        *[F.max(c).alias(f"hi_{c}") for c in NUMERIC],
        *[F.percentile_approx(c, 0.5, 10000).alias(f"med_{c}") for c in NUMERIC],
    ).first()
    conds, medians = [], {}
    for c in NUMERIC:
        lo, hi = agg[f"lo_{c}"], agg[f"hi_{c}"]
        if lo is None:
            medians[c] = 0.0
            continue
        pad = ENVELOPE_MARGIN * (hi - lo)
        conds.append(F.col(c).isNull() | F.col(c).between(lo - pad, hi + pad))
        medians[c] = float(agg[f"med_{c}"])
    return conds, medians


def _blend_weight(cal: DataFrame) -> float:
    """Weight of the model against persistence with the lowest calibration MAE."""
    grid = [i / 10 for i in range(11)]
    err = lambda w: F.avg(F.abs(F.col("actual") - (F.lit(w) * F.col("_model") + F.lit(1 - w) * F.col("persistence"))))
    row = cal.agg(*[err(w).alias(f"w{i}") for i, w in enumerate(grid)]).first()
    scores = [(row[f"w{i}"], -w) for i, w in enumerate(grid) if row[f"w{i}"] is not None]
    return -min(scores)[1] if scores else 1.0


def fit_forecast(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Scored rows inside the envelope and the rows it withholds, both with split and persistence."""
    rows = stored(spark, _with_profile(forecast_rows(spark, root)).filter(F.col("actual").isNotNull() & F.col("lag_0").isNotNull()), "forecast-rows")
    conds, medians = _envelope(rows.filter(F.col("split") == "train"))
    inside = F.lit(True)
    for cond in conds:
        inside = inside & cond
    tagged = rows.withColumn("_inside", inside)
    withheld = tagged.filter(~F.col("_inside")).drop("_inside")
    kept = tagged.filter(F.col("_inside")).drop("_inside").withColumn("persistence", F.col("lag_0"))
    filled = kept.fillna(medians)
    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["target_hod"], outputCols=["hod_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "target_weekend", "hod_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", predictionCol="_model", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipe.fit(filled.filter(F.col("split") == "train"))
    scored = model.transform(filled).drop("features", "hod_vec")
    w = _blend_weight(scored.filter(F.col("split") == "calibration"))
    blend = F.lit(w) * F.col("_model") + F.lit(1.0 - w) * F.col("persistence")
    scored = scored.withColumn("prediction", F.greatest(blend, F.lit(0.0))).drop("_model")
    scored = scored.drop(*NUMERIC).join(kept.select("meter_id", "hour", *NUMERIC), ["meter_id", "hour"])
    cal = scored.filter(F.col("split") == "calibration").withColumn("_r", F.abs(F.col("actual") - F.col("prediction")))
    half = grouped_quantiles(cal.withColumn("_all", F.lit(0)), ["_all"], "_r", [COVERAGE], ["half_width"]).drop("n")
    out = (
        scored.withColumn("_all", F.lit(0))
        .join(F.broadcast(half), "_all", "left")
        .withColumn("half_width", F.coalesce("half_width", F.lit(0.0)))
        .withColumn("lower", F.greatest(F.col("prediction") - F.col("half_width"), F.lit(0.0)))
        .withColumn("upper", F.col("prediction") + F.col("half_width"))
        .drop("_all", "half_width")
    )
    return out, withheld


def meter_day_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test hours with actual next-day load, prediction, 80% interval and persistence."""
    return read_layer(spark, publish_meter_forecast(spark, root)["forecast"])


def forecast_scorecard(test: DataFrame) -> DataFrame:
    """MAE against persistence, skill, interval coverage and capture of the top 10% load hours."""
    t = test.withColumn("_all", F.lit(0))
    q = 1.0 - PEAK_SHARE
    peaks = grouped_quantiles(t, ["_all"], "actual", [q], ["_peak_actual"]).drop("n").join(
        grouped_quantiles(t, ["_all"], "prediction", [q], ["_peak_pred"]).drop("n"), "_all"
    )
    j = t.join(F.broadcast(peaks), "_all")
    is_peak = F.col("actual") >= F.col("_peak_actual")
    return j.groupBy("_all").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("persistence_mae"),
        F.avg(((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).cast("double")).alias("coverage"),
        F.try_divide(F.count_if(is_peak & (F.col("prediction") >= F.col("_peak_pred"))), F.count_if(is_peak)).cast("double").alias("peak_capture"),
    ).withColumn("skill", 1.0 - F.try_divide(F.col("mae"), F.col("persistence_mae"))).drop("_all")


def publish_meter_forecast(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Write test forecasts, the withheld out-of-envelope rows and the scorecard."""
    base = base or run_dir(spark, "meter_day_ahead_forecast")
    scored, withheld = fit_forecast(spark, root)
    test = scored.filter(F.col("split") == "test").select("meter_id", "hour", "actual", "prediction", "lower", "upper", "persistence")
    return write_layers({
        "forecast": test,
        "withheld": withheld.select("meter_id", "hour", "split", *NUMERIC),
        "scorecard": forecast_scorecard(test),
    }, base)
