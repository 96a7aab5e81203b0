"""Fourteen-day page-view forecasts from one global model that feeds its own predictions back as lags.

Series are (project, article, access, agent) with at least 60 days of daily
views. The target is log1p(views); features are calendar-day lags 1, 7 and
14, the lag-1 difference, a trailing 7-day mean (at least 4 days present)
and the weekday, all taken by equi-joins on shifted day numbers so the same
code builds training rows and each recursive step.

Backtest: the last 28 days test, the 28 before calibrate, the rest train;
the 80% interval half-width is the 80th percentile of absolute calibration
residuals on the log scale. The model is then refitted on every row and
rolled forward 14 days past the last date, one day at a time, per series in
``applyInPandas``: each series' group holds only its last 14 days, and each
day's prediction becomes a lag for the next day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.publish import read_layer, write_layers
from signalworks.operators.stats import grouped_quantiles
from signalworks.operators.stored import stored
from signalworks.plans.page_views import SERIES_KEY, page_view_daily
from signalworks.session import ensure_checkpoint_dir, run_dir

MIN_DAYS = 60
TEST_DAYS, CAL_DAYS = 28, 28
HORIZON = 14
COVERAGE = 0.80
LAGS = (1, 2, 7, 14)
NUMERIC = ["lag_1", "lag_7", "lag_14", "diff_1", "roll_mean_7"]
WEEKDAYS = [f"wd_{i}" for i in range(6)]
OUT_COLS = [*SERIES_KEY, "day", "kind", "actual", "prediction", "lower", "upper"]


def series_history(spark: SparkSession, root: str) -> DataFrame:
    """log1p(daily views) per series and day number, for series with enough days."""
    daily = page_view_daily(spark, root).groupBy(*SERIES_KEY, "day").agg(F.sum("views").alias("views"))
    days = daily.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_days")).filter(F.col("_days") >= MIN_DAYS)
    return daily.join(days.drop("_days"), SERIES_KEY).select(
        *SERIES_KEY, F.unix_date("day").alias("day_no"), F.col("views").cast("double").alias("views"),
        F.log1p(F.col("views").cast("double")).alias("y"),
    )


def lag_features(targets: DataFrame, history: DataFrame) -> DataFrame:
    """Features of each target (series, day_no) from the history's y values on earlier calendar days."""
    out = targets
    for lag in LAGS:
        shifted = history.select(*SERIES_KEY, (F.col("day_no") + lag).alias("day_no"), F.col("y").alias(f"_l{lag}"))
        out = out.join(shifted, [*SERIES_KEY, "day_no"], "left")
    trail = (
        targets.select(*SERIES_KEY, "day_no", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("_k"))
        .withColumn("_src", F.col("day_no") - F.col("_k"))
        .join(history.select(*SERIES_KEY, F.col("day_no").alias("_src"), "y"), [*SERIES_KEY, "_src"])
        .groupBy(*SERIES_KEY, "day_no").agg(F.count(F.lit(1)).alias("_n7"), F.avg("y").alias("_m7"))
    )
    out = out.join(trail, [*SERIES_KEY, "day_no"], "left")
    return out.select(
        "*",
        F.col("_l1").alias("lag_1"), F.col("_l7").alias("lag_7"), F.col("_l14").alias("lag_14"),
        (F.col("_l1") - F.col("_l2")).alias("diff_1"),
        F.when(F.col("_n7") >= 4, F.col("_m7")).alias("roll_mean_7"),
        *[(F.weekday(F.date_from_unix_date("day_no")) == i).cast("double").alias(w) for i, w in enumerate(WEEKDAYS)],
    ).drop("_l1", "_l2", "_l7", "_l14", "_n7", "_m7")


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=[*NUMERIC, *WEEKDAYS], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="y", predictionCol="_pred", regParam=0.01),
    ])


def _with_interval(df: DataFrame, half: DataFrame) -> DataFrame:
    return (
        df.withColumn("_all", F.lit(0)).join(F.broadcast(half), "_all", "left")
        .withColumn("_hw", F.coalesce("_hw", F.lit(0.0)))
        .withColumn("prediction", F.greatest(F.expm1("_pred"), F.lit(0.0)))
        .withColumn("lower", F.greatest(F.expm1(F.col("_pred") - F.col("_hw")), F.lit(0.0)))
        .withColumn("upper", F.greatest(F.expm1(F.col("_pred") + F.col("_hw")), F.col("prediction")))
        .drop("_all", "_hw")
    )


def forecast(spark: SparkSession, root: str) -> DataFrame:
    """Backtest rows (kind 'test', with lag-7 persistence) and recursive future rows (kind 'future')."""
    ensure_checkpoint_dir(spark)
    hist = series_history(spark, root).checkpoint()
    last = hist.agg(F.max("day_no")).first()[0]
    if last is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in SERIES_KEY) + ", day date, kind string, actual double, "
                                     "prediction double, lower double, upper double, persistence double")
    split = F.when(F.col("day_no") > last - TEST_DAYS, "test").when(F.col("day_no") > last - TEST_DAYS - CAL_DAYS, "calibration").otherwise("train")
    rows = lag_features(hist, hist).dropna(subset=NUMERIC).withColumn("split", split).checkpoint()
    model = _pipeline().fit(rows.filter(F.col("split") == "train"))
    scored = model.transform(rows).drop("_features")
    cal = scored.filter(F.col("split") == "calibration").withColumn("_r", F.abs(F.col("y") - F.col("_pred"))).withColumn("_all", F.lit(0))
    half = grouped_quantiles(cal, ["_all"], "_r", [COVERAGE], ["_hw"]).drop("n")
    half = half.checkpoint()
    test = _with_interval(scored.filter(F.col("split") == "test"), half).select(
        *SERIES_KEY, F.date_from_unix_date("day_no").alias("day"), F.lit("test").alias("kind"), F.col("views").alias("actual"),
        "prediction", "lower", "upper", F.expm1("lag_7").alias("persistence"),
    )

    full = _pipeline().fit(rows).stages[-1]
    ends = hist.groupBy(*SERIES_KEY).agg(F.max("day_no").alias("_end"))
    recent = hist.join(ends, SERIES_KEY).filter(F.col("day_no") > F.col("_end") - 14).select(*SERIES_KEY, "day_no", "y")
    future = roll_forward(recent, last,
                          full.coefficients.toArray(), float(full.intercept))
    future = _with_interval(future, half).select(
        *SERIES_KEY, F.date_from_unix_date("day_no").alias("day"), F.lit("future").alias("kind"), F.lit(None).cast("double").alias("actual"),
        "prediction", "lower", "upper", F.lit(None).cast("double").alias("persistence"),
    )
    return test.unionByName(future)


def roll_forward(recent: DataFrame, last: int, coef: np.ndarray, intercept: float) -> DataFrame:
    """Per series, predict the ``HORIZON`` days after ``last`` one at a time, each prediction becoming a lag.

    A series' group holds only its own last 14 days, so groups stay small
    however long or hot a series is. The model learns from complete lags only, so
    a missing day takes the value of the day before it (days before the first
    take the first value) instead of a zero.
    """
    schema = ", ".join(f"{c} string" for c in SERIES_KEY) + ", day_no int, _pred double"

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        known = pdf.drop_duplicates("day_no").set_index("day_no")["y"].astype(float).sort_index()
        days = range(min(int(known.index[0]), last - max(LAGS)), last + 1)
        hist = dict(known.reindex(days).ffill().bfill())
        keys = [pdf[c].iloc[0] for c in SERIES_KEY]
        out = []
        for step in range(1, HORIZON + 1):
            d = last + step
            feats = [hist[d - 1], hist[d - 7], hist[d - 14], hist[d - 1] - hist[d - 2], float(np.mean([hist[d - k] for k in range(1, 8)]))]
            weekday = (dt.date(1970, 1, 1) + dt.timedelta(days=d)).weekday()
            x = np.array(feats + [1.0 if weekday == i else 0.0 for i in range(len(WEEKDAYS))])
            pred = float(intercept + coef @ x)
            hist[d] = pred
            out.append((*keys, d, pred))
        return pd.DataFrame(out, columns=[*SERIES_KEY, "day_no", "_pred"])

    return recent.groupBy(*SERIES_KEY).applyInPandas(roll, schema)


def page_view_recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test-window and 14-day future forecasts with 80% intervals for every long enough series."""
    return read_layer(spark, publish_page_view_forecast(spark, root)["forecast"])


def forecast_scorecard(fc: DataFrame) -> DataFrame:
    """Test coverage, MAE against lag-7 persistence and skill, with interval breaches by direction and severity."""
    test = fc.filter(F.col("kind") == "test")
    width = F.col("upper") - F.col("lower")
    above, below = F.col("actual") > F.col("upper"), F.col("actual") < F.col("lower")
    severity = F.when(above, (F.col("actual") - F.col("upper")) / F.greatest(width, F.lit(1.0))).when(
        below, (F.col("lower") - F.col("actual")) / F.greatest(width, F.lit(1.0)))
    return test.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((~above & ~below).cast("double")).alias("coverage"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("persistence"))).alias("persistence_mae"),
        F.count_if(above).alias("breaches_above"),
        F.count_if(below).alias("breaches_below"),
        F.max(severity).alias("worst_breach_widths"),
    ).withColumn("skill", 1.0 - F.try_divide(F.col("mae"), F.col("persistence_mae")))


def interval_breaches(fc: DataFrame) -> DataFrame:
    """Test days whose actual views fall outside the interval, with direction and severity in interval widths."""
    width = F.greatest(F.col("upper") - F.col("lower"), F.lit(1.0))
    t = fc.filter((F.col("kind") == "test") & ((F.col("actual") > F.col("upper")) | (F.col("actual") < F.col("lower"))))
    return t.select(
        *SERIES_KEY, "day", "actual", "prediction", "lower", "upper",
        F.when(F.col("actual") > F.col("upper"), F.lit("above")).otherwise(F.lit("below")).alias("direction"),
        (F.greatest(F.col("actual") - F.col("upper"), F.col("lower") - F.col("actual")) / width).alias("severity"),
    )


def publish_page_view_forecast(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Write the forecasts, the interval breaches and the scorecard."""
    base = base or run_dir(spark, "page_view_recursive_forecast")
    fc = stored(spark, forecast(spark, root), "page-view-forecast")
    return write_layers({"forecast": fc.select(*OUT_COLS), "breaches": interval_breaches(fc), "scorecard": forecast_scorecard(fc)}, base)
