"""Flight delay model: boosted trees on schedule features, monotone (Platt) calibration and ranking metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.drift import categorical_psi, numeric_psi
from signalworks.operators.evaluation import budget_capture, permutation_importance, ranking_quality
from signalworks.operators.publish import publish
from signalworks.operators.stored import stored
from signalworks.plans.flights import KEEP_TOP, OTHER, TRAIN_BEFORE, category_keep_sets
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

CALIBRATION_FROM = "2025-08-01"
TEST_FROM = "2025-10-01"
NUMERIC = ["dep_hour", "weekday", "month", "distance"]
CATEGORICAL = ["reporting_airline", "origin_c", "dest_c"]
GBT_ITER = 30
GBT_DEPTH = 2
GBT_STEP = 0.1
MIN_LEAF = 20
SEED = 42


def model_flights(spark: SparkSession, root: str) -> DataFrame:
    """Decided flights with a valid HHMM departure and positive distance, with features and split."""
    f = read_table(spark, root, "flights")
    hh, mm = (F.col("crs_dep_time") / 100).cast("int"), F.col("crs_dep_time") % 100
    ok = F.col("arr_del15").isNotNull() & F.col("crs_dep_time").isNotNull() & (hh < 24) & (mm < 60) & (F.col("crs_dep_time") >= 0) & (F.col("distance") > 0)
    f = f.filter(F.coalesce(ok, F.lit(False)))
    keep = category_keep_sets(
        read_table(spark, root, "flights").filter(F.col("flight_date") < F.to_date(F.lit(TRAIN_BEFORE))), ["origin", "dest"], KEEP_TOP
    ).filter("kept")
    for c in ("origin", "dest"):
        k = keep.filter(F.col("column_name") == c).select(F.col("code").alias(c), F.lit(True).alias(f"_{c}_kept"))
        f = f.join(F.broadcast(k), c, "left").withColumn(f"{c}_c", F.when(F.col(f"_{c}_kept"), F.col(c)).otherwise(F.lit(OTHER)))
    split = (
        F.when(F.col("flight_date") < F.to_date(F.lit(CALIBRATION_FROM)), F.lit("train"))
        .when(F.col("flight_date") < F.to_date(F.lit(TEST_FROM)), F.lit("calibration"))
        .otherwise(F.lit("test"))
    )
    return f.select(
        "flight_date", "reporting_airline", "flight_number", "origin", "dest", "origin_c", "dest_c",
        hh.cast("double").alias("dep_hour"), F.weekday("flight_date").cast("double").alias("weekday"),
        F.month("flight_date").cast("double").alias("month"), F.col("distance").cast("double").alias("distance"),
        F.col("arr_del15").alias("actual"), split.alias("split"),
    )


@dataclass
class DelayModel:
    """Every flight with its raw ``score`` and calibrated ``p_delay``, and the fitted pipeline."""

    scored: DataFrame
    pipeline: PipelineModel


def train_delay_model(spark: SparkSession, root: str, max_iter: int = GBT_ITER, max_depth: int = GBT_DEPTH,
                      step: float = GBT_STEP, min_leaf: int = MIN_LEAF) -> DelayModel:
    data = stored(spark, model_flights(spark, root), "flight-features")
    train = data.filter(F.col("split") == "train")
    c = train.agg(F.count(F.lit(1)).alias("n"), F.sum("actual").alias("p")).first()
    pos_weight = (c["n"] - c["p"]) / c["p"] if c["p"] else 1.0
    train = train.withColumn("w", F.when(F.col("actual") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))
    stages = [StringIndexer(inputCol=x, outputCol=f"{x}_i", handleInvalid="keep") for x in CATEGORICAL]
    stages += [
        VectorAssembler(inputCols=[f"{x}_i" for x in CATEGORICAL] + NUMERIC, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="actual", weightCol="w", maxIter=max_iter, maxDepth=max_depth,
                      stepSize=step, minInstancesPerNode=min_leaf, subsamplingRate=0.8, maxBins=64, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(train)
    raw = delay_scores(model, data)
    eps = 1e-6
    raw = raw.withColumn("_logit", F.log((F.col("score") + eps) / (F.lit(1.0 + eps) - F.col("score"))))
    cal = VectorAssembler(inputCols=["_logit"], outputCol="_lf").transform(raw.filter(F.col("split") == "calibration"))
    platt = LogisticRegression(featuresCol="_lf", labelCol="actual", regParam=0.0).fit(cal)
    a, b = float(platt.coefficients[0]), float(platt.intercept)
    if a <= 0:
        # A non-increasing fit would reverse the ranking; keep the order and only shift it.
        a = 1.0
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("_logit") + F.lit(b))))
    return DelayModel(stored(spark, raw.withColumn("p_delay", p).drop("_logit"), "flight-scores"), model)


def delay_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's uncalibrated ``score``."""
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1]).select(*rows.columns, *[f"{x}_i" for x in CATEGORICAL], "score")


def flight_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated delay probability for every test flight; quality, drift and importance reports are published beside it."""
    return publish_delays(spark, root, "flight_delay_model").select(
        "flight_date", "reporting_airline", "flight_number", "origin", "actual", "p_delay"
    )


def delay_model_report(model: DelayModel) -> dict[str, DataFrame]:
    """Test AUC, average precision, Brier and prevalence; capture in the top 10%; PSI of numbers and categories, train vs test; permutation importance."""
    test = model.scored.filter(F.col("split") == "test")
    both = model.scored.filter(F.col("split").isin("train", "test"))
    return {
        "test_quality": ranking_quality(test, "p_delay", "actual"),
        "top_decile": budget_capture(test, "p_delay", "actual", 0.10),
        "feature_psi": numeric_psi(both, NUMERIC, F.col("split") == "train", bins=10, closed="right", floor=1e-6),
        "category_psi": categorical_psi(both, CATEGORICAL, F.col("split") == "train"),
        "importance": permutation_importance(
            test, [*CATEGORICAL, *NUMERIC], "actual", ["flight_date", "reporting_airline", "flight_number", "origin", "dest", "dep_hour"],
            lambda moved: delay_scores(model.pipeline, moved),
        ),
    }


def flight_delay_product(spark: SparkSession, root: str) -> DataFrame:
    """Train and calibrate the delay model, publish scored test flights with ranking, capture and drift reports."""
    return publish_delays(spark, root, "flight_delay_product")


def publish_delays(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write the scored test flights and every report to a fresh run folder; return the flights."""
    m = train_delay_model(spark, root)
    scored = m.scored.filter(F.col("split") == "test").select(
        "flight_date", "reporting_airline", "flight_number", "origin", "dest", "actual", "p_delay"
    )
    layers = {"scored": scored, **delay_model_report(m)}
    return publish(spark, layers, run_dir(spark, name), "scored")
