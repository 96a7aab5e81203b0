"""Machine failure warnings: validated cycles, a boosted model, isotonic calibration and a threshold by cost."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.contracts import first_failed_rule
from signalworks.operators.drift import numeric_psi
from signalworks.operators.evaluation import confusion_by_threshold, permutation_importance, ranking_quality, reliability_table, threshold_grid
from signalworks.operators.ordering import time_split
from signalworks.operators.publish import one_row, publish
from signalworks.operators.stored import stored
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

TYPES = ["L", "M", "H"]
MEASURES = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
#: A measure is faulty if it lies more than this many quartile distances outside the middle half of all deliveries.
FENCE = 7
FEATURES = ["type_code", *MEASURES, "temperature_gap_k", "power_w"]
TRAIN_SHARE, CALIBRATION_SHARE = 0.6, 0.2
CYCLE_RANGE = 100_000
SEED = 42


def usual_ranges(cycles: DataFrame) -> dict[str, tuple[float, float]]:
    """Lowest and highest plausible value of each measure, from the quartiles of what was delivered."""
    quartiles = cycles.agg(*[F.percentile_approx(name, [0.25, 0.75], 10_000).alias(name) for name in MEASURES]).first()
    found = {name: quartiles[name] or [0.0, 0.0] for name in MEASURES}
    return {name: (low - FENCE * (high - low), high + FENCE * (high - low)) for name, (low, high) in found.items()}


def checked_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered cycle with the first rule it breaks in ``reason`` (null: valid).

    A later delivery of a cycle breaks ``repeated_cycle``. Product types are compared in upper case without padding.
    """
    cycles = read_table(spark, root, "machine_cycles").withColumn("product_type", F.upper(F.trim("product_type")))
    first = F.min("delivery_no").over(Window.partitionBy("cycle_id"))
    rules = [
        ("missing_cycle", F.col("cycle_id").isNotNull()),
        ("repeated_cycle", F.col("delivery_no") == F.col("first_delivery")),
        ("product_type", F.col("product_type").isin(TYPES)),
        *[(name, F.col(name).between(*limits)) for name, limits in usual_ranges(cycles).items()],
        ("machine_failure", F.col("machine_failure").isin(0, 1)),
    ]
    return cycles.withColumn("first_delivery", first).withColumn("reason", first_failed_rule(rules)).drop("first_delivery")


def cycle_features(checked: DataFrame) -> DataFrame:
    """Valid cycles with temperature gap, mechanical power and their split by cycle order."""
    power = F.col("torque_nm") * F.col("rotational_speed_rpm") * F.lit(2 * 3.141592653589793 / 60)
    valid = checked.where("reason IS NULL").select(
        "cycle_id", "product_type", F.col("machine_failure").cast("double").alias("failed"), *MEASURES,
        (F.array_position(F.array(*[F.lit(t) for t in TYPES]), F.col("product_type")) - 1).cast("double").alias("type_code"),
        (F.col("process_temperature_k") - F.col("air_temperature_k")).alias("temperature_gap_k"),
        power.alias("power_w"),
    ).dropDuplicates(["cycle_id"])
    return time_split(valid, ["cycle_id"], F.floor(F.col("cycle_id") / CYCLE_RANGE), TRAIN_SHARE, CALIBRATION_SHARE)


def _scored(model: GBTClassifier, rows: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return model.transform(vectors).withColumn("raw_score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def fit_failure_model(train: DataFrame):
    """Boosted trees in which failures and other cycles weigh the same in total."""
    total = train.agg(F.count("*").alias("n"), F.sum("failed").alias("failures")).first()
    failures = total["failures"] or 0
    weight = (total["n"] - failures) / failures if failures else 1.0
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    rows = rows.withColumn("weight", F.when(F.col("failed") == 1, F.lit(float(weight))).otherwise(1.0))
    return GBTClassifier(
        labelCol="failed", weightCol="weight", maxIter=30, maxDepth=3, stepSize=0.15, minInstancesPerNode=5, seed=SEED
    ).fit(rows)


def cheapest_threshold(costs: DataFrame) -> float:
    """The threshold with the lowest cost; of equal ones the lowest, which misses fewest failures."""
    return costs.agg(F.min_by("threshold", F.struct("cost", "threshold"))).first()[0]


def threshold_costs(scored: DataFrame, score: str, label: str, missed_cost: float | None = None) -> DataFrame:
    """Confusion counts and cost per threshold, in false alarms.

    A missed failure costs ``missed_cost``; by default as much as false alarms on all
    sound cycles that there are for each failure.
    """
    if missed_cost is None:
        failures = scored.agg(F.avg(label)).first()[0] or 1.0
        missed_cost = (1 - failures) / failures
    cost = F.col("fn") * float(missed_cost) + F.col("fp")
    return confusion_by_threshold(scored, score, label, threshold_grid()).withColumn("cost", cost)


def machine_failure_prediction(spark: SparkSession, root: str, missed_cost: float | None = None) -> DataFrame:
    """Failure probability and alert for every valid cycle; quarantine, costs, importance, drift and quality are published beside it."""
    checked = checked_cycles(spark, root)
    rows = stored(spark, cycle_features(checked), "cycle-features")
    model = fit_failure_model(rows.where("split = 'train'"))
    raw = stored(spark, _scored(model, rows), "cycle-scores")
    calibration = raw.where("split = 'calibration'")
    steps = IsotonicRegression(featuresCol="raw_score", labelCol="failed", predictionCol="p_failure").fit(calibration)
    scored = steps.transform(raw)
    costs = threshold_costs(scored.where("split = 'calibration'"), "p_failure", "failed", missed_cost)
    threshold = cheapest_threshold(costs)
    scored = scored.withColumn("alert", F.col("p_failure") >= threshold)
    test, alert = scored.where("split = 'test'"), F.col("alert").cast("int")
    layers = {
        "scored": scored.select("cycle_id", "split", "product_type", "failed", "raw_score", "p_failure", "alert"),
        "quarantine": checked.where("reason IS NOT NULL"),
        "threshold_costs": costs,
        "threshold": one_row(spark, {"threshold": threshold}),
        "test_quality": ranking_quality(test, "p_failure", "failed"),
        "test_alerts": test.groupBy("failed", alert.alias("alerted")).agg(F.count("*").alias("cycles")),
        "reliability": reliability_table(test, "p_failure", "failed"),
        "importance": permutation_importance(
            rows.where("split = 'test'"), FEATURES, "failed", ["cycle_id"], lambda moved: _scored(model, moved).withColumnRenamed("raw_score", "score")
        ),
        "drift": numeric_psi(rows.where("split <> 'calibration'"), FEATURES, F.col("split") == "train"),
    }
    return publish(spark, layers, run_dir(spark, "machine_failure_prediction"), "scored")
