"""Unusual meter hours by isolation-forest score.

Rows are the published hourly load table (nothing when its gates withhold
it). Each hour gets an anomaly score from 250 random isolation trees, its
average-rank percentile among all hours, and a flag for the top 3% by score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.contracts import gates_passed
from signalworks.operators.isolation import fit_isolation_forest, score_isolation_forest
from signalworks.operators.ordering import rank_counts
from signalworks.operators.stored import stored
from signalworks.plans.meters import household_quality_gates, meter_hourly

FEATURES = ["load_kw", "reactive_kw", "voltage_v", "intensity_a", "kitchen_wh", "laundry_wh", "climate_wh"]
TREES = 250
SAMPLE_SIZE = 256
MIN_ROWS = 40
FLAG_SHARE = 0.03
SEED = 7


def top_share_flag(ranked: DataFrame, share: float, keys: list[str]) -> DataFrame:
    """Flag exactly ceil(share x n) rows with the highest score; ties at the cut go by ``keys``."""
    above = F.col("_n") - F.col("_below") - F.col("_ties")
    k = F.ceil(F.lit(share) * F.col("_n"))
    straddle = ranked.filter((above < k) & (above + F.col("_ties") > k))
    pos = F.row_number().over(Window.partitionBy("score").orderBy(*keys))
    cut = straddle.select(*keys, (above + pos <= k).alias("_cut_flag"))
    out = ranked.join(cut, keys, "left")
    return out.withColumn("flagged", F.coalesce(F.col("_cut_flag"), above + F.col("_ties") <= k)).drop("_cut_flag")


def meter_hour_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Score, percentile and top-3% flag for every published meter hour."""
    hourly = meter_hourly(spark, root).select("meter_id", "hour", *FEATURES)
    if not gates_passed(household_quality_gates(spark, root)):
        hourly = hourly.limit(0)
    rows = stored(spark, hourly.fillna(0.0, subset=FEATURES), "meter-hours")
    n = rows.count()
    if n < MIN_ROWS:
        return spark.createDataFrame([], "meter_id bigint, hour timestamp, score double, percentile double, flagged boolean")
    nodes = fit_isolation_forest(rows, ["meter_id", "hour"], FEATURES, TREES, SAMPLE_SIZE, SEED)
    scored = score_isolation_forest(rows, nodes, FEATURES)
    ranked = rank_counts(scored, "score")
    pct = F.lit(100.0) * (F.col("_below") + (F.col("_ties") + 1) / 2.0) / F.col("_n")
    flagged = top_share_flag(ranked.withColumn("percentile", pct), FLAG_SHARE, ["meter_id", "hour"])
    return flagged.select("meter_id", "hour", "score", "percentile", "flagged")
