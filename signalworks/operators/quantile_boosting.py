"""Boosted regression trees that predict a quantile instead of a mean.

Every round fits one distributed tree to the gradient of the pinball loss, which
only says whether a row lies above or below its prediction. The tree's leaves
then get the quantile of what is left over in them, so each round moves the
prediction by an amount in the label's own unit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.stored import stored

#: Leaf quantiles are exact up to this share of a leaf's rows.
QUANTILE_ERROR = 1e-4


class QuantileModel(NamedTuple):
    """A start value and trees with the step of each of their leaves."""

    start: float
    trees: list[tuple[DecisionTreeRegressionModel, dict[float, float]]]

    def predict(self, rows: DataFrame, out: str) -> DataFrame:
        """``rows`` with the predicted quantile as column ``out``."""
        columns = [F.col(f"`{name}`") for name in rows.columns]
        total = F.lit(self.start)
        for at, (tree, steps) in enumerate(self.trees):
            leaf = f"_leaf_{at}"
            rows = tree.setLeafCol(leaf).setPredictionCol(f"_tree_{at}").transform(rows)
            total = total + _step(F.col(leaf), steps)
        return rows.select(*columns, total.alias(out))


def _step(leaf: Column, steps: dict[float, float]) -> Column:
    table = F.create_map(*[F.lit(value) for pair in steps.items() for value in pair])
    return F.coalesce(F.element_at(table, leaf), F.lit(0.0))


def fit_quantile(spark: SparkSession, rows: DataFrame, label: str, quantile: float, rounds: int = 8, depth: int = 5,
                 step: float = 0.5, min_rows: int = 20, seed: int = 0) -> QuantileModel:
    """Fit the ``quantile`` of ``label`` given the vector column ``features``; rows without a label are ignored."""
    at_quantile = lambda value: F.percentile_approx(value, F.lit(quantile), F.lit(int(1 / QUANTILE_ERROR)))
    known = rows.where(F.col(label).isNotNull()).select("features", F.col(label).cast("double").alias("_label"))
    start = known.agg(at_quantile(F.col("_label"))).first()[0]
    if start is None:
        return QuantileModel(0.0, [])
    left = stored(spark, known.select("features", (F.col("_label") - F.lit(start)).alias("_left")), "boosting")
    trees = []
    for at in range(rounds):
        side = F.lit(quantile) - (F.col("_left") < 0).cast("double")
        fitter = DecisionTreeRegressor(labelCol="_side", maxDepth=depth, minInstancesPerNode=min_rows, maxBins=64, seed=seed + at, leafCol="_leaf")
        tree = fitter.fit(left.withColumn("_side", side))
        placed = tree.transform(left).select("features", "_left", "_leaf")
        steps = {row["_leaf"]: step * row["_step"] for row in placed.groupBy("_leaf").agg(at_quantile(F.col("_left")).alias("_step")).collect()}
        trees.append((tree, steps))
        if at + 1 < rounds:
            left = stored(spark, placed.select("features", (F.col("_left") - _step(F.col("_leaf"), steps)).alias("_left")), "boosting")
    return QuantileModel(start, trees)
