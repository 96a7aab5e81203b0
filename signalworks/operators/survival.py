"""Kaplan-Meier survival curves per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalworks.operators.ordering import with_sums_before


def kaplan_meier(df: DataFrame, by: Sequence[str], duration: str, observed: str, t_col: str = "t") -> DataFrame:
    """Survival in percent at t = 0 and at every distinct observed duration above 0.

    at_risk(t) = rows with duration >= t; events(t) = observed rows with
    duration = t; survival(t) = 100 x product over event times <= t of
    (1 - events / at_risk). Observed durations of 0 lower the t = 0 row.
    Censored-only durations count in at_risk but get no row. The input is
    first reduced to one row per (group, duration).
    """
    by = list(by)
    per_t = df.groupBy(*by, F.col(duration).alias(t_col)).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(observed)).alias("events")
    )
    staged = with_sums_before(per_t, by, t_col, ["_n"]).select(
        *by, t_col, "events", (F.col("total__n") - F.col("before__n")).alias("at_risk"), F.col("total__n").alias("_total")
    )
    # The t = 0 row counts every row as at risk, even when no duration is exactly 0.
    zero = staged.groupBy(*by).agg(
        F.lit(0.0).alias(t_col),
        F.max("_total").alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col(t_col) == 0, F.col("events"))), F.lit(0)).alias("events"),
    )
    later = staged.filter((F.col(t_col) > 0) & (F.col("events") > 0)).select(*by, t_col, "at_risk", "events")
    points = zero.unionByName(later)
    # Only a curve's last point can have everyone at risk fail; before it, logarithms add up where factors multiply.
    factor = F.when(F.col("events") < F.col("at_risk"), F.log(1 - F.col("events") / F.col("at_risk")))
    summed = with_sums_before(points.withColumn("_log", factor), by, t_col, ["_log"])
    survival = F.coalesce(F.lit(100.0) * F.exp(F.col("before__log") + F.col("_log")), F.lit(0.0))
    return summed.select(*by, F.col(t_col).cast("double").alias(t_col), "at_risk", "events", survival.alias("survival_pct"))


TOLERANCE = 1e-9


def survival_quantile(curve: DataFrame, by: Sequence[str], t_col: str, p: float = 0.5, name: str = "median") -> DataFrame:
    """First time the curve falls to 100 x (1 - p) or below; null when it never does.

    A curve that reaches the level exactly can land a rounding step above it
    after the running product, so the comparison allows ``TOLERANCE``.
    """
    level = 100.0 * (1 - p) + TOLERANCE
    return curve.groupBy(*by).agg(F.min(F.when(F.col("survival_pct") <= level, F.col(t_col))).alias(name))
