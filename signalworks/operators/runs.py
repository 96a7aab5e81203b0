"""The unbroken run of equal states at the end of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_runs(states: DataFrame, by: list[str], at: str, state: str) -> DataFrame:
    """``by``, ``as_of`` (last ``at``), its ``state``, ``since`` (first ``at`` of the run that reaches it) and ``run_length`` in rows.

    ``at`` must be unique within a series and never null; a null state is a
    state like any other. Everything comes from minima, maxima and counts that
    are combined before the shuffle, so a series may be as long as it likes and no
    task reads one in order.
    """
    series = [F.col(name).alias(f"_{name}") for name in by]
    last = states.groupBy(*by).agg(F.max_by(F.struct(state), at).alias("_last"), F.max(at).alias("as_of"))
    same_series = lambda left: [left[name].eqNullSafe(F.col(f"_{name}")) for name in by]
    judged = states.join(last.select(*series, "_last", "as_of"), same_series(states))
    other = ~F.col(state).eqNullSafe(F.col(f"_last.{state}"))
    changed = judged.groupBy(*by).agg(F.max(F.when(other, F.col(at))).alias("_changed"))
    tail = judged.select(*by, at, "_last", "as_of").join(changed.select(*series, "_changed"), same_series(judged))
    return tail.where(F.col("_changed").isNull() | (F.col(at) > F.col("_changed"))).groupBy(*by).agg(
        F.first("as_of").alias("as_of"), F.first(f"_last.{state}").alias(state), F.min(at).alias("since"), F.count("*").cast("int").alias("run_length")
    )
