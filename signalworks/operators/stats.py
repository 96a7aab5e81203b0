"""Exact grouped quantiles that stay distributed.

``percentile`` keeps every distinct value of a group in one hash map. Here a
group's values are first counted per distinct value (map-side combined);
their ranks come from sums over value ranges, so no task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalworks.operators.ordering import with_sums_before


def _ranked_values(df: DataFrame, by: list[str], value: str) -> DataFrame:
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return with_sums_before(counts, by, value, ["_n"])


def _value_at(place, value: str):
    """The group's value at a zero-based place in ascending order, as an aggregate."""
    return F.max(F.when((place >= F.col("before__n")) & (place < F.col("before__n") + F.col("_n")), F.col(value)))


def grouped_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group (nulls ignored).

    Returns one row per group with one column per quantile (``names`` or
    ``q0``, ``q1``, ...) and ``n`` = the number of non-null values. The
    median of an even count is the mean of the two middle values.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    by = list(by)
    hits = []
    for i, q in enumerate(qs):
        place = F.lit(float(q)) * (F.col("total__n") - 1)
        hits += [_value_at(F.floor(place), value).alias(f"_lo{i}"), _value_at(F.ceil(place), value).alias(f"_hi{i}")]
    agg = _ranked_values(df, by, value).groupBy(*by).agg(F.max("total__n").alias("n"), *hits)
    out = [*by, "n"]
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i]))
    return agg.select(*out)


def grouped_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the middle two for even counts)."""
    return grouped_quantiles(df, by, value, [0.5], [name]).drop("n")


def higher_quantile(df: DataFrame, by: Sequence[str], value: str, q: float, name: str) -> DataFrame:
    """The order statistic at zero-based rank ceil(q * (n - 1)) per group ("higher" interpolation)."""
    place = F.ceil(F.lit(float(q)) * (F.col("total__n") - 1))
    return _ranked_values(df, list(by), value).groupBy(*by).agg(_value_at(place, value).alias(name))
