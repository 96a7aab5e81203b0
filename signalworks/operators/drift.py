"""Population stability between a reference and a current set of rows.

All features are scored in one pass: the table is unpivoted to
(feature, value), reference quantile edges (one short array per feature) are
joined back, and bin counts for both sets come from one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalworks.operators.stats import grouped_quantiles


def psi_status(psi: Column, watch: float = 0.10, high: float = 0.25) -> Column:
    return F.when(psi < watch, F.lit("stable")).when(psi < high, F.lit("watch")).otherwise(F.lit("high"))


def _long(df: DataFrame, cols: Sequence[str], is_reference: Column) -> DataFrame:
    return df.select(
        is_reference.alias("_ref"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select("_ref", "_kv.feature", "_kv.value")


def numeric_psi(df: DataFrame, cols: Sequence[str], is_reference: Column, bins: int = 10, closed: str = "left",
                floor: float = 1e-5, min_edges: int = 3) -> DataFrame:
    """PSI per numeric column between reference rows (``is_reference``) and the rest.

    Edges are the distinct reference quantiles at 0, 1/bins, ..., 1 (linear
    interpolation) with the outer edges replaced by -inf and +inf. Shares are
    floored, not renormalised. PSI is 0 with fewer than ``min_edges`` distinct
    edges or when either set is empty. Nulls are left out of both sets.
    """
    long = _long(df, cols, is_reference).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = [i / bins for i in range(bins + 1)]
    edges = grouped_quantiles(long.filter("_ref"), ["feature"], "value", qs).select(
        "feature", F.array_sort(F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(qs))]))).alias("edges")
    )
    inner = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    if closed == "left":
        bin_of = F.size(F.filter(inner, lambda e: e <= F.col("value")))
    else:
        bin_of = F.size(F.filter(inner, lambda e: e < F.col("value")))
    counts = (
        long.join(edges, "feature", "left")
        .withColumn("bin", bin_of)
        .groupBy("feature", "bin")
        .agg(F.count_if("_ref").alias("r"), F.count_if(~F.col("_ref")).alias("c"))
    )
    return _psi_from_counts(counts, ["feature"], floor, edges=edges, min_edges=min_edges, features=cols)


def _psi_from_counts(counts: DataFrame, keys: Sequence[str], floor: float, edges: DataFrame | None = None,
                     min_edges: int = 3, features: Sequence[str] | None = None) -> DataFrame:
    keys = list(keys)
    totals = counts.groupBy(*keys).agg(F.sum("r").alias("rt"), F.sum("c").alias("ct"))
    shares = counts.join(totals, keys).select(
        *keys,
        F.greatest(F.try_divide(F.col("r"), F.col("rt")), F.lit(floor)).alias("rs"),
        F.greatest(F.try_divide(F.col("c"), F.col("ct")), F.lit(floor)).alias("cs"),
        "rt",
        "ct",
    )
    psi = shares.groupBy(*keys).agg(
        F.sum((F.col("cs") - F.col("rs")) * F.log(F.col("cs") / F.col("rs"))).alias("psi"),
        F.min("rt").alias("rt"),
        F.min("ct").alias("ct"),
    )
    if features is not None:
        spark = counts.sparkSession
        names = spark.createDataFrame([(f,) for f in features], "feature string")
        psi = names.join(psi, "feature", "left")
    if edges is not None:
        psi = psi.join(edges.select("feature", F.size("edges").alias("n_edges")), "feature", "left")
        ok = (F.col("n_edges") >= min_edges) & (F.col("rt") > 0) & (F.col("ct") > 0)
    else:
        ok = (F.col("rt") > 0) & (F.col("ct") > 0)
    value = F.when(F.coalesce(ok, F.lit(False)), F.col("psi")).otherwise(F.lit(0.0))
    return psi.select(*keys, value.alias("psi")).withColumn("status", psi_status(F.col("psi")))


def categorical_psi(df: DataFrame, cols: Sequence[str], is_reference: Column, floor: float = 1e-6) -> DataFrame:
    """PSI and total variation distance per categorical column over the union of categories.

    Null is a category of its own.
    """
    long = df.select(
        is_reference.alias("_ref"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv"),
    ).select("_ref", "_kv.feature", "_kv.value")
    counts = long.groupBy("feature", "value").agg(F.count_if("_ref").alias("r"), F.count_if(~F.col("_ref")).alias("c"))
    totals = counts.groupBy("feature").agg(F.sum("r").alias("rt"), F.sum("c").alias("ct"))
    shares = counts.join(totals, "feature").select(
        "feature",
        F.when(F.col("rt") > 0, F.col("r") / F.col("rt")).otherwise(F.lit(0.0)).alias("rs"),
        F.when(F.col("ct") > 0, F.col("c") / F.col("ct")).otherwise(F.lit(0.0)).alias("cs"),
    )
    rs = F.greatest(F.col("rs"), F.lit(floor))
    cs = F.greatest(F.col("cs"), F.lit(floor))
    out = shares.groupBy("feature").agg(
        F.sum((cs - rs) * F.log(cs / rs)).alias("psi"),
        (F.sum(F.abs(F.col("cs") - F.col("rs"))) / 2).alias("tvd"),
    )
    return out.withColumn("status", psi_status(F.col("psi")))
