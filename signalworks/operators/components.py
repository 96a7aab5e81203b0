"""Connected components of a link table, without a limit on rounds, groups or chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.stored import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    Alternates two steps until the links no longer change: each node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Both are
    a partial minimum and a join, so a node with very many links is never
    gathered in one task, and the number of links never grows. Links with a null
    end are ignored; a link from a node to itself makes it its own component.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    current = stored(spark, known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _signature(current)
    while True:
        current = stored(spark, _small_star(_large_star(current)), "links")
        now = _signature(current)
        if now == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = both.where("b >= a").join(low, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _signature(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(mixed, 32))).first())
