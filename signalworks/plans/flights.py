"""Scheduled flight outcomes: route profiles, airline reliability, category collapsing and group splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.functions.hashing import hex_prefix_bucket
from signalworks.operators.stats import grouped_median
from signalworks.sources.tables import read_table

MIN_ROUTE_FLIGHTS = 30
MIN_ATTEMPTS = 30
WILSON_Z = 1.96
TRAIN_BEFORE = "2025-10-01"
KEEP_TOP = 20
OTHER = "OTHER"
FOLDS = 5


def flight_route_profile(spark: SparkSession, root: str, min_flights: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Volume, cancellation share, delay rate, median distance and airlines per route."""
    f = read_table(spark, root, "flights")
    keys = ["origin", "dest"]
    stats = f.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("cancelled").alias("cancelled_share"),
        F.count("arr_del15").alias("decided"),
        F.avg("arr_del15").alias("delay_rate"),
        F.count_distinct("reporting_airline").alias("airlines"),
    ).filter(F.col("flights") >= min_flights)
    med = grouped_median(f.join(stats.select(*keys), keys, "left_semi"), keys, "distance", "median_distance")
    return stats.join(med, keys, "left").select(
        "origin", "dest", "flights", "cancelled_share", "decided", "delay_rate", F.col("median_distance").cast("double"), "airlines"
    )


def wilson_interval(successes: Column, attempts: Column, z: float = WILSON_Z) -> tuple[Column, Column]:
    """Wilson score interval of a success rate, both ends clipped to [0, 1]."""
    n = attempts.cast("double")
    p = successes / n
    z2 = z * z
    denom = 1 + z2 / n
    centre = (p + z2 / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denom
    return F.greatest(F.lit(0.0), centre - half), F.least(F.lit(1.0), centre + half)


def flight_airline_ontime_ranking(spark: SparkSession, root: str, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Airlines ranked by the Wilson lower bound of their on-time rate, then attempts, then code."""
    f = read_table(spark, root, "flights").filter(F.col("arr_del15").isNotNull())
    per = f.groupBy("reporting_airline").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("arr_del15") == 0).alias("successes")
    ).filter(F.col("attempts") >= min_attempts)
    lower, upper = wilson_interval(F.col("successes"), F.col("attempts"))
    out = per.select("reporting_airline", "attempts", "successes", (F.col("successes") / F.col("attempts")).alias("rate"),
                     lower.alias("lower"), upper.alias("upper"))
    order = Window.orderBy(F.col("lower").desc(), F.col("attempts").desc(), F.col("reporting_airline").asc())
    return out.withColumn("rank", F.row_number().over(order).cast("int"))


def category_keep_sets(train: DataFrame, cols: list[str], top: int) -> DataFrame:
    """(column_name, code, train_rows, kept) for each training code; the ``top`` commonest are kept."""
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in cols])).alias("kv")).select("kv.*")
    counts = long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("train_rows"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("train_rows").desc(), F.col("code").asc()))
    return counts.withColumn("kept", rank <= top)


def flight_rare_category_collapse(spark: SparkSession, root: str, top: int = KEEP_TOP) -> DataFrame:
    """Airport codes outside the training top ``top`` per column map to a shared token."""
    f = read_table(spark, root, "flights")
    cols = ["origin", "dest"]
    keep = category_keep_sets(f.filter(F.col("flight_date") < F.to_date(F.lit(TRAIN_BEFORE))), cols, top)
    codes = f.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in cols])).alias("kv")).select("kv.*").distinct()
    j = codes.join(keep, ["column_name", "code"], "left")
    return j.select(
        "column_name", "code",
        F.when(F.coalesce(F.col("kept"), F.lit(False)), F.col("code")).otherwise(F.lit(OTHER)).alias("mapped"),
        F.coalesce(F.col("train_rows"), F.lit(0)).alias("train_rows"),
    )


def flight_route_group_split(spark: SparkSession, root: str, folds: int = FOLDS) -> DataFrame:
    """Every route wholly in one hash fold; fold 0 is the test split."""
    f = read_table(spark, root, "flights")
    per = f.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    fold = hex_prefix_bucket(F.concat(F.col("origin"), F.lit("-"), F.col("dest")), folds).cast("int")
    return per.select("origin", "dest", fold.alias("fold"), "flights").withColumn(
        "split", F.when(F.col("fold") == 0, F.lit("test")).otherwise(F.lit("train"))
    )


FLIGHT_ROUTE_PROFILE_SQL = """
SELECT origin, dest, count(*) AS flights, avg(cancelled) AS cancelled_share, count(arr_del15) AS decided,
       avg(arr_del15) AS delay_rate, CAST(median(distance) AS DOUBLE) AS median_distance, count(DISTINCT reporting_airline) AS airlines
FROM flights GROUP BY origin, dest HAVING count(*) >= 30
"""

FLIGHT_AIRLINE_RANKING_SQL = """
WITH p AS (SELECT reporting_airline, count(*) AS attempts, count(*) FILTER (WHERE arr_del15 = 0) AS successes
           FROM flights WHERE arr_del15 IS NOT NULL GROUP BY 1 HAVING count(*) >= 30),
w AS (SELECT *, successes / attempts AS rate,
             ((successes / attempts) + 1.96 * 1.96 / (2 * attempts)) / (1 + 1.96 * 1.96 / attempts) AS c,
             1.96 * sqrt((successes / attempts) * (1 - successes / attempts) / attempts + 1.96 * 1.96 / (4 * attempts * attempts))
               / (1 + 1.96 * 1.96 / attempts) AS h FROM p)
SELECT reporting_airline, attempts, successes, rate, greatest(0.0, c - h) AS lower, least(1.0, c + h) AS upper,
       CAST(row_number() OVER (ORDER BY greatest(0.0, c - h) DESC, attempts DESC, reporting_airline ASC) AS INTEGER) AS rank
FROM w
"""

FLIGHT_RARE_CATEGORY_SQL = """
WITH l AS (SELECT 'origin' AS column_name, origin AS code, flight_date FROM flights
           UNION ALL SELECT 'dest', dest, flight_date FROM flights),
t AS (SELECT column_name, code, count(*) AS train_rows FROM l WHERE flight_date < DATE '2025-10-01' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, code ASC) AS rk FROM t),
c AS (SELECT DISTINCT column_name, code FROM l)
SELECT c.column_name, c.code, CASE WHEN r.rk <= 20 THEN c.code ELSE 'OTHER' END AS mapped, coalesce(r.train_rows, 0) AS train_rows
FROM c LEFT JOIN r ON r.column_name = c.column_name AND r.code IS NOT DISTINCT FROM c.code
"""

FLIGHT_ROUTE_GROUP_SPLIT_SQL = """
WITH r AS (SELECT origin, dest, count(*) AS flights FROM flights GROUP BY 1, 2),
f AS (SELECT *, CAST(CAST(('0x' || substr(sha256(origin || '-' || dest), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold FROM r)
SELECT origin, dest, fold, flights, CASE WHEN fold = 0 THEN 'test' ELSE 'train' END AS split FROM f
"""
