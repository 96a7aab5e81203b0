"""Road collisions: severity hotspots, hourly profiles, factor rates and period comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.publish import publish
from signalworks.operators.stored import stored
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

CASUALTIES = ["persons_injured", "persons_killed", "pedestrians_injured", "cyclists_injured"]
# Severity points: collisions + 2 x injured + 25 x killed + 4 x vulnerable road users injured.
POINT_WEIGHTS = {"collisions": 1, "injured": 2, "killed": 25, "vulnerable": 4}
MIN_CELL_COLLISIONS = 3
CELL_DECIMALS = 2
PERIOD_DAYS = 28
UNSPECIFIED = "Unspecified"


def collisions_filled(spark: SparkSession, root: str) -> DataFrame:
    """Collisions with null casualty counts read as zero."""
    c = read_table(spark, root, "collisions")
    return c.withColumns({k: F.coalesce(F.col(k), F.lit(0)) for k in CASUALTIES})


def collision_grid_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Map cells (coordinates rounded to two decimals) ranked by a weighted severity score, min-max scaled."""
    return grid_hotspots(collisions_filled(spark, root))


def grid_hotspots(collisions: DataFrame) -> DataFrame:
    c = collisions.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    )
    cells = c.groupBy(
        F.round("latitude", CELL_DECIMALS).alias("lat_cell"), F.round("longitude", CELL_DECIMALS).alias("lon_cell")
    ).agg(
        F.count(F.lit(1)).alias("collisions"),
        F.sum("persons_injured").cast("long").alias("injured"),
        F.sum("persons_killed").cast("long").alias("killed"),
        F.sum(F.col("pedestrians_injured") + F.col("cyclists_injured")).cast("long").alias("vulnerable"),
    ).filter(F.col("collisions") >= MIN_CELL_COLLISIONS)
    points = sum(F.lit(w) * F.col(k) for k, w in POINT_WEIGHTS.items())
    cells = cells.withColumn("points", points.cast("long"))
    ext = cells.agg(F.min("points").alias("_lo"), F.max("points").alias("_hi")).withColumn("_one", F.lit(1))
    scored = cells.withColumn("_one", F.lit(1)).join(F.broadcast(ext), "_one")
    score = F.when(F.col("_hi") == F.col("_lo"), F.lit(50.0)).otherwise(
        F.lit(100.0) * (F.col("points") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return scored.select("lat_cell", "lon_cell", "collisions", "injured", "killed", "vulnerable", "points", score.alias("score"))


def collision_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and injuries for every (borough, hour) combination, zero where none fell."""
    return hourly_profile(collisions_filled(spark, root))


def hourly_profile(c: DataFrame) -> DataFrame:
    b = F.upper(F.trim(F.col("borough")))
    c = c.select(
        F.when(b.isNull() | (b == ""), F.lit("UNKNOWN")).otherwise(b).alias("borough"),
        F.substring_index("crash_time", ":", 1).try_cast("int").alias("hour"),
        "persons_injured",
    )
    counts = c.groupBy("borough", "hour").agg(F.count(F.lit(1)).alias("collisions"), F.sum("persons_injured").cast("long").alias("injured"))
    grid = c.select("borough").distinct().select("borough", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["borough", "hour"], "left").select(
        "borough", "hour", F.coalesce("collisions", F.lit(0)).alias("collisions"), F.coalesce("injured", F.lit(0)).alias("injured")
    )


def collision_factor_rates(spark: SparkSession, root: str) -> DataFrame:
    """Injuries, deaths and vulnerable-user injuries per 100 collisions for each contributing factor."""
    return factor_rates(collisions_filled(spark, root))


def factor_rates(collisions: DataFrame) -> DataFrame:
    c = collisions.filter(F.col("contributing_factor") != UNSPECIFIED)
    per = c.groupBy("contributing_factor").agg(
        F.count_distinct("collision_id").alias("collisions"),
        F.sum("persons_injured").alias("_i"),
        F.sum("persons_killed").alias("_k"),
        F.sum(F.col("pedestrians_injured") + F.col("cyclists_injured")).alias("_v"),
    )
    rate = lambda col: F.lit(100.0) * F.col(col) / F.col("collisions")
    return per.select("contributing_factor", "collisions", rate("_i").alias("injured_per_100"),
                      rate("_k").alias("killed_per_100"), rate("_v").alias("vulnerable_per_100"))


def collision_period_comparison(spark: SparkSession, root: str, days: int = PERIOD_DAYS) -> DataFrame:
    """The latest ``days`` days against the ``days`` before, per measure, in one scan."""
    c = collisions_filled(spark, root)
    d = c.agg(F.max("crash_date").alias("_d")).withColumn("_one", F.lit(1))
    c = c.withColumn("_one", F.lit(1)).join(F.broadcast(d), "_one")
    age = F.datediff(F.col("_d"), F.col("crash_date"))
    cur = (age >= 0) & (age <= days - 1)
    prev = (age >= days) & (age <= 2 * days - 1)
    measures = {
        "collisions": F.lit(1),
        "injured": F.col("persons_injured"),
        "killed": F.col("persons_killed"),
        "vulnerable": F.col("pedestrians_injured") + F.col("cyclists_injured"),
    }
    agg = c.agg(*[
        F.struct(
            F.lit(name).alias("measure"),
            F.coalesce(F.sum(F.when(cur, v)), F.lit(0)).cast("long").alias("current"),
            F.coalesce(F.sum(F.when(prev, v)), F.lit(0)).cast("long").alias("previous"),
        ).alias(name)
        for name, v in measures.items()
    ])
    rows = agg.select(F.inline(F.array(*[F.col(n) for n in measures])))
    change = F.col("current") - F.col("previous")
    return rows.select("measure", "current", "previous", change.alias("change"),
                       F.when(F.col("previous") != 0, F.lit(100.0) * change / F.col("previous")).alias("change_pct"))


def recent_collisions(spark: SparkSession, root: str, days: int = PERIOD_DAYS) -> DataFrame:
    """Collisions in the latest ``days`` days up to the newest crash date."""
    c = collisions_filled(spark, root)
    d = c.agg(F.max("crash_date").alias("_d")).withColumn("_one", F.lit(1))
    c = c.withColumn("_one", F.lit(1)).join(F.broadcast(d), "_one")
    age = F.datediff(F.col("_d"), F.col("crash_date"))
    return c.filter((age >= 0) & (age <= days - 1)).drop("_one", "_d")


def collision_summary(collisions: DataFrame) -> DataFrame:
    """One row: days covered, collisions, casualties, and the shares of collisions with an injury and without a place on the map."""
    placed = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    return collisions.agg(
        F.min("crash_date").alias("first_day"), F.max("crash_date").alias("last_day"), F.count("*").alias("collisions"),
        F.sum("persons_injured").alias("injured"), F.sum("persons_killed").alias("killed"),
        F.avg((F.col("persons_injured") > 0).cast("double")).alias("injury_share"),
        F.avg((~F.coalesce(placed, F.lit(False))).cast("double")).alias("unplaced_share"),
    )


def collision_explorer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the recent collisions with their summary, hotspots, hourly profile and factor rates, and the change since the period before; return the recent rows."""
    recent = stored(spark, recent_collisions(spark, root), "recent-collisions")
    layers = {
        "recent": recent,
        "summary": collision_summary(recent),
        "hotspots": grid_hotspots(recent),
        "hourly_profile": hourly_profile(recent),
        "factor_rates": factor_rates(recent),
        "period_comparison": collision_period_comparison(spark, root),
    }
    return publish(spark, layers, run_dir(spark, "collision_explorer"), "recent")


_FILLED = """(SELECT collision_id, crash_date, crash_time, borough, latitude, longitude, contributing_factor,
  coalesce(persons_injured, 0) AS pi, coalesce(persons_killed, 0) AS pk, coalesce(pedestrians_injured, 0) AS pe,
  coalesce(cyclists_injured, 0) AS cy FROM collisions)"""

COLLISION_GRID_HOTSPOTS_SQL = f"""
WITH c AS (SELECT * FROM {_FILLED} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0),
g AS (SELECT round(latitude, 2) AS lat_cell, round(longitude, 2) AS lon_cell, count(*) AS collisions, sum(pi) AS injured,
             sum(pk) AS killed, sum(pe + cy) AS vulnerable FROM c GROUP BY 1, 2 HAVING count(*) >= 3),
p AS (SELECT *, CAST(collisions + 2 * injured + 25 * killed + 4 * vulnerable AS BIGINT) AS points FROM g),
e AS (SELECT min(points) AS lo, max(points) AS hi FROM p)
SELECT lat_cell, lon_cell, collisions, CAST(injured AS BIGINT) AS injured, CAST(killed AS BIGINT) AS killed,
       CAST(vulnerable AS BIGINT) AS vulnerable, points,
       CASE WHEN hi = lo THEN 50.0 ELSE 100.0 * (points - lo) / (hi - lo) END AS score
FROM p, e
"""

COLLISION_HOURLY_PROFILE_SQL = f"""
WITH c AS (SELECT CASE WHEN borough IS NULL OR upper(trim(borough)) = '' THEN 'UNKNOWN' ELSE upper(trim(borough)) END AS borough,
                  TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) AS hour, pi FROM {_FILLED}),
k AS (SELECT borough, hour, count(*) AS collisions, sum(pi) AS injured FROM c GROUP BY 1, 2),
g AS (SELECT DISTINCT borough FROM c), h AS (SELECT unnest(generate_series(0, 23)) AS hour)
SELECT g.borough, CAST(h.hour AS INTEGER) AS hour, coalesce(k.collisions, 0) AS collisions, CAST(coalesce(k.injured, 0) AS BIGINT) AS injured
FROM g CROSS JOIN h LEFT JOIN k ON k.borough = g.borough AND k.hour = h.hour
"""

COLLISION_FACTOR_RATES_SQL = f"""
SELECT contributing_factor, count(DISTINCT collision_id) AS collisions,
       100.0 * sum(pi) / count(DISTINCT collision_id) AS injured_per_100,
       100.0 * sum(pk) / count(DISTINCT collision_id) AS killed_per_100,
       100.0 * sum(pe + cy) / count(DISTINCT collision_id) AS vulnerable_per_100
FROM {_FILLED} WHERE contributing_factor <> 'Unspecified' GROUP BY 1
"""

COLLISION_PERIOD_COMPARISON_SQL = f"""
WITH c AS (SELECT *, date_diff('day', crash_date, (SELECT max(crash_date) FROM collisions)) AS age FROM {_FILLED}),
m AS (
  SELECT 'collisions' AS measure, count(*) FILTER (WHERE age BETWEEN 0 AND 27) AS cur, count(*) FILTER (WHERE age BETWEEN 28 AND 55) AS prev FROM c
  UNION ALL SELECT 'injured', coalesce(sum(pi) FILTER (WHERE age BETWEEN 0 AND 27), 0), coalesce(sum(pi) FILTER (WHERE age BETWEEN 28 AND 55), 0) FROM c
  UNION ALL SELECT 'killed', coalesce(sum(pk) FILTER (WHERE age BETWEEN 0 AND 27), 0), coalesce(sum(pk) FILTER (WHERE age BETWEEN 28 AND 55), 0) FROM c
  UNION ALL SELECT 'vulnerable', coalesce(sum(pe + cy) FILTER (WHERE age BETWEEN 0 AND 27), 0), coalesce(sum(pe + cy) FILTER (WHERE age BETWEEN 28 AND 55), 0) FROM c
)
SELECT measure, CAST(cur AS BIGINT) AS current, CAST(prev AS BIGINT) AS previous, CAST(cur - prev AS BIGINT) AS change,
       CASE WHEN prev <> 0 THEN 100.0 * (cur - prev) / prev END AS change_pct FROM m
"""
