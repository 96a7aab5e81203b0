"""Earthquake feed: current valid events, recent summaries, magnitude statistics, clusters and overlaps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.geo import dbscan, radius_pairs
from signalworks.operators.publish import publish
from signalworks.operators.stats import grouped_median
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

WINDOW_DAYS = 30
STRONG_MAG = 4.5
TAIL_CUTOFF = 2.5
TAIL_BIN = 0.1
TAIL_MIN_EVENTS = 20
EXCEEDANCE_START = 1.0
EXCEEDANCE_STEP = 0.5
BASELINE_DAYS = 14
BASELINE_MIN_DAYS = 4
MAD_SCALE = 1.4826
ANOMALY_Z = 3.0
DBSCAN_RADIUS_KM = 50.0
DBSCAN_MIN_POINTS = 5
PAIR_RADIUS_KM = 5.0
# Right-closed depth bands in km: (label, upper edge); the last band is open.
DEPTH_BANDS = [("shallow", 70.0), ("intermediate", 300.0), ("deep", None)]


def quake_events(spark: SparkSession, root: str) -> DataFrame:
    """One current, valid row per event: newest revision, coordinates in range, magnitude present."""
    q = read_table(spark, root, "quakes")
    cur = q.groupBy("event_id").agg(
        F.max_by(F.struct("time_ms", "mag", "mag_type", "place", "status", "coordinates"), F.col("updated_ms")).alias("q"),
        F.count(F.lit(1)).cast("int").alias("revisions"),
    ).select("event_id", "q.*", "revisions")
    lon, lat, depth = (F.try_element_at("coordinates", F.lit(i)) for i in (1, 2, 3))
    valid = (
        (F.size("coordinates") >= 3)
        & lat.between(-90, 90)
        & lon.between(-180, 180)
        & depth.between(-5, 800)
        & F.col("mag").isNotNull()
    )
    return cur.filter(F.coalesce(valid, F.lit(False))).select(
        "event_id",
        F.timestamp_millis("time_ms").alias("time"),
        "mag",
        "mag_type",
        lat.alias("latitude"),
        lon.alias("longitude"),
        depth.alias("depth_km"),
        "place",
        "status",
        "revisions",
    )


def quake_recent_summary(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """The latest ``days`` up to the newest event against the ``days`` before; both windows always present."""
    ev = quake_events(spark, root)
    t = ev.agg(F.max("time").alias("_t")).withColumn("_one", F.lit(1))
    ev = ev.withColumn("_one", F.lit(1)).join(F.broadcast(t), "_one")
    span = F.expr(f"INTERVAL {days} DAYS")
    window = (
        F.when((F.col("time") > F.col("_t") - span) & (F.col("time") <= F.col("_t")), F.lit("current"))
        .when((F.col("time") > F.col("_t") - span - span) & (F.col("time") <= F.col("_t") - span), F.lit("previous"))
    )
    tagged = ev.withColumn("window", window).filter(F.col("window").isNotNull())
    stats = tagged.groupBy("window").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("mag").alias("mean_mag"),
        F.max("mag").alias("max_mag"),
        F.count_if(F.col("mag") >= STRONG_MAG).alias("strong"),
        F.avg((F.col("status") == "reviewed").cast("double")).alias("reviewed_share"),
    )
    depth = grouped_median(tagged, ["window"], "depth_km", "median_depth_km")
    names = spark.createDataFrame([("current",), ("previous",)], "window string")
    return names.join(stats, "window", "left").join(depth, "window", "left").select(
        "window", F.coalesce("events", F.lit(0)).alias("events"), "mean_mag", "max_mag", "median_depth_km",
        F.when(F.col("events").isNotNull(), F.col("strong")).alias("strong"), "reviewed_share",
    )


def quake_tail_slope(spark: SparkSession, root: str, cutoff: float = TAIL_CUTOFF, bin_width: float = TAIL_BIN) -> DataFrame:
    """Aki b-value log10(e) / (mean - (cutoff - bin / 2)) overall and per magnitude type."""
    ev = quake_events(spark, root)
    above = ev.filter(F.col("mag") >= cutoff)
    both = above.select("mag", F.explode(F.array(F.lit("all"), F.col("mag_type"))).alias("mag_type"))
    stats = both.groupBy("mag_type").agg(F.count(F.lit(1)).alias("events"), F.avg("mag").alias("mean_mag"))
    types = ev.select("mag_type").distinct().unionByName(spark.createDataFrame([("all",)], "mag_type string"))
    denom = F.col("mean_mag") - F.lit(cutoff - bin_width / 2)
    b = F.when((F.col("events") >= TAIL_MIN_EVENTS) & (denom > 0), F.lit(math.log10(math.e)) / denom)
    return types.join(stats, "mag_type", "left").select(
        "mag_type", F.coalesce("events", F.lit(0)).alias("events"), "mean_mag", b.alias("b_value")
    )


def quake_exceedance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Events at or above 1.0, 1.5, ... up to the greatest magnitude rounded up to a half.

    Magnitudes are counted once per half-unit bin; a reverse running sum over
    the (short) threshold table gives the counts.
    """
    ev = quake_events(spark, root)
    steps = 1 / EXCEEDANCE_STEP
    first = int(round(EXCEEDANCE_START * steps))
    bins = ev.groupBy(F.floor(F.col("mag") * steps).alias("j")).agg(F.count(F.lit(1)).alias("_n"))
    total = ev.agg(F.count(F.lit(1)).alias("_total"), F.ceil(F.max("mag") * steps).alias("_top"))
    grid = total.select("_total", F.explode(F.sequence(F.lit(first), F.greatest(F.lit(first), F.col("_top").cast("int")))).alias("j"))
    above = grid.join(bins.withColumn("j", F.col("j").cast("int")), "j", "left")
    run = F.sum(F.coalesce("_n", F.lit(0))).over(Window.orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, 0))
    # Magnitudes above the top threshold cannot exist, since the top is the rounded-up maximum.
    return above.select(
        (F.col("j") / F.lit(steps)).alias("threshold"),
        run.alias("events"),
        (run / F.col("_total")).alias("share"),
    )


def daily_counts(ev: DataFrame) -> DataFrame:
    """Events per UTC date, zero-filled from the first to the last date."""
    per = ev.groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    days = per.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(per, "day", "left").select("day", F.coalesce("events", F.lit(0)).alias("events"))


def rolling_mad_anomalies(daily: DataFrame, value: str, window: int, min_periods: int) -> DataFrame:
    """Rolling-median baseline and rolling MAD of deviations over trailing rows, today included.

    z = (x - baseline) / (1.4826 x MAD), 0 when MAD is 0 or undefined. The
    frames run over the per-day table, one row per day.
    """
    w = Window.orderBy("day").rowsBetween(-(window - 1), 0)
    base = F.when(F.count(value).over(w) >= min_periods, F.percentile(F.col(value), 0.5).over(w))
    staged = daily.withColumn("baseline", base).withColumn("_dev", F.abs(F.col(value) - F.col("baseline")))
    mad = F.when(F.count("_dev").over(w) >= min_periods, F.percentile(F.col("_dev"), 0.5).over(w))
    staged = staged.withColumn("mad", mad)
    z = F.when(F.col("mad").isNull() | (F.col("mad") == 0), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("baseline")) / (F.lit(MAD_SCALE) * F.col("mad"))
    )
    return staged.withColumn("z", z).withColumn("anomaly", F.abs("z") >= ANOMALY_Z).drop("_dev")


def quake_daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose quake count departs from a 14-day rolling median by a robust z-score of 3 or more."""
    d = rolling_mad_anomalies(daily_counts(quake_events(spark, root)), "events", BASELINE_DAYS, BASELINE_MIN_DAYS)
    return d.select("day", "events", F.col("baseline").cast("double"), F.col("mad").cast("double"), "z", "anomaly")


def quake_dbscan_clusters(spark: SparkSession, root: str) -> DataFrame:
    """DBSCAN of epicentres: 50 km great-circle radius, 5 neighbours (self included) for a core."""
    ev = quake_events(spark, root)
    return dbscan(ev, "event_id", "latitude", "longitude", DBSCAN_RADIUS_KM, DBSCAN_MIN_POINTS)


def quake_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, centre, magnitudes, median depth and modal magnitude type per cluster, noise excluded."""
    ev = quake_events(spark, root)
    members = quake_dbscan_clusters(spark, root).filter(F.col("cluster_id") >= 0).join(ev, "event_id")
    stats = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
        F.max("mag").alias("max_mag"),
    )
    med_mag = grouped_median(members, ["cluster_id"], "mag", "median_mag")
    med_depth = grouped_median(members, ["cluster_id"], "depth_km", "median_depth_km")
    types = members.groupBy("cluster_id", "mag_type").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.col("_n").desc(), F.col("mag_type").asc()))
    modal = types.withColumn("_r", rank).filter(F.col("_r") == 1).select("cluster_id", F.col("mag_type").alias("modal_mag_type"))
    return stats.join(med_mag, "cluster_id").join(med_depth, "cluster_id").join(modal, "cluster_id").select(
        "cluster_id", "events", "mean_latitude", "mean_longitude", "max_mag", "median_mag", "median_depth_km", "modal_mag_type"
    )


def quake_cell_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared and combined one-degree cells, and Jaccard x 100, for every pair of magnitude types.

    Pairs of types are enumerated from an indexed type table (a small,
    bounded domain); shared cells come from a join on the cell key.
    """
    ev = quake_events(spark, root)
    cells = ev.select("mag_type", F.floor("latitude").alias("cy"), F.floor("longitude").alias("cx")).distinct()
    sizes = cells.groupBy("mag_type").agg(F.count(F.lit(1)).alias("n"))
    indexed = sizes.withColumn("i", F.row_number().over(Window.orderBy("mag_type")))
    n_types = indexed.agg(F.max("i").alias("_t")).withColumn("_one", F.lit(1))
    left = indexed.withColumn("_one", F.lit(1)).join(F.broadcast(n_types), "_one").select(
        F.col("mag_type").alias("type_a"), F.col("n").alias("na"), F.explode(F.sequence(F.col("i") + 1, F.greatest(F.col("_t"), F.col("i") + 1))).alias("j"), "_t"
    ).filter(F.col("j") <= F.col("_t"))
    pairs = left.join(indexed.select(F.col("i").alias("j"), F.col("mag_type").alias("type_b"), F.col("n").alias("nb")), "j")
    a = cells.select(F.col("mag_type").alias("type_a"), "cy", "cx")
    b = cells.select(F.col("mag_type").alias("type_b"), "cy", "cx")
    shared = a.join(b, ["cy", "cx"]).filter(F.col("type_a") < F.col("type_b")).groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("intersection")
    )
    out = pairs.join(shared, ["type_a", "type_b"], "left").withColumn("intersection", F.coalesce("intersection", F.lit(0)))
    union = F.col("na") + F.col("nb") - F.col("intersection")
    return out.select(
        "type_a", "type_b", "intersection", union.alias("union_cells"),
        F.when(union > 0, F.lit(100.0) * F.col("intersection") / union).alias("jaccard"),
    )


def quake_radius_pairs(spark: SparkSession, root: str, max_km: float = PAIR_RADIUS_KM) -> DataFrame:
    """Every unordered pair of events within ``max_km`` great-circle kilometres, boundary included."""
    pairs = radius_pairs(quake_events(spark, root), "event_id", "latitude", "longitude", max_km)
    return pairs.filter(F.col("left_id") < F.col("right_id")).select(
        F.col("left_id").alias("event_a"), F.col("right_id").alias("event_b"), "distance_km"
    )


def quake_depth_bands(spark: SparkSession, root: str) -> DataFrame:
    """Events per right-closed depth band, every band present."""
    ev = quake_events(spark, root)
    band = None
    for label, upper in DEPTH_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            cond = F.col("depth_km") <= upper
            band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counts = ev.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("_n"))
    total = ev.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    names = spark.createDataFrame([(b,) for b, _ in DEPTH_BANDS], "band string").withColumn("_one", F.lit(1))
    return names.join(F.broadcast(total), "_one").join(counts, "band", "left").select(
        "band", F.coalesce("_n", F.lit(0)).alias("events"), F.try_divide(F.coalesce("_n", F.lit(0)), F.col("_total")).cast("double").alias("share")
    )


def quake_energy_release(spark: SparkSession, root: str) -> DataFrame:
    """Seismic energy per UTC date from magnitudes: sum of 10^(1.5 m + 4.8) joules."""
    ev = quake_events(spark, root)
    per = ev.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.pow(F.lit(10.0), F.lit(1.5) * F.col("mag") + F.lit(4.8))).alias("energy_j"),
        F.max("mag").alias("max_mag"),
    )
    return per.select("day", "events", "energy_j", F.log10("energy_j").alias("log10_energy"), "max_mag")


def recent_quakes(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Current events within ``days`` up to the newest event time."""
    ev = quake_events(spark, root)
    latest = ev.agg(F.max("time").alias("_latest")).withColumn("_one", F.lit(1))
    ev = ev.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one")
    return ev.filter(F.col("time") > F.col("_latest") - F.make_interval(days=F.lit(days))).drop("_one", "_latest")


def earthquake_explorer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current events, recent window, summaries, tail slope, anomalies and clusters; return recent events."""
    layers = {
        "events": quake_events(spark, root),
        "recent_events": recent_quakes(spark, root),
        "recent_summary": quake_recent_summary(spark, root),
        "tail_slope": quake_tail_slope(spark, root),
        "exceedance": quake_exceedance_curve(spark, root),
        "daily_anomalies": quake_daily_anomalies(spark, root),
        "depth_bands": quake_depth_bands(spark, root),
        "energy": quake_energy_release(spark, root),
        "cluster_summary": quake_cluster_summary(spark, root),
        "cell_overlap": quake_cell_overlap(spark, root),
    }
    return publish(spark, layers, run_dir(spark, "earthquake_explorer"), "recent_events")


QUAKE_EVENTS_SQL = """
WITH c AS (
  SELECT event_id, arg_max(struct_pack(time_ms := time_ms, mag := mag, mag_type := mag_type, place := place,
           status := status, coordinates := coordinates), updated_ms) AS q, count(*) AS revisions
  FROM quakes GROUP BY event_id
)
SELECT event_id, make_timestamp(q.time_ms * 1000) AS time, q.mag, q.mag_type, q.coordinates[2] AS latitude,
       q.coordinates[1] AS longitude, q.coordinates[3] AS depth_km, q.place, q.status, CAST(revisions AS INTEGER) AS revisions
FROM c
WHERE len(q.coordinates) >= 3 AND coalesce(q.coordinates[2] BETWEEN -90 AND 90 AND q.coordinates[1] BETWEEN -180 AND 180
      AND q.coordinates[3] BETWEEN -5 AND 800, false) AND q.mag IS NOT NULL
"""
_EV = f"({QUAKE_EVENTS_SQL})"

QUAKE_RECENT_SUMMARY_SQL = f"""
WITH e AS {_EV}, t AS (SELECT max(time) AS t FROM e),
w AS (SELECT e.*, CASE WHEN time > t - INTERVAL 30 DAY AND time <= t THEN 'current'
                       WHEN time > t - INTERVAL 60 DAY AND time <= t - INTERVAL 30 DAY THEN 'previous' END AS "window"
      FROM e, t),
s AS (SELECT "window", count(*) AS events, avg(mag) AS mean_mag, max(mag) AS max_mag, median(depth_km) AS median_depth_km,
             count(*) FILTER (WHERE mag >= 4.5) AS strong, avg(CASE WHEN status = 'reviewed' THEN 1.0 ELSE 0.0 END) AS reviewed_share
      FROM w WHERE "window" IS NOT NULL GROUP BY "window")
SELECT n."window", coalesce(events, 0) AS events, mean_mag, max_mag, median_depth_km, strong, reviewed_share
FROM (VALUES ('current'), ('previous')) n("window") LEFT JOIN s USING ("window")
"""

QUAKE_TAIL_SLOPE_SQL = f"""
WITH e AS {_EV},
t AS (SELECT DISTINCT mag_type FROM e UNION SELECT 'all'),
a AS (SELECT mag_type, mag FROM e WHERE mag >= 2.5 UNION ALL SELECT 'all', mag FROM e WHERE mag >= 2.5),
s AS (SELECT mag_type, count(*) AS events, avg(mag) AS mean_mag FROM a GROUP BY 1)
SELECT t.mag_type, coalesce(events, 0) AS events, mean_mag,
       CASE WHEN events >= 20 AND mean_mag - 2.45 > 0 THEN log10(exp(1)) / (mean_mag - 2.45) END AS b_value
FROM t LEFT JOIN s USING (mag_type)
"""

QUAKE_EXCEEDANCE_SQL = f"""
WITH e AS {_EV}, m AS (SELECT greatest(2, CAST(ceil(max(mag) * 2) AS INTEGER)) AS top, count(*) AS n FROM e),
g AS (SELECT unnest(generate_series(2, top)) AS j, n FROM m)
SELECT j / 2.0 AS threshold, (SELECT count(*) FROM e WHERE mag >= j / 2.0) AS events,
       (SELECT count(*) FROM e WHERE mag >= j / 2.0) / n AS share FROM g
"""

QUAKE_DAILY_ANOMALIES_SQL = f"""
WITH e AS {_EV},
p AS (SELECT CAST(time AS DATE) AS day, count(*) AS events FROM e GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
c AS (SELECT d.day, coalesce(p.events, 0) AS events FROM d LEFT JOIN p USING (day)),
b AS (SELECT *, CASE WHEN count(events) OVER w >= 4 THEN quantile_cont(events, 0.5) OVER w END AS baseline
      FROM c WINDOW w AS (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
m AS (SELECT *, abs(events - baseline) AS dev FROM b),
k AS (SELECT *, CASE WHEN count(dev) OVER w >= 4 THEN quantile_cont(dev, 0.5) OVER w END AS mad
      FROM m WINDOW w AS (ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT day, events, CAST(baseline AS DOUBLE) AS baseline, CAST(mad AS DOUBLE) AS mad,
       CASE WHEN mad IS NULL OR mad = 0 THEN 0.0 ELSE (events - baseline) / (1.4826 * mad) END AS z,
       abs(CASE WHEN mad IS NULL OR mad = 0 THEN 0.0 ELSE (events - baseline) / (1.4826 * mad) END) >= 3 AS anomaly
FROM k
"""

QUAKE_CELL_OVERLAP_SQL = f"""
WITH e AS {_EV},
c AS (SELECT DISTINCT mag_type, floor(latitude) AS cy, floor(longitude) AS cx FROM e),
n AS (SELECT mag_type, count(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.mag_type AS type_a, b.mag_type AS type_b, a.n AS na, b.n AS nb FROM n a JOIN n b ON a.mag_type < b.mag_type),
s AS (SELECT a.mag_type AS type_a, b.mag_type AS type_b, count(*) AS i FROM c a JOIN c b USING (cy, cx)
      WHERE a.mag_type < b.mag_type GROUP BY 1, 2)
SELECT type_a, type_b, coalesce(i, 0) AS intersection, na + nb - coalesce(i, 0) AS union_cells,
       100.0 * coalesce(i, 0) / (na + nb - coalesce(i, 0)) AS jaccard
FROM p LEFT JOIN s USING (type_a, type_b)
"""

_HAVERSINE = """2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""
QUAKE_RADIUS_PAIRS_SQL = f"""
WITH e AS {_EV},
p AS (SELECT a.event_id AS event_a, b.event_id AS event_b, {_HAVERSINE} AS distance_km
      FROM e a JOIN e b ON a.event_id < b.event_id)
SELECT * FROM p WHERE distance_km <= 5
"""

QUAKE_DEPTH_BANDS_SQL = f"""
WITH e AS {_EV},
b AS (SELECT CASE WHEN depth_km <= 70 THEN 'shallow' WHEN depth_km <= 300 THEN 'intermediate' ELSE 'deep' END AS band FROM e),
c AS (SELECT band, count(*) AS n FROM b GROUP BY 1), t AS (SELECT count(*) AS total FROM e)
SELECT n.band, coalesce(c.n, 0) AS events, CASE WHEN total > 0 THEN coalesce(c.n, 0) / total END AS share
FROM (VALUES ('shallow'), ('intermediate'), ('deep')) n(band) LEFT JOIN c USING (band) CROSS JOIN t
"""

QUAKE_ENERGY_SQL = f"""
WITH e AS {_EV}
SELECT CAST(time AS DATE) AS day, count(*) AS events, sum(pow(10, 1.5 * mag + 4.8)) AS energy_j,
       log10(sum(pow(10, 1.5 * mag + 4.8))) AS log10_energy, max(mag) AS max_mag
FROM e GROUP BY 1
"""
