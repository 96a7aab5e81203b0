"""Great-circle distance, radius joins and density clustering of points on a sphere.

Pairs are found by an equi-join on cells of a 3-D grid over unit vectors
(cell edge = the chord of the search radius), so each point meets only the
27 neighbouring cells. This is exact, and safe at the poles and across the
date line, where latitude/longitude boxes break.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.components import connected_components
from signalworks.operators.stored import stored

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cells(df: DataFrame, lat: str, lon: str, edge: float) -> DataFrame:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    x, y, z = F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)
    return df.withColumns({
        "_cx": F.floor(x / edge).cast("long"),
        "_cy": F.floor(y / edge).cast("long"),
        "_cz": F.floor(z / edge).cast("long"),
    })


def radius_pairs(df: DataFrame, id_col: str, lat: str, lon: str, max_km: float, include_self: bool = False) -> DataFrame:
    """Ordered pairs (left id, right id, distance_km) of points within ``max_km``, boundary included.

    Each pair appears in both orders; ``include_self`` adds (p, p, 0).
    """
    chord = 2 * math.sin(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    edge = max(chord, 1e-9) * (1 + 1e-9)
    pts = _cells(df.select(id_col, lat, lon), lat, lon, edge)
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ])
    probe = pts.select(
        F.col(id_col).alias("_a"), F.col(lat).alias("_alat"), F.col(lon).alias("_alon"), "_cx", "_cy", "_cz",
        F.explode(offsets).alias("_o"),
    ).select(
        "_a", "_alat", "_alon",
        (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
        (F.col("_cz") + F.col("_o.dz")).alias("_cz"),
    )
    build = pts.select(F.col(id_col).alias("_b"), F.col(lat).alias("_blat"), F.col(lon).alias("_blon"), "_cx", "_cy", "_cz")
    # Spark's size estimate leaves out that each point is repeated for 27 cells, and would broadcast them all.
    pairs = probe.join(build.hint("merge"), ["_cx", "_cy", "_cz"])
    if not include_self:
        pairs = pairs.filter(F.col("_a") != F.col("_b"))
    dist = haversine_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
    return pairs.select(F.col("_a").alias("left_id"), F.col("_b").alias("right_id"), dist.alias("distance_km")).filter(
        F.col("distance_km") <= max_km
    )


def _near_cells(cells: DataFrame, reach: int = 2) -> DataFrame:
    """The table once for every cell at most ``reach`` steps from ``cell`` on each axis, named ``near``."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    out = cells
    for axis in "xyz":
        out = out.withColumn(f"_{axis}", F.explode(steps))
    near = F.struct(*[(F.col(f"cell.{axis}") + F.col(f"_{axis}")).alias(axis) for axis in "xyz"])
    return out.withColumn("near", near).drop("_x", "_y", "_z")


def _boxes(points: DataFrame, size: float) -> DataFrame:
    """One row per occupied box of edge ``size`` within each cell, with its first and last point."""
    box = F.struct(*[F.floor(F.col(f"at.{axis}") / size).cast("long").alias(axis) for axis in "xyz"])
    spot = F.struct("lat", "lon")
    return points.groupBy("cell", box.alias("box")).agg(F.min(spot).alias("first"), F.max(spot).alias("last")).withColumn(
        "parent", F.struct(*[F.shiftright(f"box.{axis}", 1).alias(axis) for axis in "xyz"])
    )


def _linked_cells(spark: SparkSession, points: DataFrame, pairs: DataFrame, edge: float, chord: float, max_km: float) -> DataFrame:
    """Those pairs of cells (a, b) that hold two points, one in each, at most ``max_km`` apart.

    Both cells are halved on each axis again and again. One pair of box
    representatives close enough settles a pair of cells; boxes too far apart are
    left out. Only boxes about ``max_km`` apart go on, so crowded cells
    never meet point by point.
    """
    open_pairs = pairs.select("a", "b", F.col("a").alias("box_a"), F.col("b").alias("box_b"))
    links = None
    while True:
        edge /= 2
        boxes = stored(spark, _boxes(points, edge), "boxes")
        sides = [boxes.select(
            F.col("cell").alias(s), F.col("parent").alias(f"box_{s}"), F.col("box").alias(f"half_{s}"),
            F.col("first").alias(f"first_{s}"), (F.col("first") == F.col("last")).alias(f"single_{s}"),
        ) for s in "ab"]
        km = haversine_km(F.col("first_a.lat"), F.col("first_a.lon"), F.col("first_b.lat"), F.col("first_b.lon"))
        met = stored(spark, open_pairs.join(sides[0], ["a", "box_a"]).join(sides[1], ["b", "box_b"]).withColumn("close", km <= max_km), "box-pairs")
        found = met.where("close").select("a", "b").distinct()
        links = found if links is None else links.unionByName(found)
        gaps = [F.greatest(F.abs(F.col(f"half_a.{x}") - F.col(f"half_b.{x}")) - 1, F.lit(0)) * edge for x in "xyz"]
        undecided = (F.sqrt(sum(g * g for g in gaps)) <= chord * (1 + 1e-9)) & ~(F.col("single_a") & F.col("single_b"))
        open_pairs = stored(spark, met.where(undecided).join(found, ["a", "b"], "left_anti").select(
            "a", "b", F.col("half_a").alias("box_a"), F.col("half_b").alias("box_b")), "open-pairs")
        if open_pairs.isEmpty():
            return links


def dbscan(df: DataFrame, id_col: str, lat: str, lon: str, radius_km: float, min_points: int) -> DataFrame:
    """Haversine DBSCAN: (id, cluster_id, is_core); noise is -1.

    Neighbour counts include the point itself. Core points within the radius
    are linked; a border point joins its nearest core's cluster (ties: the
    smaller core id). Clusters are numbered by size descending, ties by the
    smallest member id.

    Points fall into cells so small that all points of one are neighbours. A cell with
    ``min_points`` points holds core points only, which form one node of the link
    table; only points of emptier cells are compared one by one. The work
    grows with the number of points, however crowded a place is.
    """
    spark = df.sparkSession
    chord = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    edge = max(chord, 1e-9) / math.sqrt(3) * (1 - 1e-9)
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    at = F.struct((F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z"))
    cell = F.struct(*[F.floor(F.col(f"at.{axis}") / edge).cast("long").alias(axis) for axis in "xyz"])
    placed = df.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), at.alias("at")).withColumn("cell", cell)
    crowded = placed.groupBy("cell").agg((F.count("*") >= min_points).alias("crowded"))
    points = stored(spark, placed.join(crowded, "cell"), "points")

    others = points.select(F.col("cell").alias("near"), F.col("id").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    pairs = stored(spark, _near_cells(points.where("NOT crowded").select("id", "lat", "lon", "cell")).join(others.hint("merge"), "near").select(
        "id", "cell", "other", F.col("near").alias("other_cell"), km.alias("km")).where(F.col("km") <= radius_km), "pairs")
    degree = pairs.groupBy("id").agg(F.count("*").alias("degree"))
    status = stored(spark, points.join(degree, "id", "left").select(
        "id", "lat", "lon", "at", "cell", "crowded", (F.col("crowded") | (F.coalesce("degree", F.lit(0)) >= min_points)).alias("is_core")), "status")

    to_core = pairs.join(status.where("is_core").select(F.col("id").alias("other")), "other", "left_semi")
    own = status.select("id", "is_core")
    dense = status.where("crowded")
    dense_cells = dense.select("cell").distinct()
    touching = _near_cells(dense_cells).join(dense_cells.select(F.col("cell").alias("near")).hint("merge"), "near").where("cell < near")
    links = (
        _linked_cells(spark, dense.select("cell", "at", "lat", "lon"), touching.select(F.col("cell").alias("a"), F.col("near").alias("b")), edge, chord, radius_km)
        .unionByName(to_core.join(own.where("is_core"), "id", "left_semi").select(F.col("cell").alias("a"), F.col("other_cell").alias("b")))
        .unionByName(status.where("is_core").select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct())
    )
    groups = connected_components(spark, links).select(F.col("node").alias("cell"), "component")
    nearest = to_core.join(own.where("NOT is_core"), "id", "left_semi").groupBy("id").agg(F.min_by("other_cell", F.struct("km", "other")).alias("core_cell"))
    homes = status.join(nearest, "id", "left").select("id", "is_core", F.when(F.col("is_core"), F.col("cell")).otherwise(F.col("core_cell")).alias("cell"))
    labelled = stored(spark, homes.join(groups, "cell", "left").select("id", "is_core", "component"), "labels")
    sizes = labelled.where("component IS NOT NULL").groupBy("component").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    numbered = sizes.select("component", (F.row_number().over(Window.orderBy(F.col("size").desc(), "first")) - 1).alias("cluster_id"))
    return labelled.join(numbered, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("cluster_id", F.lit(-1)).cast("int").alias("cluster_id"), "is_core"
    )
