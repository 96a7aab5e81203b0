"""Quake jobs against DuckDB SQL, and DBSCAN against a brute-force Python version."""

import math

import pytest

from signalworks.plans import quakes as qk
from tests.oracle import assert_matches

CASES = [
    (qk.quake_events, qk.QUAKE_EVENTS_SQL),
    (qk.quake_recent_summary, qk.QUAKE_RECENT_SUMMARY_SQL),
    (qk.quake_tail_slope, qk.QUAKE_TAIL_SLOPE_SQL),
    (qk.quake_exceedance_curve, qk.QUAKE_EXCEEDANCE_SQL),
    (qk.quake_daily_anomalies, qk.QUAKE_DAILY_ANOMALIES_SQL),
    (qk.quake_cell_overlap, qk.QUAKE_CELL_OVERLAP_SQL),
    (qk.quake_radius_pairs, qk.QUAKE_RADIUS_PAIRS_SQL),
    (qk.quake_depth_bands, qk.QUAKE_DEPTH_BANDS_SQL),
    (qk.quake_energy_release, qk.QUAKE_ENERGY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert assert_matches(job(spark, root), sql, root) > 0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, x)))


def _dbscan(points, radius, min_pts):
    ids = sorted(points)
    nb = {i: [j for j in ids if _hav(points[i], points[j]) <= radius] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_pts}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        stack, comp = [c], []
        label[c] = c
        while stack:
            v = stack.pop()
            comp.append(v)
            for u in nb[v]:
                if u in core and u not in label:
                    label[u] = c
                    stack.append(u)
    out = {}
    for i in ids:
        if i in core:
            out[i] = label[i]
        else:
            near = [(_hav(points[i], points[j]), j) for j in nb[i] if j in core]
            out[i] = label[min(near)[1]] if near else None
    groups = {}
    for i, lab in out.items():
        if lab is not None:
            groups.setdefault(lab, []).append(i)
    order = sorted(groups, key=lambda g: (-len(groups[g]), min(groups[g])))
    number = {g: n for n, g in enumerate(order)}
    return {i: (number[lab] if lab is not None else -1, i in core) for i, lab in out.items()}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_dbscan_matches_brute_force(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    ev = {r["event_id"]: (r["latitude"], r["longitude"]) for r in qk.quake_events(spark, root).collect()}
    want = _dbscan(ev, 50.0, 5)
    got = {r["event_id"]: (r["cluster_id"], r["is_core"]) for r in qk.quake_dbscan_clusters(spark, root).collect()}
    assert got == want


def test_dbscan_known_answer(spark):
    from signalworks.operators.geo import dbscan
    rows = [(f"a{i}", 51.50 + 0.0002 * i, -0.10) for i in range(3)] + [(f"b{i}", 51.53 + 0.0002 * i, -0.15) for i in range(3)]
    df = spark.createDataFrame(rows, "id string, lat double, lon double")
    out = {r["id"]: r["cluster_id"] for r in dbscan(df, "id", "lat", "lon", 0.2, 3).collect()}
    assert len(set(out.values())) == 2 and -1 not in out.values()


def test_radius_pairs_across_date_line_and_pole(spark):
    from signalworks.operators.geo import radius_pairs
    rows = [("e", 10.0, 179.99), ("w", 10.0, -179.99), ("n1", 89.999, 0.0), ("n2", 89.999, 180.0)]
    df = spark.createDataFrame(rows, "id string, lat double, lon double")
    got = {(r["left_id"], r["right_id"]) for r in radius_pairs(df, "id", "lat", "lon", 5.0).collect()}
    assert ("e", "w") in got and ("n1", "n2") in got


def test_cluster_summary_matches_members(spark, sf001):
    summary = qk.quake_cluster_summary(spark, sf001).collect()
    labels = qk.quake_dbscan_clusters(spark, sf001).filter("cluster_id >= 0").groupBy("cluster_id").count().collect()
    assert {r["cluster_id"]: r["events"] for r in summary} == {r["cluster_id"]: r["count"] for r in labels}


def test_dbscan_matches_brute_force_on_crowded_neighbours(spark):
    """Two crowded spots just within and just beyond the radius of a third, with copies and strays between them."""
    import random

    from signalworks.operators.geo import dbscan

    rng = random.Random(4)
    rows = []
    for lat, lon in [(0.0, 0.0), (0.0, 0.44), (0.0, 0.91), (60.0, 179.99), (60.0, -179.95)]:
        rows += [(lat + rng.gauss(0, 0.004), lon + rng.gauss(0, 0.004)) for _ in range(40)] + [(lat, lon)] * 10
    rows += [(rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 2.5)) for _ in range(80)]
    points = [(f"p{i:03d}", la, lo) for i, (la, lo) in enumerate(rows)]
    df = spark.createDataFrame(points, "id string, lat double, lon double")
    got = {r["id"]: (r["cluster_id"], r["is_core"]) for r in dbscan(df, "id", "lat", "lon", 50.0, 5).collect()}
    assert got == _dbscan({i: (la, lo) for i, la, lo in points}, 50.0, 5)


def test_radius_pairs_do_not_broadcast_the_points(spark, sf001):
    plan = qk.quake_radius_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
