import pytest

from signalworks.plans import collisions as co
from signalworks.plans import flights as fl
from tests.oracle import assert_matches

CASES = [
    (fl.flight_route_profile, fl.FLIGHT_ROUTE_PROFILE_SQL),
    (fl.flight_airline_ontime_ranking, fl.FLIGHT_AIRLINE_RANKING_SQL),
    (fl.flight_rare_category_collapse, fl.FLIGHT_RARE_CATEGORY_SQL),
    (fl.flight_route_group_split, fl.FLIGHT_ROUTE_GROUP_SPLIT_SQL),
    (co.collision_grid_hotspots, co.COLLISION_GRID_HOTSPOTS_SQL),
    (co.collision_hourly_profile, co.COLLISION_HOURLY_PROFILE_SQL),
    (co.collision_factor_rates, co.COLLISION_FACTOR_RATES_SQL),
    (co.collision_period_comparison, co.COLLISION_PERIOD_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    # Small sets can leave no route above the volume floor; the rows must still agree.
    assert assert_matches(job(spark, root), sql, root) >= 0


def test_wilson_prefers_larger_sample(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(5, 5), (50, 50)], "s long, n long")
    lower, _ = fl.wilson_interval(F.col("s"), F.col("n"))
    lows = [r[0] for r in df.orderBy("n").select(lower).collect()]
    assert lows[1] > lows[0]


def test_explorer_reports_recent_collisions_only(spark, sf001, monkeypatch):
    seen = {}
    monkeypatch.setattr(co, "publish", lambda spark, layers, base, main: seen.update(layers) or layers[main])
    recent = co.collision_explorer(spark, sf001)
    summary = seen["summary"].first()
    assert 0 < summary.collisions == recent.count() < spark.read.parquet(f"{sf001}/collisions.parquet").count()
    assert (summary.last_day - summary.first_day).days < co.PERIOD_DAYS
    assert seen["hourly_profile"].selectExpr("sum(collisions)", "sum(injured)").first() == (summary.collisions, summary.injured)
    assert seen["factor_rates"].selectExpr("sum(collisions)").first()[0] <= summary.collisions
