import pytest

from signalworks.plans import page_views as pv
from tests.oracle import assert_matches

CASES = [
    (pv.page_view_quarantine, pv.PAGE_VIEW_QUARANTINE_SQL),
    (pv.page_view_daily, pv.PAGE_VIEW_DAILY_SQL),
    (pv.page_view_watermark_audit, pv.PAGE_VIEW_WATERMARK_SQL),
    (pv.page_view_arrival_lateness, pv.PAGE_VIEW_LATENESS_SQL),
    (pv.page_view_batch_ledger, pv.PAGE_VIEW_LEDGER_SQL),
    (pv.page_view_top_articles, pv.PAGE_VIEW_TOP_ARTICLES_SQL),
    (pv.page_view_access_share, pv.PAGE_VIEW_ACCESS_SHARE_SQL),
    (pv.page_view_lag_features, pv.PAGE_VIEW_LAG_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert assert_matches(job(spark, root), sql, root) > 0


def test_product_publishes_and_reconciles(spark, odd, tmp_path):
    paths = pv.publish_page_view_product(spark, odd, str(tmp_path / "run"))
    assert "silver" in paths
    recon = {r["disposition"]: r["rows"] for r in spark.read.parquet(paths["reconciliation"]).collect()}
    assert sum(recon.values()) == spark.read.parquet(f"{odd}/page_views.parquet").count()
    assert_matches(spark.read.parquet(paths["silver"]), pv.PAGE_VIEW_DAILY_SQL, odd)


def test_stamps_of_one_day_stay_apart(spark, tmp_path):
    """Two hours of one day are two events; their lags use the day's sum."""
    columns = "delivery_seq long, batch_id int, received_at timestamp, project string, article string, granularity string, timestamp string, access string, agent string, views long"
    stamps = [f"202501{day:02}00" for day in range(1, 17)] + ["2025011512"]
    rows = [(at, 1, None, "p", "a", "daily", stamp, "web", "user", 10 + at) for at, stamp in enumerate(stamps)]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "page_views.parquet"))
    daily = pv.page_view_daily(spark, str(tmp_path))
    assert {row.timestamp for row in daily.where("day = '2025-01-15'").collect()} == {"2025011500", "2025011512"}
    lags = pv.page_view_lag_features(spark, str(tmp_path)).collect()
    assert sorted((row.day.day, row.views, row.lag_1) for row in lags) == [(15, 24 + 26, 23), (16, 25, 50)]


def test_silver_that_lost_an_event_is_withheld(spark, odd, tmp_path, monkeypatch):
    whole = pv.page_view_daily
    monkeypatch.setattr(pv, "page_view_daily", lambda *given: whole(*given).where("day <> '2025-01-05'"))
    paths = pv.publish_page_view_product(spark, odd, str(tmp_path / "run"))
    assert "silver" not in paths and not (tmp_path / "run" / "silver").exists()
    assert [row.check_name for row in spark.read.parquet(paths["gates"]).where("NOT passed").collect()] == ["reconciled"]


def test_ledger_does_not_join_deliveries_with_each_other(spark, sf001):
    from signalworks.plans.page_views import page_view_batch_ledger

    plan = page_view_batch_ledger(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "delivery_seq" in line]


def test_product_brings_deliveries_of_a_key_together_once(spark, odd, tmp_path, monkeypatch):
    """The published table comes from the stored ranks, whose rows it filters without a shuffle."""
    plans, publish = [], pv.publish_passed
    monkeypatch.setattr(pv, "publish_passed", lambda spark, daily, *more: plans.append(daily._jdf.queryExecution().optimizedPlan().toString()) or publish(spark, daily, *more))
    assert "silver" in pv.publish_page_view_product(spark, odd, str(tmp_path / "run"))
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Window" not in plans[0]
