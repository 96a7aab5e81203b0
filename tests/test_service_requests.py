import pytest
from pyspark.sql import functions as F

from signalworks.plans import service_requests as sr
from tests.oracle import assert_matches

CASES = [
    (sr.service_request_table, sr.SERVICE_REQUEST_PRODUCT_SQL),
    (sr.service_request_stable_sample, sr.SERVICE_REQUEST_STABLE_SAMPLE_SQL),
    (sr.service_request_mature_cohort, sr.SERVICE_REQUEST_MATURE_COHORT_SQL),
    (sr.service_request_survival_curve, sr.SERVICE_REQUEST_SURVIVAL_SQL),
    (sr.service_request_median_resolution, sr.SERVICE_REQUEST_MEDIAN_RESOLUTION_SQL),
    (sr.service_request_backoff_baseline, sr.SERVICE_REQUEST_BACKOFF_SQL),
    (sr.service_request_category_drift, sr.SERVICE_REQUEST_CATEGORY_DRIFT_SQL),
    (sr.service_request_field_coverage, sr.SERVICE_REQUEST_FIELD_COVERAGE_SQL),
    (sr.service_request_calendar_features, sr.SERVICE_REQUEST_CALENDAR_SQL),
    (sr.service_request_weekly_flow, sr.SERVICE_REQUEST_WEEKLY_FLOW_SQL),
    (sr.service_request_backlog_queue, sr.SERVICE_REQUEST_BACKLOG_SQL),
    (sr.service_request_complaint_share, sr.SERVICE_REQUEST_COMPLAINT_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert assert_matches(job(spark, root), sql, root) > 0


def test_survival_known_answer(spark):
    from signalworks.operators.survival import kaplan_meier, survival_quantile
    df = spark.createDataFrame([("a", 2.0, True), ("a", 4.0, True), ("a", 4.0, False), ("a", 10.0, False)],
                               "g string, d double, o boolean")
    curve = kaplan_meier(df, ["g"], "d", "o")
    pts = {r["t"]: r["survival_pct"] for r in curve.collect()}
    assert pts[0.0] == 100.0 and abs(pts[4.0] - 50.0) < 1e-9
    assert survival_quantile(curve, ["g"], "t").first()["median"] == 4.0


def test_product_publishes(spark, odd, tmp_path):
    paths = sr.publish_service_requests(spark, odd, str(tmp_path / "run"))
    r = spark.read.parquet(paths["reconciliation"]).first()
    assert r["input_rows"] == r["current"] + r["superseded"]
    assert_matches(spark.read.parquet(paths["silver"]), sr.SERVICE_REQUEST_PRODUCT_SQL, odd)


@pytest.mark.parametrize("fault,check", [
    (lambda rows: rows.withColumn("duration_hours", F.lit(5000.0)), "duration_domain"),
    (lambda rows: rows.where("agency < 'D'"), "reconciled"),
])
def test_silver_that_fails_a_gate_is_withheld(spark, odd, tmp_path, monkeypatch, fault, check):
    whole = sr.service_request_table
    monkeypatch.setattr(sr, "service_request_table", lambda *given: fault(whole(*given)))
    paths = sr.publish_service_requests(spark, odd, str(tmp_path / "run"))
    assert "silver" not in paths and not (tmp_path / "run" / "silver").exists()
    assert [row.check_name for row in spark.read.parquet(paths["gates"]).where("NOT passed").collect()] == [check]
