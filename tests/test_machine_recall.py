from collections import Counter

from pyspark.sql import functions as F

from signalworks.operators import publish as layers
from signalworks.plans import machine_cycles as mc
from signalworks.plans import recall_notices as rn


def published(monkeypatch, module):
    """Remember the folder a job publishes to, so that its reports can be read."""
    seen = {}

    def keep(spark, name):
        seen["path"] = real(spark, name)
        return seen["path"]

    real = module.run_dir
    monkeypatch.setattr(module, "run_dir", keep)
    return seen


def test_failures_are_ranked_above_chance_at_least_cost(spark, sf001, monkeypatch):
    seen = published(monkeypatch, mc)
    scored = mc.machine_failure_prediction(spark, sf001)
    reasons = mc.checked_cycles(spark, sf001).groupBy(F.col("reason").isNull().alias("valid")).count().collect()
    assert scored.count() == {r["valid"]: r["count"] for r in reasons}[True]
    assert scored.where("p_failure < 0 OR p_failure > 1 OR p_failure IS NULL").count() == 0
    read = lambda name: layers.read_layer(spark, f"{seen['path']}/{name}")
    quality = read("test_quality").first()
    assert quality["auc"] > 0.6 and quality["average_precision"] > quality["prevalence"]
    costs = {r["threshold"]: r["cost"] for r in read("threshold_costs").collect()}
    chosen = read("threshold").first()["threshold"]
    assert costs[chosen] == min(costs.values())
    assert {r["feature"] for r in read("importance").collect()} == set(mc.FEATURES)


def test_cycle_rules_name_the_first_fault(spark, tmp_path):
    good = (1, 1, " l", 300.0, 310.0, 1500.0, 40.0, 10.0, 0)
    rows = [good, (2, *good[1:]), (3, 2, "X", *good[3:]), (4, 3, "M", None, *good[4:]), (5, 4, "M", 300.0, 310.0, 0.0, 400.0, 1.0, 0), (6, None, *good[2:])]
    schema = "delivery_no long, cycle_id long, product_type string, air_temperature_k double, process_temperature_k double, " \
        "rotational_speed_rpm double, torque_nm double, tool_wear_min double, machine_failure long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/machine_cycles.parquet")
    got = {r["delivery_no"]: r["reason"] for r in mc.checked_cycles(spark, str(tmp_path)).collect()}
    assert got == {1: None, 2: "repeated_cycle", 3: "product_type", 4: "air_temperature_k", 5: "rotational_speed_rpm", 6: "missing_cycle"}


def test_recall_classes_beat_the_commonest_class(spark, sf001, monkeypatch):
    seen = published(monkeypatch, rn)
    routed = rn.product_recall_classification(spark, sf001).collect()
    test = [r for r in routed if r["split"] == "test"]
    accuracy = sum(r["recall_class"] == r["predicted_class"] for r in test) / len(test)
    assert accuracy > Counter(r["recall_class"] for r in test).most_common(1)[0][1] / len(test)
    accept = layers.read_layer(spark, f"{seen['path']}/temperature").first()["accepted_from"]
    assert all((r["decision"] == "accept") == (r["confidence"] >= accept) for r in routed)
    quarantine = layers.read_layer(spark, f"{seen['path']}/quarantine").count()
    assert quarantine + len(routed) == spark.read.parquet(f"{sf001}/recall_notices.parquet").count()


def test_notice_rules_name_every_fault(spark, tmp_path):
    # Made-up notices for this test.
    rows = [
        (1, "food", "R-1", "20250102", " class ii ", "Firm", "canned  tomatoes", "metal pieces were found"),
        (2, "food", "R-1", "20251302", "CLASS I", "Firm", "soup", "metal pieces were found"),
        (3, None, None, None, None, None, None, None),
    ]
    schema = "notice_no long, domain string, recall_number string, report_date string, classification string, " \
        "recalling_firm string, product_description string, reason_for_recall string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/recall_notices.parquet")
    got = {r["notice_no"]: (r["recall_class"], r["reasons"]) for r in rn.checked_notices(spark, str(tmp_path)).collect()}
    assert got[1] == ("Class II", None)
    assert got[2] == ("Class I", "repeated_number|report_date|short_product")
    assert got[3] == (None, "missing_number|domain|class|report_date|short_product|short_reason")
