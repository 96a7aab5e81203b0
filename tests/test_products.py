"""Composite products publish every layer below the shared folder and return their main table."""

import glob
import os

import pytest

from signalworks.plans import collisions, flight_model, message_model, quakes
from signalworks.session import shared_dir

PRODUCTS = [
    (message_model.message_triage_product, "message_triage_product", {"quarantine", "redacted", "leakage_audit", "scored", "thresholds", "test_quality", "shape_drift"}),
    (flight_model.flight_delay_product, "flight_delay_product", {"scored", "test_quality", "top_decile", "feature_psi"}),
    (quakes.earthquake_explorer, "earthquake_explorer", {"events", "recent_events", "recent_summary", "tail_slope", "exceedance",
                                                         "daily_anomalies", "depth_bands", "energy", "cluster_summary", "cell_overlap"}),
    (collisions.collision_explorer, "collision_explorer", {"recent", "summary", "hotspots", "hourly_profile", "factor_rates", "period_comparison"}),
]


@pytest.mark.parametrize("job,name,layers", PRODUCTS, ids=[p[1] for p in PRODUCTS])
def test_product_writes_layers(spark, sf001, job, name, layers):
    out = job(spark, sf001)
    assert out.count() > 0
    runs = glob.glob(os.path.join(shared_dir(spark), "signalworks", name, "*"))
    newest = max(runs, key=os.path.getmtime)
    assert layers <= set(os.listdir(newest))


def test_recent_quakes_lie_in_window(spark, sf001):
    from pyspark.sql import functions as F
    ev = quakes.quake_events(spark, sf001)
    latest = ev.agg(F.max("time")).first()[0]
    recent = quakes.recent_quakes(spark, sf001)
    lo = recent.agg(F.min("time")).first()[0]
    assert (latest - lo).days < quakes.WINDOW_DAYS
    assert recent.count() == ev.filter(F.col("time") > F.lit(latest) - F.expr(f"INTERVAL {quakes.WINDOW_DAYS} DAYS")).count()
