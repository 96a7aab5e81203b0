import pytest


def test_drift_flags_a_shift(spark):
    rows = [(float(i % 50), i < 500) for i in range(1000)]
    rows += [(float(i % 50) + 30.0, False) for i in range(500)]
    from pyspark.sql import functions as F
    from signalworks.operators.drift import numeric_psi
    df = spark.createDataFrame(rows, "x double, ref boolean")
    out = numeric_psi(df, ["x"], F.col("ref")).first()
    assert out["psi"] >= 0.25 and out["status"] == "high"
