"""Day-ahead meter forecast: ordered intervals, skill over persistence, calibrated coverage."""

from pyspark.sql import functions as F

from signalworks.plans import meter_forecast as mf
from tests.oracle import data_root


def test_intervals_and_skill(spark, sf001):
    out = mf.meter_day_ahead_forecast(spark, sf001)
    assert out.count() > 0
    bad = out.filter((F.col("prediction") < 0) | (F.col("lower") > F.col("prediction")) | (F.col("upper") < F.col("prediction")))
    assert bad.count() == 0
    card = mf.forecast_scorecard(out).first()
    assert card["mae"] <= card["persistence_mae"], card


def test_coverage_on_longer_series(spark):
    card = mf.forecast_scorecard(mf.meter_day_ahead_forecast(spark, data_root("sf0.1"))).first()
    assert 0.70 <= card["coverage"] <= 0.90, card
    assert card["mae"] <= card["persistence_mae"], card


def test_lags_are_shifted_joins(spark):
    import datetime as dt
    hours = [dt.datetime(2025, 1, 1) + dt.timedelta(hours=h) for h in range(200)]
    series = spark.createDataFrame([(7, h, float(i)) for i, h in enumerate(hours)], "meter_id bigint, hour timestamp, load_kw double")
    row = series.select("meter_id", "hour").join(mf._shift(series, 24, "lag_24"), ["meter_id", "hour"]).join(
        mf._shift(series, -24, "ahead"), ["meter_id", "hour"]).filter(F.col("hour") == hours[100]).first()
    assert row["lag_24"] == 76.0 and row["ahead"] == 124.0
