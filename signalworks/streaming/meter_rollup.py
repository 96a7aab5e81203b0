"""Incremental hourly energy per meter over the meter readings read as a stream.

Each micro-batch keeps accepted readings, removes re-sent readings (within
the batch by smallest reading_id, across batches by a (meter, minute) key
state partitioned by day) and appends partial hourly sums for its epoch. The
hourly table is the sum of the partials, so an hour split across batches
gives the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.plans.meters import reading_ok
from signalworks.session import run_dir
from signalworks.sources.tables import stream_table
from signalworks.streaming.epochs import read_before, read_log, write_epoch

KEY_SCHEMA = "meter_id bigint, reading_ts timestamp, day date"
PARTIAL_SCHEMA = "meter_id bigint, hour timestamp, readings bigint, sum_kw double"


def rollup_batch(batch: DataFrame, epoch: int, base: str) -> None:
    spark = batch.sparkSession
    acc = batch.filter(reading_ok()).groupBy("meter_id", "reading_ts").agg(
        F.min_by("global_active_kw", F.col("reading_id")).alias("kw")
    ).withColumn("day", F.to_date("reading_ts")).persist()
    try:
        days = [r[0] for r in acc.select("day").distinct().collect()]
        seen = read_before(spark, f"{base}/keys", epoch, KEY_SCHEMA).filter(F.col("day").isin(days)).select("meter_id", "reading_ts")
        new = acc.join(seen, ["meter_id", "reading_ts"], "left_anti")
        write_epoch(new.select("meter_id", "reading_ts", "day"), f"{base}/keys", epoch, ["day"], acc.count())
        partial = new.groupBy("meter_id", F.date_trunc("hour", "reading_ts").alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("kw").alias("sum_kw")
        )
        write_epoch(partial, f"{base}/partials", epoch)
    finally:
        acc.unpersist()


def run_rollup(stream: DataFrame, base: str) -> None:
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: rollup_batch(df, epoch, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_energy(spark: SparkSession, base: str) -> DataFrame:
    parts = read_log(spark, f"{base}/partials", PARTIAL_SCHEMA)
    return parts.groupBy("meter_id", "hour").agg(F.sum("readings").alias("readings"), F.sum("sum_kw").alias("_kw")).select(
        "meter_id", "hour", "readings", (F.col("_kw") / F.col("readings")).alias("mean_kw"), (F.col("_kw") / 60.0).alias("energy_kwh")
    )


def meter_stream_hourly_rollup(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the meter readings through the incremental rollup and return the hourly table."""
    base = base or run_dir(spark, "meter_stream_hourly_rollup")
    run_rollup(stream_table(spark, root, "meter_minutes"), base)
    return hourly_energy(spark, base)


METER_STREAM_ROLLUP_SQL = """
WITH c AS (
  SELECT * FROM meter_minutes
  WHERE NOT (global_active_kw IS NULL OR isnan(global_active_kw) OR isinf(global_active_kw)
          OR global_reactive_kw IS NULL OR isnan(global_reactive_kw) OR isinf(global_reactive_kw)
          OR voltage_v IS NULL OR isnan(voltage_v) OR isinf(voltage_v) OR intensity_a IS NULL OR isnan(intensity_a) OR isinf(intensity_a)
          OR sub_kitchen_wh IS NULL OR isnan(sub_kitchen_wh) OR isinf(sub_kitchen_wh)
          OR sub_laundry_wh IS NULL OR isnan(sub_laundry_wh) OR isinf(sub_laundry_wh)
          OR sub_climate_wh IS NULL OR isnan(sub_climate_wh) OR isinf(sub_climate_wh))
    AND global_active_kw BETWEEN 0 AND 20 AND voltage_v BETWEEN 150 AND 300 AND intensity_a BETWEEN 0 AND 100
    AND sub_kitchen_wh >= 0 AND sub_laundry_wh >= 0 AND sub_climate_wh >= 0
), r AS (SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY reading_id) AS rn FROM c)
SELECT meter_id, date_trunc('hour', reading_ts AT TIME ZONE 'UTC') AS hour, count(*) AS readings,
       avg(global_active_kw) AS mean_kw, sum(global_active_kw) / 60.0 AS energy_kwh
FROM r WHERE rn = 1 GROUP BY 1, 2
"""
