"""Exactly-once ingest of the page-view feed as a stream.

Each micro-batch keeps the first delivery per event key, drops keys already
accepted-or-rejected by an earlier batch (key state partitioned by event
month, so a batch reads only the months it touches), and writes its deliveries (accepted or
rejected, with reasons) and the new key state as partitions of its epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.functions.timeparse import compact_hour_stamp
from signalworks.plans.page_views import EVENT_KEY
from signalworks.session import run_dir
from signalworks.sources.tables import stream_table
from signalworks.streaming.epochs import read_before, read_log, write_epoch

STATE_SCHEMA = "project string, article string, access string, agent string, timestamp string, delivery_seq bigint, key_month string"
ACCEPTED_SCHEMA = (
    "delivery_seq bigint, batch_id int, project string, article string, access string, agent string, "
    "timestamp string, views bigint"
)
OUTPUT_COLS = ["delivery_seq", "batch_id", *EVENT_KEY, "views"]


def _reasons() -> F.Column:
    views = F.col("views")
    checks = [
        ("bad_granularity", F.col("granularity") == F.lit("daily")),
        ("bad_timestamp", compact_hour_stamp(F.col("timestamp")).isNotNull()),
        ("null_views", views.isNotNull()),
        ("negative_views", views.isNull() | (views >= 0)),
    ]
    return F.nullif(F.concat_ws("|", *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(n)) for n, ok in checks]), F.lit(""))


def ingest_batch(batch: DataFrame, epoch: int, base: str) -> None:
    """Validate one micro-batch and record it under ``base`` (idempotent per epoch)."""
    spark = batch.sparkSession
    in_order = Window.partitionBy(*EVENT_KEY).orderBy(F.asc_nulls_last("delivery_seq"))
    # Deliveries of a key come together once; the key state and the log are both written from there.
    d = batch.select(
        *OUTPUT_COLS,
        _reasons().alias("content_reasons"),
        F.when(F.col("delivery_seq").isNotNull(), F.substring("timestamp", 1, 6)).alias("key_month"),
        F.row_number().over(in_order).alias("number"),
        F.rank().over(in_order).alias("rank"),
    ).persist()
    try:
        sizes = d.groupBy("key_month").count().collect()
        rows, months = sum(r["count"] for r in sizes), [r["key_month"] for r in sizes]
        seen = read_before(spark, f"{base}/state", epoch, STATE_SCHEMA).filter(F.col("key_month").isin(months)).select(*EVENT_KEY)
        tagged = d.join(seen.distinct().withColumn("seen", F.lit(True)), EVENT_KEY, "left")
        new = tagged.filter((F.col("number") == 1) & F.col("seen").isNull())
        write_epoch(new.select(*EVENT_KEY, "delivery_seq", "key_month"), f"{base}/state", epoch, ["key_month"], rows)
        identified = F.concat("delivery_seq", *EVENT_KEY).isNotNull()
        is_first = (F.col("rank") == 1) & F.col("seen").isNull() & identified
        reason = F.when(~is_first, F.concat_ws("|", F.col("content_reasons"), F.lit("duplicate_event"))).otherwise(F.col("content_reasons"))
        outcome = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        judged = tagged.select(*OUTPUT_COLS, reason.alias("reasons"), outcome.alias("outcome"))
        write_epoch(judged, f"{base}/deliveries", epoch, ["outcome"], None)
    finally:
        d.unpersist()


def run_ingest(stream: DataFrame, base: str) -> None:
    """Process everything available on ``stream`` and stop; restarts resume from ``base``/checkpoint."""
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, epoch, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def accepted_events(spark: SparkSession, base: str) -> DataFrame:
    """Accepted first deliveries over all epochs so far."""
    log = read_log(spark, f"{base}/deliveries", ACCEPTED_SCHEMA + ", reasons string, outcome string")
    return log.filter(F.col("outcome") == "accepted").select(*OUTPUT_COLS)


def rejected_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine sink: every rejected delivery with its violated rules."""
    log = read_log(spark, f"{base}/deliveries", ACCEPTED_SCHEMA + ", reasons string, outcome string")
    return log.filter(F.col("outcome") == "rejected").select("delivery_seq", "batch_id", "reasons")


def page_view_stream_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the page-view table through the exactly-once ingest and return the accepted events."""
    base = base or run_dir(spark, "page_view_stream_ingest")
    run_ingest(stream_table(spark, root, "page_views"), base)
    return accepted_events(spark, base)


PAGE_VIEW_STREAM_INGEST_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY project, article, access, agent, "timestamp" ORDER BY delivery_seq) AS rn
           FROM page_views)
SELECT delivery_seq, batch_id, project, article, access, agent, "timestamp", views FROM d
WHERE rn = 1 AND granularity = 'daily' AND regexp_full_match("timestamp", '[0-9]{10}')
  AND try_strptime("timestamp", '%Y%m%d%H') IS NOT NULL AND views IS NOT NULL AND views >= 0
"""
