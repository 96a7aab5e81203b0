"""Page-view feed: delivery contract, replays, event-time lateness and the daily product.

A delivery is one row of ``page_views``. The event key is (project, article,
access, agent, timestamp) compared exactly as stored; the first delivery of a
key (smallest ``delivery_seq``) is the event and every later one is a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.functions.timeparse import compact_hour_stamp, hours_between
from signalworks.operators.contracts import all_failed_rules
from signalworks.operators.ordering import ordered_digest, prior_running_max
from signalworks.operators.publish import publish_passed, write_layers
from signalworks.operators.stored import stored
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

EVENT_KEY = ["project", "article", "access", "agent", "timestamp"]
SERIES_KEY = ["project", "article", "access", "agent"]
WATERMARK_DELAY = "INTERVAL 2 DAYS"
LATE_AFTER_HOURS = 48.0

# Contract rules for a delivery, in reporting order.
RULE_NAMES = ["bad_granularity", "bad_timestamp", "null_views", "negative_views", "duplicate_event"]


def _content_rules():
    views = F.col("views")
    return [
        ("bad_granularity", F.col("granularity") == F.lit("daily")),
        ("bad_timestamp", F.col("event_time").isNotNull()),
        ("null_views", views.isNotNull()),
        ("negative_views", views.isNull() | (views >= 0)),
    ]


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries with the parsed event time and content validity."""
    pv = read_table(spark, root, "page_views").withColumn("event_time", compact_hour_stamp(F.col("timestamp")))
    content_ok = None
    for _, ok in _content_rules():
        term = F.coalesce(ok, F.lit(False))
        content_ok = term if content_ok is None else content_ok & term
    return pv.withColumn("content_ok", content_ok)


def ranked_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with all violated rules, ``delivery_rank`` (1 = first delivery of its key) and ``batch_rank`` (the same within its batch)."""
    d = deliveries(spark, root).withColumns({
        "delivery_rank": F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy("delivery_seq")),
        "batch_rank": F.row_number().over(Window.partitionBy(*EVENT_KEY, "batch_id").orderBy("delivery_seq")),
    })
    rules = _content_rules() + [("duplicate_event", F.col("delivery_rank") == 1)]
    return d.withColumn("reasons", all_failed_rules(rules))


def page_view_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery that breaks the feed contract, with all violated rules in rule order."""
    return _quarantined(ranked_deliveries(spark, root))


def _quarantined(ranked: DataFrame) -> DataFrame:
    return ranked.filter(F.col("reasons").isNotNull()).select("delivery_seq", "batch_id", "reasons")


def page_view_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event key: its first delivery and the number of deliveries.

    A single aggregation (``min_by`` with map-side partial aggregation)
    instead of a sort-based window.
    """
    first = F.min_by(F.struct("content_ok", "views", "event_time", "delivery_seq", "batch_id"), F.col("delivery_seq"))
    return (
        deliveries(spark, root)
        .groupBy(*EVENT_KEY)
        .agg(first.alias("first"), F.count(F.lit(1)).cast("int").alias("deliveries"))
    )


def page_view_daily(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """Daily product: one row per event key whose first delivery is valid; stamps of one day that differ in the hour stay apart.

    ``events`` are the rows of ``page_view_events`` where they are known already.
    """
    return (
        (events if events is not None else page_view_events(spark, root))
        .filter(F.col("first.content_ok"))
        .select(
            *EVENT_KEY,
            F.to_date(F.col("first.event_time")).alias("day"),
            F.col("first.views").alias("views"),
            "deliveries",
        )
    )


def _with_lateness(d: DataFrame) -> DataFrame:
    """Add ``watermark_before`` and ``is_late``; the running maximum runs over a table with one row per batch."""
    order = Window.orderBy("batch_id")
    marks = (
        d.groupBy("batch_id")
        .agg(F.max("event_time").alias("batch_max"))
        .withColumn("watermark", F.max("batch_max").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.expr(WATERMARK_DELAY))
        .select("batch_id", F.lag("watermark").over(order).alias("watermark_before"))
    )
    return d.join(F.broadcast(marks), "batch_id", "left").withColumn("is_late", F.coalesce(F.col("event_time") < F.col("watermark_before"), F.lit(False)))


def page_view_watermark_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries behind the previous batch's watermark (running max event time minus two days)."""
    d = deliveries(spark, root).select("delivery_seq", "batch_id", "event_time")
    return _with_lateness(d).select("delivery_seq", "batch_id", "event_time", "watermark_before", "is_late")


def page_view_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Hours each delivery lags the newest event time delivered before it; late beyond 48 hours."""
    d = deliveries(spark, root).select("delivery_seq", "event_time")
    d = prior_running_max(d, "delivery_seq", "event_time", "prior_max")
    lateness = (
        F.when(F.col("event_time").isNull(), F.lit(None).cast("double"))
        .when(F.col("prior_max").isNull(), F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), hours_between(F.col("prior_max"), F.col("event_time"))))
    )
    return d.select(
        "delivery_seq",
        "event_time",
        lateness.alias("lateness_hours"),
    ).withColumn("is_late", F.col("lateness_hours") > F.lit(LATE_AFTER_HOURS))


def page_view_batch_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival batch: volume, distinct events, acceptance, replays across batches, late rows, time range, digest."""
    return _batch_ledger(stored(spark, _judged(ranked_deliveries(spark, root)), "ranked-deliveries"))


def _judged(ranked: DataFrame, *more: Column) -> DataFrame:
    """What the reports need of each delivery: ``new_in_batch`` marks the first one of a complete event key in its batch."""
    complete = F.concat(*EVENT_KEY).isNotNull()
    return ranked.select("delivery_seq", "batch_id", "event_time", "delivery_rank", "reasons", ((F.col("batch_rank") == 1) & complete).alias("new_in_batch"), *more)


def _with_events(ranked: DataFrame) -> DataFrame:
    """What the reports need of each delivery and ``event``: a row of ``page_view_events`` where it is the first of its key, else null.

    Deliveries of a key already stand together to be ranked, so events need no shuffle of their own.
    """
    counted = ranked.withColumn("deliveries", F.count(F.lit(1)).over(Window.partitionBy(*EVENT_KEY)).cast("int"))
    event = F.struct(*EVENT_KEY, F.struct("content_ok", "views", "event_time").alias("first"), "deliveries")
    return _judged(counted, F.when(F.col("delivery_rank") == 1, event).alias("event"))


def _batch_ledger(ranked: DataFrame) -> DataFrame:
    counts = _with_lateness(ranked).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("new_in_batch").alias("unique_events"),
        F.count_if(F.col("reasons").isNull()).alias("accepted"),
        F.count_if(F.col("delivery_rank") > 1).alias("replays"),
        F.count_if("is_late").alias("late"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )
    digests = ordered_digest(ranked, "batch_id", "delivery_seq", "delivery_seq", ",")
    return counts.join(digests, "batch_id", "left").select(
        "batch_id", "deliveries", "unique_events", "accepted", "replays", "late", "min_event_time", "max_event_time", "digest"
    )


def page_view_top_articles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` articles per project by total human (agent = user) views."""
    per_article = (
        page_view_daily(spark, root)
        .filter(F.col("agent") == F.lit("user"))
        .groupBy("project", "article")
        .agg(F.sum("views").alias("total_views"), F.count_distinct("day").alias("days"))
    )
    ranked = per_article.withColumn(
        "rank", F.row_number().over(Window.partitionBy("project").orderBy(F.col("total_views").desc(), F.col("article").asc()))
    )
    return ranked.filter(F.col("rank") <= k).select("project", F.col("rank").cast("int"), "article", "total_views", "days")


def page_view_access_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each project's views by access channel, excluding the all-access roll-up."""
    per_access = (
        page_view_daily(spark, root)
        .filter(F.col("access") != F.lit("all-access"))
        .groupBy("project", "access")
        .agg(F.sum("views").alias("views"))
    )
    total = F.sum("views").over(Window.partitionBy("project"))
    return per_access.select(
        "project", "access", "views", F.when(total != 0, F.col("views") / total).alias("share")
    )


def page_view_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-day lags, a lagged difference and a trailing mean per series; incomplete rows dropped.

    Lags align by date (range frames on the day number), so a missing day
    gives a null lag rather than borrowing an older row. A day with several
    stamps counts once, with the sum of their views.
    """
    daily = page_view_daily(spark, root).groupBy(*SERIES_KEY, "day").agg(F.sum("views").alias("views")).withColumn("day_no", F.unix_date("day"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("day_no")

    def at(offset: int):
        return F.max("views").over(w.rangeBetween(-offset, -offset))

    trailing = w.rangeBetween(-7, -1)
    feats = daily.select(
        *SERIES_KEY,
        "day",
        "views",
        at(1).alias("lag_1"),
        at(7).alias("lag_7"),
        at(14).alias("lag_14"),
        (at(1) - at(2)).alias("diff_1"),
        F.when(F.count("views").over(trailing) >= 4, F.avg("views").over(trailing)).alias("roll_mean_7"),
    )
    return feats.dropna(subset=["lag_1", "lag_7", "lag_14", "diff_1", "roll_mean_7"])


def publish_page_view_product(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Write quarantine, ledger, late rows, reconciliation and gates, and the silver table if all gates pass.

    Accepted deliveries are counted by their rules, the silver rows by event key:
    both numbers must agree, and all deliveries must be accounted for.
    """
    base = base or run_dir(spark, "page_view_product")
    ranked = stored(spark, _with_events(ranked_deliveries(spark, root)), "ranked-deliveries")
    disposition = (
        F.when(F.col("delivery_rank") > 1, F.lit("replay"))
        .when(F.col("reasons").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    paths = write_layers(
        {
            "quarantine": _quarantined(ranked),
            "ledger": _batch_ledger(ranked),
            "late_rows": page_view_watermark_audit(spark, root).filter("is_late"),
            "reconciliation": ranked.groupBy(disposition.alias("disposition")).agg(F.count(F.lit(1)).alias("rows")),
        },
        base,
    )
    counts = {r["disposition"]: r["rows"] for r in spark.read.parquet(paths["reconciliation"]).collect()}
    not_accepted = counts.get("replay", 0) + counts.get("rejected", 0)
    source = read_table(spark, root, "page_views").count()
    rows = F.count(F.lit(1))
    checks = [
        ("volume", rows > 0, rows),
        ("reconciled", rows + not_accepted == source, rows + not_accepted),
        ("all_deliveries_of_an_event", F.sum("deliveries") <= source, F.sum("deliveries")),
        ("non_negative_views", F.min("views") >= 0, F.min("views")),
    ]
    daily = page_view_daily(spark, root, ranked.where("event IS NOT NULL").select("event.*"))
    return paths | publish_passed(spark, daily, base, "silver", checks)


def page_view_daily_product(spark: SparkSession, root: str) -> DataFrame:
    """Publish the page-view product and return its silver table (empty when withheld)."""
    paths = publish_page_view_product(spark, root)
    if "silver" in paths:
        return spark.read.parquet(paths["silver"])
    return page_view_daily(spark, root).limit(0)


_TS_OK = "regexp_full_match(\"timestamp\", '[0-9]{10}') AND try_strptime(\"timestamp\", '%Y%m%d%H') IS NOT NULL"
_EVENT_TIME = f"CASE WHEN {_TS_OK} THEN strptime(\"timestamp\", '%Y%m%d%H') END"
_KEY = 'project, article, access, agent, "timestamp"'

PAGE_VIEW_QUARANTINE_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY delivery_seq) AS rn FROM page_views
), r AS (
  SELECT delivery_seq, batch_id, concat_ws('|',
    CASE WHEN granularity IS DISTINCT FROM 'daily' THEN 'bad_granularity' END,
    CASE WHEN NOT coalesce({_TS_OK}, false) THEN 'bad_timestamp' END,
    CASE WHEN views IS NULL THEN 'null_views' END,
    CASE WHEN views < 0 THEN 'negative_views' END,
    CASE WHEN rn > 1 THEN 'duplicate_event' END) AS reasons
  FROM d
)
SELECT delivery_seq, batch_id, reasons FROM r WHERE reasons <> ''
"""

PAGE_VIEW_DAILY_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY delivery_seq) AS rn,
         count(*) OVER (PARTITION BY {_KEY}) AS n
  FROM page_views
)
SELECT {_KEY}, CAST({_EVENT_TIME} AS DATE) AS day, views, CAST(n AS INTEGER) AS deliveries
FROM d
WHERE rn = 1 AND granularity = 'daily' AND coalesce({_TS_OK}, false) AND views IS NOT NULL AND views >= 0
"""

PAGE_VIEW_WATERMARK_SQL = f"""
WITH d AS (SELECT delivery_seq, batch_id, {_EVENT_TIME} AS event_time FROM page_views),
b AS (SELECT batch_id, max(event_time) AS bmax FROM d GROUP BY batch_id),
w AS (SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 DAY AS wm FROM b),
l AS (SELECT batch_id, lag(wm) OVER (ORDER BY batch_id) AS watermark_before FROM w)
SELECT d.delivery_seq, d.batch_id, d.event_time, l.watermark_before,
       coalesce(d.event_time < l.watermark_before, false) AS is_late
FROM d JOIN l USING (batch_id)
"""

PAGE_VIEW_LATENESS_SQL = f"""
WITH d AS (SELECT delivery_seq, {_EVENT_TIME} AS event_time FROM page_views),
m AS (SELECT delivery_seq, event_time,
        max(event_time) OVER (ORDER BY delivery_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d),
x AS (SELECT delivery_seq, event_time,
        CASE WHEN event_time IS NULL THEN NULL
             WHEN prior_max IS NULL THEN 0.0
             WHEN prior_max > event_time THEN (epoch_us(prior_max) - epoch_us(event_time)) / 3600000000.0
             ELSE 0.0 END AS lateness_hours FROM m)
SELECT delivery_seq, event_time, lateness_hours, lateness_hours > 48 AS is_late FROM x
"""

PAGE_VIEW_LEDGER_SQL = f"""
WITH d AS (
  SELECT *, {_EVENT_TIME} AS event_time,
         row_number() OVER (PARTITION BY {_KEY} ORDER BY delivery_seq) AS rn FROM page_views
), v AS (
  SELECT *, (granularity = 'daily' AND event_time IS NOT NULL AND views IS NOT NULL AND views >= 0 AND rn = 1) AS ok FROM d
), b AS (SELECT batch_id, max(event_time) AS bmax FROM d GROUP BY batch_id),
w AS (SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 DAY AS wm FROM b),
l AS (SELECT batch_id, lag(wm) OVER (ORDER BY batch_id) AS watermark_before FROM w)
SELECT v.batch_id, count(*) AS deliveries,
       count(DISTINCT struct_pack(p := project, a := article, c := access, g := agent, t := "timestamp")) AS unique_events,
       count(*) FILTER (WHERE coalesce(ok, false)) AS accepted,
       count(*) FILTER (WHERE rn > 1) AS replays,
       count(*) FILTER (WHERE coalesce(event_time < watermark_before, false)) AS late,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       sha256(string_agg(CAST(delivery_seq AS VARCHAR), ',' ORDER BY delivery_seq)) AS digest
FROM v JOIN l USING (batch_id)
GROUP BY v.batch_id
"""

PAGE_VIEW_TOP_ARTICLES_SQL = f"""
WITH p AS ({PAGE_VIEW_DAILY_SQL}),
a AS (SELECT project, article, sum(views) AS total_views, count(DISTINCT day) AS days FROM p WHERE agent = 'user' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY total_views DESC, article ASC) AS rank FROM a)
SELECT project, CAST(rank AS INTEGER) AS rank, article, CAST(total_views AS BIGINT) AS total_views, days FROM r WHERE rank <= 10
"""

PAGE_VIEW_ACCESS_SHARE_SQL = f"""
WITH p AS ({PAGE_VIEW_DAILY_SQL}),
a AS (SELECT project, access, CAST(sum(views) AS BIGINT) AS views FROM p WHERE access <> 'all-access' GROUP BY 1, 2)
SELECT project, access, views,
       CASE WHEN sum(views) OVER (PARTITION BY project) <> 0 THEN views / sum(views) OVER (PARTITION BY project) END AS share
FROM a
"""

PAGE_VIEW_LAG_FEATURES_SQL = f"""
WITH s AS (SELECT project, article, access, agent, day, CAST(sum(views) AS BIGINT) AS views FROM ({PAGE_VIEW_DAILY_SQL}) GROUP BY ALL),
r AS (
  SELECT s.project, s.article, s.access, s.agent, s.day, avg(x.views) AS m, count(x.views) AS c
  FROM s JOIN s x ON x.project = s.project AND x.article = s.article AND x.access = s.access AND x.agent = s.agent
   AND x.day BETWEEN s.day - 7 AND s.day - 1
  GROUP BY 1, 2, 3, 4, 5
), f AS (
  SELECT s.*, l1.views AS lag_1, l7.views AS lag_7, l14.views AS lag_14, l1.views - l2.views AS diff_1,
         CASE WHEN r.c >= 4 THEN r.m END AS roll_mean_7
  FROM s
  LEFT JOIN s l1 ON l1.project = s.project AND l1.article = s.article AND l1.access = s.access AND l1.agent = s.agent AND l1.day = s.day - 1
  LEFT JOIN s l2 ON l2.project = s.project AND l2.article = s.article AND l2.access = s.access AND l2.agent = s.agent AND l2.day = s.day - 2
  LEFT JOIN s l7 ON l7.project = s.project AND l7.article = s.article AND l7.access = s.access AND l7.agent = s.agent AND l7.day = s.day - 7
  LEFT JOIN s l14 ON l14.project = s.project AND l14.article = s.article AND l14.access = s.access AND l14.agent = s.agent AND l14.day = s.day - 14
  LEFT JOIN r ON r.project = s.project AND r.article = s.article AND r.access = s.access AND r.agent = s.agent AND r.day = s.day
)
SELECT * FROM f
WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND diff_1 IS NOT NULL AND roll_mean_7 IS NOT NULL
"""
