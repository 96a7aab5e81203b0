"""City service requests: current validated table, cohorts, survival, baselines, drift and queues.

The export re-delivers keys; the delivery with the greatest ``updated_at``
is current. Durations are hours from creation to closure.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.functions.hashing import hex_prefix_bucket
from signalworks.functions.timeparse import hours_between
from signalworks.operators.contracts import first_failed_rule
from signalworks.operators.drift import categorical_psi
from signalworks.operators.ordering import bucketed_row_number
from signalworks.operators.publish import publish_checked, write_layers
from signalworks.operators.stats import grouped_median
from signalworks.operators.survival import kaplan_meier, survival_quantile
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

MAX_DURATION_HOURS = 720.0
SPLIT_DATE = "2025-10-01"
MATURITY_DAYS = 35
HISTORY_DAYS = 365
QUEUE_CAPACITY = 500
SAMPLE_MODULUS = 7
TOP_COMPLAINTS = 5
COLUMNS = [
    "unique_key", "created_date", "closed_date", "updated_at", "agency", "complaint_type",
    "borough", "status", "latitude", "longitude", "resolution_description",
]


def normalize_label(col: Column) -> Column:
    """Trim, collapse inner white space to one space and upper-case."""
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def current_requests(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivery per key, with ``deliveries`` = how many rows the key had.

    ``max_by`` in one aggregation with map-side partial aggregation.
    """
    raw = read_table(spark, root, "service_requests")
    latest = F.max_by(F.struct(*[c for c in raw.columns if c != "unique_key"]), F.col("updated_at"))
    return raw.groupBy("unique_key").agg(latest.alias("r"), F.count(F.lit(1)).alias("deliveries")).select(
        "unique_key", "r.*", "deliveries"
    )


def _rules():
    duration = hours_between(F.col("closed_date"), F.col("created_date"))
    return [
        ("missing_created", F.col("created_date").isNotNull()),
        ("missing_status", F.col("status").isNotNull()),
        ("closed_before_created", F.col("closed_date").isNull() | (F.col("closed_date") >= F.col("created_date"))),
        ("duration_too_long", F.col("closed_date").isNull() | (duration <= MAX_DURATION_HOURS)),
    ]


def classified_requests(spark: SparkSession, root: str) -> DataFrame:
    return current_requests(spark, root).withColumn("reason", first_failed_rule(_rules()))


def service_request_table(spark: SparkSession, root: str) -> DataFrame:
    """Current valid requests with normalised labels, closure flag and duration in hours."""
    valid = classified_requests(spark, root).filter(F.col("reason").isNull())
    borough = normalize_label(F.col("borough"))
    return valid.select(
        "unique_key",
        "created_date",
        "closed_date",
        normalize_label(F.col("agency")).alias("agency"),
        normalize_label(F.col("complaint_type")).alias("complaint_type"),
        F.when(borough.isNull() | (borough == ""), F.lit("UNSPECIFIED")).otherwise(borough).alias("borough"),
        F.col("closed_date").isNotNull().alias("is_closed"),
        F.when(F.col("closed_date").isNotNull(), hours_between(F.col("closed_date"), F.col("created_date"))).alias("duration_hours"),
    )


def publish_service_requests(spark: SparkSession, root: str, base: str | None = None) -> dict[str, str]:
    """Write quarantine (first failed rule), reconciliation and gates, and the silver table if all gates pass.

    The rows of the finished tables and the superseded deliveries must add up to
    the rows of the source.
    """
    base = base or run_dir(spark, "service_request_product")
    classified = classified_requests(spark, root)
    recon = classified.agg(
        F.sum("deliveries").alias("input_rows"),
        F.count(F.lit(1)).alias("current"),
        F.sum(F.col("deliveries") - 1).alias("superseded"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    paths = write_layers(
        {"quarantine": classified.filter(F.col("reason").isNotNull()).drop("deliveries"), "reconciliation": recon},
        base,
    )
    source = read_table(spark, root, "service_requests").count()
    elsewhere = spark.read.parquet(paths["quarantine"]).count() + (spark.read.parquet(paths["reconciliation"]).first()["superseded"] or 0)
    rows, duration = F.count(F.lit(1)), F.col("duration_hours")
    checks = [
        ("volume", rows > 0, rows),
        ("reconciled", rows + elsewhere == source, rows + elsewhere),
        ("duration_domain", F.bool_and(duration.isNull() | duration.between(0, MAX_DURATION_HOURS)), F.max(duration)),
    ]
    return paths | publish_checked(spark, service_request_table(spark, root), base, "silver", checks)


def service_request_product(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current validated request table and return it."""
    paths = publish_service_requests(spark, root)
    if "silver" in paths:
        return spark.read.parquet(paths["silver"])
    return service_request_table(spark, root).limit(0)


def service_request_stable_sample(spark: SparkSession, root: str, modulus: int = SAMPLE_MODULUS) -> DataFrame:
    """Keys whose SHA-256 hex prefix is 0 modulo ``modulus``: the same sample on every run."""
    keys = read_table(spark, root, "service_requests").select("unique_key")
    return keys.filter(hex_prefix_bucket(F.col("unique_key"), modulus) == 0).distinct()


def _with_as_of(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Attach a one-row aggregate of ``df`` to every row (a broadcast join on one value)."""
    stat = df.agg(value.alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stat), "_one").drop("_one")


def mature_requests(spark: SparkSession, root: str) -> DataFrame:
    """Current valid requests created in the year that ends 35 days before the latest creation time."""
    t = _with_as_of(service_request_table(spark, root), F.max("created_date"), "as_of")
    end = F.col("as_of") - F.expr(f"INTERVAL {MATURITY_DAYS} DAYS")
    start = end - F.expr(f"INTERVAL {HISTORY_DAYS} DAYS")
    return t.filter((F.col("created_date") >= start) & (F.col("created_date") < end)).drop("as_of")


def service_request_mature_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Requests created in the year that ends 35 days before the latest creation time."""
    return mature_requests(spark, root).select("unique_key", "created_date", "is_closed", "duration_hours")


def survival_input(spark: SparkSession, root: str) -> DataFrame:
    """Durations per request, open requests censored at the table's latest ``updated_at``."""
    as_of = read_table(spark, root, "service_requests").agg(F.max("updated_at").alias("as_of"))
    t = service_request_table(spark, root).withColumn("_one", F.lit(1)).join(F.broadcast(as_of.withColumn("_one", F.lit(1))), "_one")
    open_hours = F.greatest(F.lit(0.0), hours_between(F.col("as_of"), F.col("created_date")))
    return t.select(
        "agency",
        F.when(F.col("is_closed"), F.col("duration_hours")).otherwise(open_hours).alias("duration"),
        F.col("is_closed").alias("observed"),
    )


def service_request_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve of time to resolution per agency."""
    return kaplan_meier(survival_input(spark, root), ["agency"], "duration", "observed", t_col="t_hours")


def service_request_median_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Median hours to resolution per agency read off its survival curve."""
    curve = service_request_survival_curve(spark, root)
    med = survival_quantile(curve, ["agency"], "t_hours", 0.5, "median_hours")
    counts = service_request_table(spark, root).groupBy("agency").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("is_closed").alias("closed")
    )
    return counts.join(med, "agency", "left").select("agency", "requests", "closed", "median_hours")


def service_request_backoff_baseline(spark: SparkSession, root: str, split: str = SPLIT_DATE) -> DataFrame:
    """Training median of the most specific known group: (agency, complaint_type), agency, then global."""
    closed = service_request_table(spark, root).filter("is_closed")
    cut = F.to_timestamp(F.lit(split))
    train = closed.filter(F.col("created_date") < cut).withColumn("_all", F.lit(0))
    test = closed.filter(F.col("created_date") >= cut).withColumn("_all", F.lit(0))
    m2 = grouped_median(train, ["agency", "complaint_type"], "duration_hours", "m2")
    m1 = grouped_median(train, ["agency"], "duration_hours", "m1")
    m0 = grouped_median(train, ["_all"], "duration_hours", "m0")
    joined = test.join(m2, ["agency", "complaint_type"], "left").join(m1, ["agency"], "left").join(F.broadcast(m0), ["_all"], "left")
    level = F.when(F.col("m2").isNotNull(), 2).when(F.col("m1").isNotNull(), 1).otherwise(0)
    return joined.select(
        "unique_key",
        F.col("duration_hours").alias("actual"),
        F.coalesce("m2", "m1", "m0").alias("prediction"),
        level.cast("int").alias("level"),
    )


def service_request_category_drift(spark: SparkSession, root: str, split: str = SPLIT_DATE) -> DataFrame:
    """PSI and total variation of agency, complaint type and borough mixes before and after ``split``."""
    t = service_request_table(spark, root)
    is_ref = F.col("created_date") < F.to_timestamp(F.lit(split))
    return categorical_psi(t, ["agency", "complaint_type", "borough"], is_ref, floor=1e-6).select("feature", "psi", "tvd", "status")


def service_request_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Usable values per raw column: non-null, and for strings non-blank and not 'unspecified'."""
    raw = read_table(spark, root, "service_requests")
    exprs = []
    for field in raw.schema.fields:
        col = F.col(field.name)
        if field.dataType.simpleString() == "string":
            trimmed = F.trim(col)
            usable = col.isNotNull() & (trimmed != "") & (F.lower(trimmed) != "unspecified")
        else:
            usable = col.isNotNull()
        exprs.append(F.struct(F.lit(field.name).alias("column_name"), F.count_if(usable).alias("usable")))
    agg = raw.agg(F.array(*exprs).alias("_c"), F.count(F.lit(1)).alias("rows"))
    return agg.select(F.inline("_c"), "rows").select(
        "column_name", "usable", "rows", F.try_divide(F.col("usable"), F.col("rows")).cast("double").alias("share")
    )


def service_request_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, Monday-based weekday, month, weekend and overnight flags and cyclic encodings of creation time."""
    t = service_request_table(spark, root)
    hour = F.hour("created_date")
    weekday = F.weekday("created_date")
    return t.select(
        "unique_key",
        hour.alias("hour"),
        weekday.alias("weekday"),
        F.month("created_date").alias("month"),
        (weekday >= 5).alias("is_weekend"),
        (hour <= 5).alias("is_overnight"),
        F.sin(2 * math.pi * hour / 24).alias("hour_sin"),
        F.cos(2 * math.pi * hour / 24).alias("hour_cos"),
        F.sin(2 * math.pi * weekday / 7).alias("dow_sin"),
        F.cos(2 * math.pi * weekday / 7).alias("dow_cos"),
    )


def week_ending_monday(ts: Column) -> Column:
    """The Monday that closes the Tuesday-to-Monday week holding ``ts``."""
    return F.next_day(F.date_sub(F.to_date(ts), 1), "MON")


def service_request_weekly_flow(spark: SparkSession, root: str) -> DataFrame:
    """Requests opened and closed per week (Tuesday to Monday), zero-filled over the covered weeks."""
    t = service_request_table(spark, root)
    events = t.select(
        F.explode(
            F.array(
                F.struct(week_ending_monday(F.col("created_date")).alias("week_ending"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(week_ending_monday(F.col("closed_date")).alias("week_ending"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("week_ending").isNotNull())
    counts = events.groupBy("week_ending").agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed"))
    weeks = counts.agg(F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_ending")
    )
    return weeks.join(counts, "week_ending", "left").select(
        "week_ending", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed")
    )


def service_request_backlog_queue(spark: SparkSession, root: str, capacity: int = QUEUE_CAPACITY) -> DataFrame:
    """First-come queue of open requests per agency with weekly capacity.

    Positions are numbered per (agency, creation day) and offset by earlier
    days, so one large agency is not sorted in a single task.
    """
    open_ = service_request_table(spark, root).filter(~F.col("is_closed"))
    ranked = bucketed_row_number(open_, ["agency"], ["created_date", "unique_key"], F.to_date("created_date"), "position")
    sizes = open_.groupBy("agency").agg(F.ceil(F.count(F.lit(1)) / capacity).cast("long").alias("agency_weeks_to_clear"))
    return ranked.join(sizes, "agency").select(
        "unique_key", "agency", "position", F.floor((F.col("position") - 1) / capacity).cast("long").alias("week"), "agency_weeks_to_clear"
    )


def service_request_complaint_share(spark: SparkSession, root: str, top_n: int = TOP_COMPLAINTS) -> DataFrame:
    """Share of each agency's requests by complaint type, all but the top ``top_n`` folded into Other."""
    counts = service_request_table(spark, root).groupBy("agency", "complaint_type").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("agency").orderBy(F.col("n").desc(), F.col("complaint_type").asc()))
    folded = counts.withColumn("category", F.when(rank <= top_n, F.col("complaint_type")).otherwise(F.lit("Other")))
    per = folded.groupBy("agency", "category").agg(F.sum("n").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("agency"))
    return per.select("agency", "category", "requests", (F.col("requests") / total).alias("share"))


_NORM = "upper(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"
_CURRENT_SQL = """
WITH c AS (
  SELECT unique_key, arg_max(struct_pack(created_date := created_date, closed_date := closed_date, updated_at := updated_at,
           agency := agency, complaint_type := complaint_type, borough := borough, status := status), updated_at) AS r,
         count(*) AS deliveries
  FROM service_requests GROUP BY unique_key
), v AS (
  SELECT unique_key, r.created_date AT TIME ZONE 'UTC' AS created_date, r.closed_date AT TIME ZONE 'UTC' AS closed_date,
         r.agency AS agency, r.complaint_type AS complaint_type, r.borough AS borough, r.status AS status
  FROM c
  WHERE r.created_date IS NOT NULL AND r.status IS NOT NULL
    AND (r.closed_date IS NULL OR (r.closed_date >= r.created_date
         AND (epoch_us(r.closed_date) - epoch_us(r.created_date)) / 3600000000.0 <= 720))
)
"""
SERVICE_REQUEST_PRODUCT_SQL = _CURRENT_SQL + f"""
SELECT unique_key, created_date, closed_date, {_NORM.format(c='agency')} AS agency,
       {_NORM.format(c='complaint_type')} AS complaint_type,
       CASE WHEN borough IS NULL OR {_NORM.format(c='borough')} = '' THEN 'UNSPECIFIED' ELSE {_NORM.format(c='borough')} END AS borough,
       closed_date IS NOT NULL AS is_closed,
       CASE WHEN closed_date IS NOT NULL THEN (epoch_us(closed_date) - epoch_us(created_date)) / 3600000000.0 END AS duration_hours
FROM v
"""
_PRODUCT = f"({SERVICE_REQUEST_PRODUCT_SQL})"

SERVICE_REQUEST_STABLE_SAMPLE_SQL = """
SELECT DISTINCT unique_key FROM service_requests
WHERE CAST(('0x' || substr(sha256(unique_key), 1, 8)) AS BIGINT) % 7 = 0
"""

SERVICE_REQUEST_MATURE_COHORT_SQL = f"""
WITH p AS {_PRODUCT}, a AS (SELECT max(created_date) AS as_of FROM p)
SELECT unique_key, created_date, is_closed, duration_hours FROM p, a
WHERE created_date >= as_of - INTERVAL 35 DAY - INTERVAL 365 DAY AND created_date < as_of - INTERVAL 35 DAY
"""

SERVICE_REQUEST_SURVIVAL_SQL = f"""
WITH p AS {_PRODUCT}, a AS (SELECT max(updated_at) AT TIME ZONE 'UTC' AS as_of FROM service_requests),
d AS (
  SELECT agency, CASE WHEN is_closed THEN duration_hours
                      ELSE greatest(0.0, (epoch_us(as_of) - epoch_us(created_date)) / 3600000000.0) END AS t, is_closed AS obs
  FROM p, a
),
g AS (SELECT agency, t, count(*) AS n, count(*) FILTER (WHERE obs) AS e FROM d GROUP BY 1, 2),
r AS (SELECT agency, t, e, sum(n) OVER (PARTITION BY agency ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk,
             sum(n) OVER (PARTITION BY agency) AS total FROM g),
pts AS (
  SELECT agency, 0.0 AS t, max(total) AS at_risk, coalesce(sum(e) FILTER (WHERE t = 0), 0) AS e FROM r GROUP BY agency
  UNION ALL
  SELECT agency, t, at_risk, e FROM r WHERE t > 0 AND e > 0
)
SELECT agency, CAST(t AS DOUBLE) AS t_hours, CAST(at_risk AS BIGINT) AS at_risk, CAST(e AS BIGINT) AS events,
       100.0 * product(1.0 - e / at_risk) OVER (PARTITION BY agency ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival_pct
FROM pts
"""

SERVICE_REQUEST_MEDIAN_RESOLUTION_SQL = f"""
WITH s AS ({SERVICE_REQUEST_SURVIVAL_SQL}), p AS {_PRODUCT},
m AS (SELECT agency, min(t_hours) FILTER (WHERE survival_pct <= 50 + 1e-9) AS median_hours FROM s GROUP BY agency),
c AS (SELECT agency, count(*) AS requests, count(*) FILTER (WHERE is_closed) AS closed FROM p GROUP BY agency)
SELECT c.agency, requests, closed, median_hours FROM c LEFT JOIN m USING (agency)
"""

SERVICE_REQUEST_BACKOFF_SQL = f"""
WITH p AS (SELECT * FROM {_PRODUCT} WHERE is_closed),
tr AS (SELECT * FROM p WHERE created_date < TIMESTAMP '2025-10-01'),
te AS (SELECT * FROM p WHERE created_date >= TIMESTAMP '2025-10-01'),
m2 AS (SELECT agency, complaint_type, median(duration_hours) AS m FROM tr GROUP BY 1, 2),
m1 AS (SELECT agency, median(duration_hours) AS m FROM tr GROUP BY 1),
m0 AS (SELECT median(duration_hours) AS m FROM tr)
SELECT te.unique_key, te.duration_hours AS actual, coalesce(m2.m, m1.m, m0.m) AS prediction,
       CAST(CASE WHEN m2.m IS NOT NULL THEN 2 WHEN m1.m IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS level
FROM te LEFT JOIN m2 USING (agency, complaint_type) LEFT JOIN m1 USING (agency) CROSS JOIN m0
"""

SERVICE_REQUEST_CATEGORY_DRIFT_SQL = f"""
WITH p AS (SELECT *, created_date < TIMESTAMP '2025-10-01' AS ref FROM {_PRODUCT}),
l AS (SELECT ref, f.feature, f.value FROM p,
      LATERAL (VALUES ('agency', agency), ('complaint_type', complaint_type), ('borough', borough)) f(feature, value)),
c AS (SELECT feature, value, count(*) FILTER (WHERE ref) AS r, count(*) FILTER (WHERE NOT ref) AS c FROM l GROUP BY 1, 2),
t AS (SELECT feature, sum(r) AS rt, sum(c) AS ct FROM c GROUP BY 1),
s AS (SELECT feature, CASE WHEN rt > 0 THEN r / rt ELSE 0 END AS rs, CASE WHEN ct > 0 THEN c / ct ELSE 0 END AS cs FROM c JOIN t USING (feature)),
o AS (SELECT feature, sum((greatest(cs, 1e-6) - greatest(rs, 1e-6)) * ln(greatest(cs, 1e-6) / greatest(rs, 1e-6))) AS psi,
             sum(abs(cs - rs)) / 2 AS tvd FROM s GROUP BY 1)
SELECT feature, psi, tvd, CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'high' END AS status FROM o
"""

_USABLE_STR = "count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '' AND lower(trim({c})) <> 'unspecified')"
_USABLE = "count({c})"
_FIELD_SQL_PARTS = []
for _c in COLUMNS:
    _expr = _USABLE_STR if _c in ("unique_key", "agency", "complaint_type", "borough", "status", "resolution_description") else _USABLE
    _FIELD_SQL_PARTS.append(f"SELECT '{_c}' AS column_name, {_expr.format(c=_c)} AS usable, count(*) AS rows FROM service_requests")
SERVICE_REQUEST_FIELD_COVERAGE_SQL = (
    "SELECT column_name, usable, rows, CASE WHEN rows > 0 THEN usable / rows END AS share FROM ("
    + " UNION ALL ".join(_FIELD_SQL_PARTS) + ")"
)

SERVICE_REQUEST_CALENDAR_SQL = f"""
WITH p AS {_PRODUCT}
SELECT unique_key, CAST(hour(created_date) AS INTEGER) AS hour, CAST(isodow(created_date) - 1 AS INTEGER) AS weekday,
       CAST(month(created_date) AS INTEGER) AS month, isodow(created_date) - 1 >= 5 AS is_weekend, hour(created_date) <= 5 AS is_overnight,
       sin(2 * pi() * hour(created_date) / 24) AS hour_sin, cos(2 * pi() * hour(created_date) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(created_date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(created_date) - 1) / 7) AS dow_cos
FROM p
"""

_WEEK = "CAST({c} AS DATE) + CAST((7 - (isodow(CAST({c} AS DATE)) - 1)) % 7 AS INTEGER)"
SERVICE_REQUEST_WEEKLY_FLOW_SQL = f"""
WITH p AS {_PRODUCT},
e AS (SELECT {_WEEK.format(c='created_date')} AS w, 1 AS o, 0 AS c FROM p
      UNION ALL SELECT {_WEEK.format(c='closed_date')}, 0, 1 FROM p WHERE closed_date IS NOT NULL),
c AS (SELECT w, sum(o) AS opened, sum(c) AS closed FROM e GROUP BY w),
r AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS w FROM c)
SELECT CAST(r.w AS DATE) AS week_ending, CAST(coalesce(opened, 0) AS BIGINT) AS opened, CAST(coalesce(closed, 0) AS BIGINT) AS closed
FROM r LEFT JOIN c ON CAST(r.w AS DATE) = c.w
"""

SERVICE_REQUEST_BACKLOG_SQL = f"""
WITH p AS (SELECT * FROM {_PRODUCT} WHERE NOT is_closed),
r AS (SELECT unique_key, agency, row_number() OVER (PARTITION BY agency ORDER BY created_date, unique_key) AS position,
             count(*) OVER (PARTITION BY agency) AS n FROM p)
SELECT unique_key, agency, CAST(position AS BIGINT) AS position, CAST(floor((position - 1) / 500) AS BIGINT) AS week,
       CAST(ceil(n / 500) AS BIGINT) AS agency_weeks_to_clear FROM r
"""

SERVICE_REQUEST_COMPLAINT_SHARE_SQL = f"""
WITH p AS {_PRODUCT},
c AS (SELECT agency, complaint_type, count(*) AS n FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY agency ORDER BY n DESC, complaint_type ASC) AS rk FROM c),
f AS (SELECT agency, CASE WHEN rk <= 5 THEN complaint_type ELSE 'Other' END AS category, sum(n) AS requests FROM r GROUP BY 1, 2)
SELECT agency, category, CAST(requests AS BIGINT) AS requests, requests / sum(requests) OVER (PARTITION BY agency) AS share FROM f
"""
