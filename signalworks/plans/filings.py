"""Company filing facts: alias resolution, revisions, quarterly pivot, seasonal change and robust z-scores."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.stats import grouped_median
from signalworks.sources.tables import read_table

# Concept aliases per metric, best first (rank 1 is preferred).
METRIC_ALIASES = {
    "revenue": ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"],
    "net_income": ["NetIncomeLoss", "ProfitLoss"],
    "operating_income": ["OperatingIncomeLoss"],
    "assets": ["Assets"],
    "liabilities": ["Liabilities"],
    "cash": ["CashAndCashEquivalentsAtCarryingValue", "Cash"],
    "equity": ["StockholdersEquity"],
}
DURATION_METRICS = ("revenue", "net_income", "operating_income")
FORMS = ("10-Q", "10-K", "10-Q/A", "10-K/A")
UNIT = "USD"
METRICS = list(METRIC_ALIASES)
MAD_SCALE = 1.4826


def _alias_maps():
    metric = {c: m for m, cs in METRIC_ALIASES.items() for c in cs}
    rank = {c: i + 1 for cs in METRIC_ALIASES.values() for i, c in enumerate(cs)}
    to_map = lambda d: F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])
    return to_map(metric), to_map(rank)


def kept_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of known concepts in USD from allowed forms with a quarterly frame of the right kind."""
    metric_map, rank_map = _alias_maps()
    f = read_table(spark, root, "filing_facts")
    f = f.withColumn("metric", F.element_at(metric_map, F.col("concept"))).withColumn("alias_rank", F.element_at(rank_map, F.col("concept")))
    duration = F.col("metric").isin(*DURATION_METRICS)
    frame_ok = F.when(duration, F.col("frame").rlike("^CY[0-9]{4}Q[1-4]$")).otherwise(F.col("frame").rlike("^CY[0-9]{4}Q[1-4]I$"))
    return f.filter(
        F.col("metric").isNotNull() & (F.col("unit") == UNIT) & F.col("form").isin(*FORMS) & F.coalesce(frame_ok, F.lit(False))
    ).withColumn("period", F.regexp_replace("frame", "I$", ""))


def filing_current_facts(spark: SparkSession, root: str) -> DataFrame:
    """One current value per (company, metric, period): latest filed, then best alias, then greatest accession."""
    k = kept_facts(spark, root)
    order = F.struct(F.col("filed"), (-F.col("alias_rank")).alias("r"), F.col("accession"))
    best = F.max_by(F.struct("ticker", "value", "filed", "accession"), order)
    return k.groupBy("cik", "metric", "period").agg(best.alias("b"), F.count(F.lit(1)).cast("int").alias("revision_count")).select(
        "cik", "b.ticker", "metric", "period", "b.value", "b.filed", "b.accession", "revision_count"
    )


def filing_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per company-quarter with revenue, net income and assets, plus ratios and provenance."""
    cur = filing_current_facts(spark, root)
    per = cur.groupBy("cik", "period").agg(
        F.max("ticker").alias("ticker"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS],
        *[F.count_if(F.col("metric") == m).alias(f"_has_{m}") for m in ("revenue", "net_income", "assets")],
        F.max("filed").alias("latest_filed"),
        F.array_sort(F.collect_set("accession")).alias("accessions"),
    )
    per = per.filter((F.col("_has_revenue") > 0) & (F.col("_has_net_income") > 0) & (F.col("_has_assets") > 0))
    return per.select(
        "cik", "period", "ticker", *METRICS,
        F.when(F.col("revenue") != 0, F.col("net_income") / F.col("revenue")).alias("net_margin"),
        F.when(F.col("assets") != 0, F.col("liabilities") / F.col("assets")).alias("leverage"),
        "latest_filed", "accessions",
    )


def prior_year_period(period) -> F.Column:
    """CYyyyyQn of the same quarter one year earlier."""
    year = F.substring(period, 3, 4).cast("int")
    return F.concat(F.lit("CY"), (year - 1).cast("string"), F.lit("Q"), F.substring(period, 8, 1))


def filing_seasonal_change(spark: SparkSession, root: str) -> DataFrame:
    """Each metric against the same quarter a year earlier (an equi-join on the prior period)."""
    cur = filing_current_facts(spark, root).select("cik", "metric", "period", "value")
    prior = cur.select("cik", "metric", F.col("period").alias("_pp"), F.col("value").alias("prior"))
    j = cur.withColumn("_pp", prior_year_period(F.col("period"))).join(prior, ["cik", "metric", "_pp"], "left")
    change = F.col("value") - F.col("prior")
    return j.select(
        "cik", "metric", "period", "value", "prior", change.alias("abs_change"),
        F.when(F.col("prior") != 0, change / F.abs(F.col("prior"))).alias("rel_change"),
    )


def filing_robust_zscore(spark: SparkSession, root: str) -> DataFrame:
    """(value - median) / (1.4826 x MAD) across companies in the same metric and quarter; 0 when MAD is 0."""
    cur = filing_current_facts(spark, root).select("cik", "metric", "period", "value")
    keys = ["metric", "period"]
    med = grouped_median(cur, keys, "value", "_m")
    dev = cur.join(med, keys).withColumn("_dev", F.abs(F.col("value") - F.col("_m")))
    mad = grouped_median(dev, keys, "_dev", "_mad")
    z = F.when(F.col("_mad") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("_m")) / (F.lit(MAD_SCALE) * F.col("_mad")))
    return dev.join(mad, keys).select("cik", "metric", "period", z.alias("z"))


def _alias_sql() -> str:
    rows = []
    for m, cs in METRIC_ALIASES.items():
        for i, c in enumerate(cs):
            rows.append(f"('{c}', '{m}', {i + 1})")
    return "(VALUES " + ", ".join(rows) + ") a(concept, metric, alias_rank)"


FILING_CURRENT_FACTS_SQL = f"""
WITH k AS (
  SELECT f.*, a.metric, a.alias_rank, regexp_replace(frame, 'I$', '') AS period
  FROM filing_facts f JOIN {_alias_sql()} USING (concept)
  WHERE unit = 'USD' AND form IN ('10-Q', '10-K', '10-Q/A', '10-K/A')
    AND CASE WHEN a.metric IN ('revenue', 'net_income', 'operating_income') THEN regexp_full_match(frame, 'CY[0-9]{{4}}Q[1-4]')
             ELSE regexp_full_match(frame, 'CY[0-9]{{4}}Q[1-4]I') END
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cik, metric, period ORDER BY filed DESC, alias_rank ASC, accession DESC) AS rn,
         count(*) OVER (PARTITION BY cik, metric, period) AS n FROM k
)
SELECT cik, ticker, metric, period, value, filed, accession, CAST(n AS INTEGER) AS revision_count FROM r WHERE rn = 1
"""

FILING_QUARTER_PIVOT_SQL = f"""
WITH c AS ({FILING_CURRENT_FACTS_SQL}),
p AS (
  SELECT cik, period, max(ticker) AS ticker,
         {", ".join(f"max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in METRICS)},
         count(*) FILTER (WHERE metric = 'revenue') AS hr, count(*) FILTER (WHERE metric = 'net_income') AS hn,
         count(*) FILTER (WHERE metric = 'assets') AS ha,
         max(filed) AS latest_filed, list_sort(list_distinct(list(accession))) AS accessions
  FROM c GROUP BY cik, period
)
SELECT cik, period, ticker, {", ".join(METRICS)},
       CASE WHEN revenue <> 0 THEN net_income / revenue END AS net_margin,
       CASE WHEN assets <> 0 THEN liabilities / assets END AS leverage, latest_filed, accessions
FROM p WHERE hr > 0 AND hn > 0 AND ha > 0
"""

FILING_SEASONAL_CHANGE_SQL = f"""
WITH c AS ({FILING_CURRENT_FACTS_SQL})
SELECT c.cik, c.metric, c.period, c.value, p.value AS prior, c.value - p.value AS abs_change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / abs(p.value) END AS rel_change
FROM c LEFT JOIN c p ON p.cik = c.cik AND p.metric = c.metric
  AND p.period = 'CY' || CAST(CAST(substr(c.period, 3, 4) AS INTEGER) - 1 AS VARCHAR) || 'Q' || substr(c.period, 8, 1)
"""

FILING_ROBUST_ZSCORE_SQL = f"""
WITH c AS ({FILING_CURRENT_FACTS_SQL}),
m AS (SELECT metric, period, median(value) AS m FROM c GROUP BY 1, 2),
d AS (SELECT c.*, m.m, abs(c.value - m.m) AS dev FROM c JOIN m USING (metric, period)),
a AS (SELECT metric, period, median(dev) AS mad FROM d GROUP BY 1, 2)
SELECT cik, metric, period, CASE WHEN mad = 0 THEN 0.0 ELSE (value - m) / (1.4826 * mad) END AS z
FROM d JOIN a USING (metric, period)
"""
