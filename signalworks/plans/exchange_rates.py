"""Daily exchange rates per market: aligned series, returns, risk per currency and volatility regimes.

A market's dates are the days on which it has any usable rate. On these dates
every currency of the market has a place; a missing rate takes the last known
one for at most ``FILL_DATES`` dates. Returns are log changes from one market
date to the next. Windows run within one currency of one market, so they hold
that market's calendar, however many markets there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.linkage import average_linkage
from signalworks.operators.publish import publish
from signalworks.operators.runs import current_runs
from signalworks.operators.stored import stored
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

FILL_DATES = 3
YEAR = math.sqrt(252)
VOLATILITY_RETURNS = 20
MOMENTUM_PLACES = 30
WEIGHT_DATES = 60
REGIME_MIN_DATES = 60
CALM, STRESS = 0.35, 0.80
LINKED_CORRELATION = 0.5
GROUPS = 3
CURRENCY_GROUP = pa.schema([
    ("market", pa.string()), ("currency", pa.string()), ("group_no", pa.int32()), ("group_size", pa.int32()), ("mean_correlation", pa.float64())
])


def aligned_rates(spark: SparkSession, root: str) -> DataFrame:
    """market, currency, rate_date, date_no (from 1), filled rate, log return and index (first rate = 100).

    Null, zero, negative and non-finite rates are unusable; of several usable
    deliveries for one day the last one counts.
    """
    rate = F.col("rate")
    usable = read_table(spark, root, "exchange_rates").where(
        "market IS NOT NULL AND currency IS NOT NULL AND rate_date IS NOT NULL"
    ).where((rate > 0) & (rate < float("inf")))
    known = usable.groupBy("market", "currency", "rate_date").agg(F.max_by("rate", "row_no").alias("rate"))
    dates = known.select("market", "rate_date").distinct().withColumn(
        "date_no", F.row_number().over(Window.partitionBy("market").orderBy("rate_date"))
    )
    grid = dates.join(known.select("market", "currency").distinct(), "market")
    so_far = Window.partitionBy("market", "currency").orderBy("date_no")
    known_no = F.max(F.when(rate.isNotNull(), F.col("date_no"))).over(so_far)
    filled = grid.join(known, ["market", "currency", "rate_date"], "left").select(
        "market", "currency", "rate_date", "date_no",
        F.when(F.col("date_no") - known_no <= FILL_DATES, F.last("rate", ignorenulls=True).over(so_far)).alias("rate"),
    )
    return filled.select(
        "*",
        F.log(rate / F.lag("rate").over(so_far)).alias("log_return"),
        (100 * rate / F.first("rate", ignorenulls=True).over(so_far)).alias("rate_index"),
    )


def currency_risk(aligned: DataFrame) -> DataFrame:
    """Latest rate, momentum, volatility, value at risk, drawdown and weight per market and currency."""
    series = Window.partitionBy("market", "currency")
    newest_first = series.orderBy(F.col("date_no").desc())
    so_far = series.orderBy("date_no").rowsBetween(Window.unboundedPreceding, 0)
    rates = aligned.withColumn("last_date_no", F.max("date_no").over(Window.partitionBy("market"))).where("rate IS NOT NULL").select(
        "*",
        F.row_number().over(newest_first).alias("rate_place"),
        F.count("log_return").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("return_place"),
        (F.col("rate") / F.max("rate").over(so_far) - 1).alias("drawdown"),
    )
    recent = F.when(F.col("return_place") <= VOLATILITY_RETURNS, F.col("log_return"))
    weighed = F.when(F.col("date_no") > F.col("last_date_no") - WEIGHT_DATES, F.col("log_return"))
    latest = F.max_by("rate", "date_no")
    earlier = F.min_by("rate", F.when(F.col("rate_place") <= MOMENTUM_PLACES + 1, F.col("date_no")))
    summary = rates.groupBy("market", "currency").agg(
        latest.alias("latest_rate"),
        (100 * (latest / earlier - 1)).alias("change_30"),
        (100 * YEAR * F.stddev_samp(recent)).alias("volatility"),
        (-100 * F.percentile("log_return", F.lit(0.05))).alias("var_95"),
        (100 * F.min("log_return")).alias("worst_day"),
        (100 * F.min("drawdown")).alias("max_drawdown"),
        F.stddev_samp(weighed).alias("deviation"),
        F.count("log_return").alias("returns"),
    ).where("returns > 0")
    inverse = F.when(F.col("deviation") > 0, 1 / F.col("deviation"))
    return summary.withColumn("weight", 100 * inverse / F.sum(inverse).over(Window.partitionBy("market"))).drop("deviation", "returns")


def exchange_rate_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per market and currency with at least one return; all figures but the latest rate are percentages."""
    return currency_risk(aligned_rates(spark, root))


def market_regimes(aligned: DataFrame) -> DataFrame:
    """Calm, normal or stress per market and date, judged on that market's dates so far.

    Volatility is the median over currencies of the deviation of their last 20
    returns. Dates before the sixtieth with a volatility are ``normal``. A date is an
    outlier if its median absolute return lies more than three quartile
    distances above the upper quartile of the earlier dates.
    """
    last_returns = Window.partitionBy("market", "currency").orderBy("date_no").rowsBetween(1 - VOLATILITY_RETURNS, 0)
    deviation = F.when(F.count("log_return").over(last_returns) == VOLATILITY_RETURNS, F.stddev_samp("log_return").over(last_returns))
    dates = aligned.withColumn("deviation", deviation).groupBy("market", "rate_date").agg(
        (100 * F.median(F.abs("log_return"))).alias("absolute_move"),
        (100 * F.stddev_samp("log_return")).alias("dispersion"),
        (100 * YEAR * F.median("deviation")).alias("volatility"),
    )
    market = Window.partitionBy("market").orderBy("rate_date")
    so_far, earlier = market.rowsBetween(Window.unboundedPreceding, 0), market.rowsBetween(Window.unboundedPreceding, -1)
    judged = dates.select(
        "*",
        F.count("volatility").over(so_far).alias("seen"),
        F.percentile("volatility", F.array(F.lit(CALM), F.lit(STRESS))).over(so_far).alias("levels"),
        F.count("absolute_move").over(earlier).alias("moves"),
        F.percentile("absolute_move", F.array(F.lit(0.25), F.lit(0.75))).over(earlier).alias("quartiles"),
    )
    enough = F.col("seen") >= REGIME_MIN_DATES
    regime = (
        F.when(enough & (F.col("volatility") >= F.col("levels")[1]), "stress")
        .when(enough & (F.col("volatility") <= F.col("levels")[0]), "calm")
        .when(F.col("volatility").isNotNull(), "normal")
    )
    fence = F.col("quartiles")[1] + 3 * (F.col("quartiles")[1] - F.col("quartiles")[0])
    outlier = F.coalesce((F.col("moves") >= REGIME_MIN_DATES) & (F.col("absolute_move") > fence), F.lit(False))
    return judged.select("market", "rate_date", "absolute_move", "dispersion", "volatility", regime.alias("regime"), outlier.alias("is_outlier"))


def return_correlations(aligned: DataFrame) -> DataFrame:
    """Correlation of the returns of every two currencies of a market, over the dates on which both have one; null if either never changes."""
    returns = aligned.where("log_return IS NOT NULL").select("market", "rate_date", "currency", "log_return")
    other = returns.select("market", "rate_date", F.col("currency").alias("other_currency"), F.col("log_return").alias("other_return"))
    return returns.join(other, ["market", "rate_date"]).where("currency < other_currency").groupBy("market", "currency", "other_currency").agg(
        F.try_divide(F.covar_pop("log_return", "other_return"), F.stddev_pop("log_return") * F.stddev_pop("other_return")).alias("correlation"),
        F.count("*").alias("dates"),
    )


def currency_groups(aligned: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Currencies of each market that move together, by average linkage of 1 - correlation of their returns.

    Correlations are computed for all markets at once; one task then joins the
    currencies of one market, of which there are at most a few hundred.
    """
    returns = aligned.where("log_return IS NOT NULL")
    pairs = return_correlations(returns).select("market", "currency", "other_currency", "correlation")
    alone = returns.select("market", "currency").distinct().withColumns({"other_currency": F.col("currency"), "correlation": F.lit(None).cast("double")})

    def join_up(table: pa.Table) -> pa.Table:
        market = table.column("market")[0].as_py()
        left, right, found = (table.column(name).to_pylist() for name in ("currency", "other_currency", "correlation"))
        names = sorted(set(left))
        at = {name: place for place, name in enumerate(names)}
        distances = np.ones((len(names), len(names)))
        for a, b, correlation in zip(left, right, found):
            if correlation is not None and correlation == correlation:
                distances[at[a], at[b]] = distances[at[b], at[a]] = 1 - correlation
        rows = []
        for number, members in enumerate(average_linkage(distances, groups), 1):
            for member in members:
                others = [1 - distances[member, other] for other in members if other != member]
                rows.append({
                    "market": market, "currency": names[member], "group_no": number, "group_size": len(members),
                    "mean_correlation": float(np.mean(others)) if others else None,
                })
        return pa.Table.from_pylist(rows, CURRENCY_GROUP)

    schema = "market string, currency string, group_no int, group_size int, mean_correlation double"
    return pairs.unionByName(alone).groupBy("market").applyInArrow(join_up, schema)


def exchange_rate_currency_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group and mean correlation within it for every currency with a return."""
    return currency_groups(stored(spark, aligned_rates(spark, root), "aligned-rates"))


def counted_regimes(aligned: DataFrame) -> DataFrame:
    """Volatility and regime of every market date that has a volatility and returns of two currencies, judged on such dates so far."""
    last_returns = Window.partitionBy("market", "currency").orderBy("date_no").rowsBetween(1 - VOLATILITY_RETURNS, 0)
    deviation = F.when(F.count("log_return").over(last_returns) == VOLATILITY_RETURNS, F.stddev_samp("log_return").over(last_returns))
    dates = aligned.withColumn("deviation", deviation).groupBy("market", "rate_date").agg(
        (100 * YEAR * F.median("deviation")).alias("volatility"), F.count("log_return").alias("returns")
    ).where("volatility IS NOT NULL AND returns >= 2")
    so_far = Window.partitionBy("market").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    levels = F.percentile("volatility", F.array(F.lit(CALM), F.lit(STRESS))).over(so_far)
    judged = dates.select("market", "rate_date", "volatility", F.count("*").over(so_far).alias("seen"), levels.alias("levels"))
    regime = (
        F.when(F.col("seen") < REGIME_MIN_DATES, "Normal")
        .when(F.col("volatility") >= F.col("levels")[1], "Stress")
        .when(F.col("volatility") <= F.col("levels")[0], "Calm")
        .otherwise("Normal")
    )
    return judged.select("market", "rate_date", "volatility", regime.alias("regime"))


def exchange_rate_current_regime(spark: SparkSession, root: str) -> DataFrame:
    """The latest regime of each market, its volatility, and since when it has lasted."""
    dates = stored(spark, counted_regimes(aligned_rates(spark, root)), "counted-regimes")
    now = current_runs(dates, ["market"], "rate_date", "regime")
    latest = dates.groupBy("market").agg(F.max_by("volatility", "rate_date").alias("volatility"))
    return now.join(latest, "market").select("market", "as_of", "regime", "volatility", "since", F.col("run_length").alias("run_dates"))


def exchange_rate_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Publish aligned rates, currency risk, correlations, linked currencies and market regimes; return the regimes."""
    aligned = stored(spark, aligned_rates(spark, root), "aligned-rates")
    correlations = return_correlations(aligned)
    layers = {
        "aligned_rates": aligned,
        "currency_risk": currency_risk(aligned),
        "correlations": correlations,
        "linked_currencies": correlations.where(F.col("correlation") >= LINKED_CORRELATION),
        "regimes": market_regimes(aligned),
    }
    return publish(spark, layers, run_dir(spark, "exchange_rate_regimes"), "regimes")


_RETURNS_SQL = """
WITH known AS (
  SELECT market, currency, rate_date, arg_max(rate, row_no) AS rate FROM exchange_rates
  WHERE rate > 0 AND isfinite(rate) AND market IS NOT NULL AND currency IS NOT NULL AND rate_date IS NOT NULL GROUP BY ALL
), dates AS (
  SELECT market, rate_date, row_number() OVER (PARTITION BY market ORDER BY rate_date) AS n FROM (SELECT DISTINCT market, rate_date FROM known)
), grid AS (
  SELECT d.market, c.currency, d.n, k.rate FROM dates d JOIN (SELECT DISTINCT market, currency FROM known) c USING (market)
  LEFT JOIN known k ON k.market = d.market AND k.currency = c.currency AND k.rate_date = d.rate_date
), filled AS (
  SELECT market, currency, n, coalesce(rate, lag(rate, 1) OVER s, lag(rate, 2) OVER s, lag(rate, 3) OVER s) AS rate
  FROM grid WINDOW s AS (PARTITION BY market, currency ORDER BY n)
), returns AS (
  SELECT *, ln(rate / lag(rate) OVER (PARTITION BY market, currency ORDER BY n)) AS r, max(n) OVER (PARTITION BY market) AS last_n FROM filled
)
"""

CURRENCY_RISK_SQL = _RETURNS_SQL + """, series AS (
  SELECT market, currency, list(rate ORDER BY n) FILTER (rate IS NOT NULL) AS rates, list(r ORDER BY n DESC) FILTER (r IS NOT NULL) AS rs,
         quantile_cont(r, 0.05) AS q, min(r) AS worst, stddev_samp(r) FILTER (n > last_n - 60) AS dev
  FROM returns GROUP BY market, currency HAVING count(r) > 0
), falls AS (
  SELECT market, currency, min(rate / top - 1) AS fall FROM (
    SELECT market, currency, rate, max(rate) OVER (PARTITION BY market, currency ORDER BY n) AS top FROM filled WHERE rate IS NOT NULL
  ) GROUP BY ALL
)
SELECT market, currency, rates[-1] AS latest_rate, 100 * (rates[-1] / rates[greatest(len(rates) - 30, 1)] - 1) AS change_30,
       100 * sqrt(252) * CASE WHEN len(rs) > 1 THEN list_stddev_samp(rs[1:20]) END AS volatility, -100 * q AS var_95, 100 * worst AS worst_day,
       100 * fall AS max_drawdown,
       100 * (CASE WHEN dev > 0 THEN 1 / dev END) / sum(CASE WHEN dev > 0 THEN 1 / dev END) OVER (PARTITION BY market) AS weight
FROM series JOIN falls USING (market, currency)
"""

CURRENT_REGIME_SQL = _RETURNS_SQL + """, deviations AS (
  SELECT market, n, r, CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS dev FROM returns
  WINDOW w AS (PARTITION BY market, currency ORDER BY n ROWS 19 PRECEDING)
), counted AS (
  SELECT market, n, 100 * sqrt(252) * median(dev) AS volatility FROM deviations GROUP BY market, n HAVING count(dev) > 0 AND count(r) >= 2
), judged AS (
  SELECT *, CASE WHEN count(*) OVER w < 60 THEN 'Normal' WHEN volatility >= quantile_cont(volatility, 0.80) OVER w THEN 'Stress'
                 WHEN volatility <= quantile_cont(volatility, 0.35) OVER w THEN 'Calm' ELSE 'Normal' END AS regime
  FROM counted WINDOW w AS (PARTITION BY market ORDER BY n)
), numbered AS (
  SELECT *, last_value(regime) OVER (PARTITION BY market ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest FROM judged
), runs AS (
  SELECT *, max(CASE WHEN regime <> latest THEN n END) OVER (PARTITION BY market) AS changed FROM numbered
)
SELECT market, max(rate_date) AS as_of, arg_max(regime, n) AS regime, arg_max(volatility, n) AS volatility,
       min(rate_date) AS since, CAST(count(*) AS INTEGER) AS run_dates
FROM runs JOIN dates USING (market, n) WHERE changed IS NULL OR n > changed GROUP BY market
"""
