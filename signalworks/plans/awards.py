"""Contract awards: current versions, name matching keys, golden records and concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.sources.tables import read_table

AWARD_COLS = ["award_id", "recipient_name", "recipient_uei", "awarding_agency", "award_amount", "start_date", "last_modified"]
UEI_PATTERN = "^[A-Z0-9]{12}$"


def award_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest modification per award: greatest last_modified, then amount (nulls last), then name."""
    a = read_table(spark, root, "awards")
    order = F.struct("last_modified", F.col("award_amount").isNotNull(), "award_amount", "recipient_name")
    latest = F.max_by(F.struct(*[c for c in AWARD_COLS if c != "award_id"]), order)
    return a.groupBy("award_id").agg(latest.alias("a"), F.count(F.lit(1)).cast("int").alias("versions")).select(
        "award_id", "a.*", "versions"
    )


def clean_name(col: Column) -> Column:
    """Upper-case, non-alphanumerics to spaces, white space collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.upper(col), "[^A-Z0-9]+", " "), r"\s+", " "))


def name_keys(col: Column) -> list[Column]:
    """Matching keys of a name: cleaned form, sorted tokens and acronym."""
    clean = clean_name(col)
    tokens = F.filter(F.split(clean, " "), lambda t: t != "")
    return [
        clean.alias("clean"),
        F.array_join(F.array_sort(tokens), " ").alias("sorted_tokens"),
        F.array_join(F.transform(tokens, lambda t: F.substring(t, 1, 1)), "").alias("acronym"),
    ]


def award_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matching keys for each distinct raw recipient name."""
    names = read_table(spark, root, "awards").select("recipient_name").distinct()
    return names.select("recipient_name", *name_keys(F.col("recipient_name")))


def entity_id(col: Column) -> Column:
    """Trimmed, upper-cased UEI when it is then exactly 12 letters or digits; else null."""
    u = F.upper(F.trim(col))
    return F.when(u.rlike(UEI_PATTERN), u)


def award_golden_record(spark: SparkSession, root: str) -> DataFrame:
    """One record per recipient entity: commonest name (ties alphabetical), counts, value, last update.

    The canonical name comes from a (entity, name) count table, so a large
    entity never holds its names in one in-memory map.
    """
    cur = award_current_version(spark, root).withColumn("recipient_uei", entity_id(F.col("recipient_uei"))).filter(
        F.col("recipient_uei").isNotNull()
    ).withColumn("name", F.trim("recipient_name"))
    counts = cur.groupBy("recipient_uei", "name").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("recipient_uei").orderBy(F.col("_n").desc(), F.col("name").asc()))
    canonical = counts.withColumn("_r", rank).groupBy("recipient_uei").agg(
        F.max(F.when(F.col("_r") == 1, F.col("name"))).alias("canonical_name"),
        F.count(F.lit(1)).alias("name_variants"),
    )
    facts = cur.groupBy("recipient_uei").agg(
        F.count_distinct("award_id").alias("awards"),
        F.count_distinct("awarding_agency").alias("agencies"),
        F.coalesce(F.sum("award_amount"), F.lit(0.0)).alias("total_amount"),
        F.max("last_modified").alias("last_modified"),
    )
    return canonical.join(facts, "recipient_uei").select(
        "recipient_uei", "canonical_name", "name_variants", "awards", "agencies", "total_amount", "last_modified"
    )


def award_agency_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top-1 and top-5 shares, HHI (x 10,000) and effective count of recipients per agency."""
    cur = award_current_version(spark, root).withColumn("entity", entity_id(F.col("recipient_uei")))
    pos = cur.filter(F.col("entity").isNotNull() & (F.col("award_amount") > 0))
    per = pos.groupBy("awarding_agency", "entity").agg(F.sum("award_amount").alias("amount"))
    agency = Window.partitionBy("awarding_agency")
    ranked = per.select(
        "awarding_agency",
        "amount",
        (F.col("amount") / F.sum("amount").over(agency)).alias("share"),
        F.row_number().over(agency.orderBy(F.col("amount").desc(), F.col("entity").asc())).alias("_r"),
    )
    out = ranked.groupBy("awarding_agency").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("amount").alias("total_amount"),
        F.max("share").alias("top1_share"),
        F.sum(F.when(F.col("_r") <= 5, F.col("share"))).alias("top5_share"),
        F.sum(F.col("share") * F.col("share")).alias("_ss"),
    )
    return out.select(
        "awarding_agency", "entities", "total_amount", "top1_share", "top5_share",
        (F.lit(10000.0) * F.col("_ss")).alias("hhi"), (F.lit(1.0) / F.col("_ss")).alias("effective_count"),
    )


_CURRENT = """
SELECT award_id, arg_max(struct_pack(recipient_name := recipient_name, recipient_uei := recipient_uei,
         awarding_agency := awarding_agency, award_amount := award_amount, start_date := start_date,
         last_modified := last_modified),
       struct_pack(a := last_modified, b := award_amount IS NOT NULL, c := coalesce(award_amount, 0), d := recipient_name)) AS r,
       CAST(count(*) AS INTEGER) AS versions
FROM awards GROUP BY award_id
"""
AWARD_CURRENT_VERSION_SQL = f"""
SELECT award_id, r.recipient_name, r.recipient_uei, r.awarding_agency, r.award_amount, r.start_date,
       r.last_modified AT TIME ZONE 'UTC' AS last_modified, versions FROM ({_CURRENT})
"""

AWARD_NAME_KEYS_SQL = """
WITH n AS (SELECT DISTINCT recipient_name FROM awards),
c AS (SELECT recipient_name, trim(regexp_replace(regexp_replace(upper(recipient_name), '[^A-Z0-9]+', ' ', 'g'), '\\s+', ' ', 'g')) AS clean FROM n),
t AS (SELECT *, list_filter(string_split(clean, ' '), lambda x: x <> '') AS tok FROM c)
SELECT recipient_name, clean, array_to_string(list_sort(tok), ' ') AS sorted_tokens,
       array_to_string(list_transform(tok, lambda x: substr(x, 1, 1)), '') AS acronym FROM t
"""

_ENTITY = f"""
SELECT *, trim(recipient_name) AS name FROM (
  SELECT award_id, r.recipient_name, CASE WHEN regexp_full_match(upper(trim(r.recipient_uei)), '[A-Z0-9]{{12}}')
         THEN upper(trim(r.recipient_uei)) END AS recipient_uei, r.awarding_agency, r.award_amount,
         r.last_modified AT TIME ZONE 'UTC' AS last_modified
  FROM ({_CURRENT})) WHERE recipient_uei IS NOT NULL
"""
AWARD_GOLDEN_RECORD_SQL = f"""
WITH e AS ({_ENTITY}),
c AS (SELECT recipient_uei, name, count(*) AS n FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY recipient_uei ORDER BY n DESC, name ASC) AS rk FROM c),
k AS (SELECT recipient_uei, max(name) FILTER (WHERE rk = 1) AS canonical_name, count(*) AS name_variants FROM r GROUP BY 1),
f AS (SELECT recipient_uei, count(DISTINCT award_id) AS awards, count(DISTINCT awarding_agency) AS agencies,
             coalesce(sum(award_amount), 0.0) AS total_amount, max(last_modified) AS last_modified FROM e GROUP BY 1)
SELECT recipient_uei, canonical_name, name_variants, awards, agencies, total_amount, last_modified FROM k JOIN f USING (recipient_uei)
"""

AWARD_AGENCY_CONCENTRATION_SQL = f"""
WITH e AS ({_ENTITY}),
p AS (SELECT awarding_agency, recipient_uei, sum(award_amount) AS amount FROM e WHERE award_amount > 0 GROUP BY 1, 2),
s AS (SELECT *, amount / sum(amount) OVER (PARTITION BY awarding_agency) AS share,
             row_number() OVER (PARTITION BY awarding_agency ORDER BY amount DESC, recipient_uei ASC) AS rk FROM p)
SELECT awarding_agency, count(*) AS entities, sum(amount) AS total_amount, max(share) AS top1_share,
       sum(share) FILTER (WHERE rk <= 5) AS top5_share, 10000.0 * sum(share * share) AS hhi, 1.0 / sum(share * share) AS effective_count
FROM s GROUP BY awarding_agency
"""
