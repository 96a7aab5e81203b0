"""Supplier entity resolution: link award rows without a valid entity id to golden records.

Golden records (one per valid entity id) form the reference index, searched by
exact character TF-IDF cosine. Awards that do carry a valid id show how the
same supplier is really spelled elsewhere; these spellings are the labelled
examples. Half of them set how certain a match must be for linking without
review, the other half measure the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.functions.hashing import hex_prefix_bucket
from signalworks.operators.name_match import best_two, fit_index, query_vectors, top_k_matches
from signalworks.operators.publish import one_row, publish
from signalworks.operators.stored import stored
from signalworks.plans.awards import award_current_version, award_golden_record, award_name_keys, clean_name, entity_id
from signalworks.session import run_dir

TOP_K = 5
TARGET_ACCURACY = 0.98
#: Character groups in more of the names compared at a time are multiplied as a matrix.
RARE_GRAM_NAMES = 100
#: Certainties are counted in steps of this size to find the threshold.
CERTAINTY_STEP = 0.002


def reference_names(spark: SparkSession, root: str) -> DataFrame:
    """Entity id, canonical name and its cleaned text for every golden record."""
    golden = award_golden_record(spark, root)
    return stored(spark, golden.select("recipient_uei", "canonical_name", clean_name(F.col("canonical_name")).alias("name_text")), "golden-names")


def known_spellings(spark: SparkSession, root: str, reference: DataFrame) -> DataFrame:
    """Other spellings of golden records among awards with a valid id: ``spelling``, ``true_id``, ``held_out``."""
    awards = award_current_version(spark, root)
    pairs = awards.select(F.col("recipient_name").alias("spelling"), entity_id(F.col("recipient_uei")).alias("true_id"))
    pairs = pairs.where("true_id IS NOT NULL AND spelling IS NOT NULL").distinct()
    names = reference.select(F.col("recipient_uei").alias("true_id"), "canonical_name")
    others = pairs.join(names, "true_id").where("spelling <> canonical_name")
    return others.select("spelling", "true_id", (hex_prefix_bucket(F.col("spelling"), 2) == 1).alias("held_out"))


def nearest_records(names: DataFrame, name: str, reference: DataFrame) -> DataFrame:
    """The closest golden record of each distinct name: ``best_id``, ``score``, ``margin`` and ``certainty``.

    Certainty adds the lead over the runner-up to the score, so that a close
    second lowers it as much as a poor match does.
    """
    spark = reference.sparkSession
    postings, stats = (stored(spark, table, "name-index") for table in fit_index(reference, "recipient_uei", "name_text"))
    asked = names.select(name).distinct().withColumn("name_text", clean_name(F.col(name)))
    vectors = query_vectors(asked, name, "name_text", stats)
    top = stored(spark, top_k_matches(vectors, postings, stats, name, "recipient_uei", TOP_K, RARE_GRAM_NAMES), "name-matches")
    return best_two(top, name, "recipient_uei").withColumn("certainty", F.col("score") + F.col("margin"))


def link_certainty(examples: DataFrame) -> float:
    """The lowest certainty above which the examples' matches reach the target accuracy; infinite if none does."""
    step = F.floor(F.col("certainty") / CERTAINTY_STEP).alias("step")
    counts = examples.where("certainty IS NOT NULL").groupBy(step).agg(F.count("*").alias("n"), F.count_if("correct").alias("right"))
    total = right = 0
    lowest = float("inf")
    for row in counts.orderBy(F.desc("step")).collect():
        total, right = total + row["n"], right + row["right"]
        if right >= TARGET_ACCURACY * total:
            lowest = row["step"] * CERTAINTY_STEP
    return lowest


def _accepted(certainty: float) -> Column:
    return F.coalesce(F.col("certainty") >= F.lit(certainty), F.lit(False))


def matched_spellings(spark: SparkSession, root: str, reference: DataFrame) -> tuple[DataFrame, float]:
    """Every known spelling with its match and whether it would be linked, and the certainty that linking takes."""
    known = stored(spark, known_spellings(spark, root, reference), "known-spellings")
    matched = known.join(nearest_records(known, "spelling", reference), "spelling", "left")
    matched = stored(spark, matched.withColumn("correct", F.coalesce(F.col("best_id") == F.col("true_id"), F.lit(False))), "matched-spellings")
    certainty = link_certainty(matched.where("NOT held_out"))
    return matched.withColumn("linked", _accepted(certainty)), certainty


def match_quality(matched: DataFrame) -> DataFrame:
    """On held-out spellings: share matched right, share linked, and accuracy of what is linked."""
    return matched.where("held_out").agg(
        F.count("*").alias("spellings"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(F.col("linked").cast("double")).alias("linked_share"),
        F.try_divide(F.count_if(F.col("linked") & F.col("correct")), F.count_if("linked")).cast("double").alias("linked_accuracy"),
    )


def link_awards(spark: SparkSession, root: str, reference: DataFrame, certainty: float) -> DataFrame:
    """Every current award without a valid entity id with its best golden record, score, margin and route."""
    awards = award_current_version(spark, root).where(entity_id(F.col("recipient_uei")).isNull()).select("award_id", "recipient_name")
    best = nearest_records(awards.where("recipient_name IS NOT NULL"), "recipient_name", reference)
    golden = reference.select(F.col("recipient_uei").alias("best_id"), F.col("canonical_name").alias("matched_name"))
    return awards.join(best, "recipient_name", "left").join(golden, "best_id", "left").select(
        "award_id", "recipient_name", F.col("best_id").alias("matched_uei"), "matched_name", "score", "margin",
        F.when(_accepted(certainty), F.lit("auto-link")).otherwise(F.lit("human-review")).alias("route"),
    )


def award_entity_match(spark: SparkSession, root: str) -> DataFrame:
    """Award rows lacking a valid entity id, linked to golden records or routed to review."""
    reference = reference_names(spark, root)
    return link_awards(spark, root, reference, matched_spellings(spark, root, reference)[1])


def supplier_resolution_product(spark: SparkSession, root: str) -> DataFrame:
    """Publish golden records, name keys, the measured matching quality and the match decisions; return the decisions."""
    reference = reference_names(spark, root)
    matched, certainty = matched_spellings(spark, root, reference)
    layers = {
        "current_awards": award_current_version(spark, root),
        "golden_records": award_golden_record(spark, root),
        "name_keys": award_name_keys(spark, root),
        "known_spellings": matched,
        "thresholds": one_row(spark, {"certainty": certainty}),
        "metrics": match_quality(matched),
        "matches": link_awards(spark, root, reference, certainty),
    }
    return publish(spark, layers, run_dir(spark, "supplier_resolution_product"), "matches")
