"""Product recall notices: quarantine, a text model for the recall class, routing by confidence and drift."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.contracts import all_failed_rules
from signalworks.operators.drift import categorical_psi
from signalworks.operators.evaluation import classification_report, reliability_table, selective_accuracy
from signalworks.operators.ordering import time_split
from signalworks.operators.publish import one_row, publish
from signalworks.operators.stored import stored
from signalworks.operators.term_mentions import term_mentions
from signalworks.operators.text_features import with_bigrams, word_tokens
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

CLASSES = ["Class I", "Class II", "Class III"]
DOMAINS = ["food", "drug", "device"]
#: Fewer words than these say too little about a product or a reason.
PRODUCT_WORDS, REASON_WORDS = 2, 3
TRAIN_SHARE, CALIBRATION_SHARE = 0.60, 0.15
VOCABULARY = 1 << 15
TERMS = 10
TERM_NOTICES = 5
#: Share of accepted notices whose class should be right.
ACCURACY = 0.8
LEVELS = 10
TEMPERATURES = [0.25 * 1.15**i for i in range(21)]


def checked_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every notice with trimmed texts, its class in standard spelling and all rules it breaks in ``reasons`` (null: valid).

    A recall number counts once per domain: later notices break ``repeated_number``.
    """
    clean = {c: F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"\s+", " ")) for c in (
        "recall_number", "classification", "recalling_firm", "product_description", "reason_for_recall")}
    notices = read_table(spark, root, "recall_notices").withColumns({**clean, "domain": F.lower(F.trim("domain"))})
    spelled = F.coalesce(*[F.when(F.upper("classification") == c.upper(), F.lit(c)) for c in CLASSES])
    notices = notices.withColumns({
        "recall_class": spelled,
        "report_day": F.when(F.col("report_date").rlike("^[0-9]{8}$"), F.try_to_timestamp("report_date", F.lit("yyyyMMdd"))).cast("date"),
        "first_notice": F.min("notice_no").over(Window.partitionBy("domain", "recall_number")),
    })
    rules = [
        ("missing_number", F.col("recall_number") != ""),
        ("repeated_number", F.col("notice_no") == F.col("first_notice")),
        ("domain", F.col("domain").isin(DOMAINS)),
        ("class", F.col("recall_class").isNotNull()),
        ("report_date", F.col("report_day").isNotNull()),
        ("short_product", F.size(word_tokens(F.col("product_description"))) >= PRODUCT_WORDS),
        ("short_reason", F.size(word_tokens(F.col("reason_for_recall"))) >= REASON_WORDS),
    ]
    return notices.withColumn("reasons", all_failed_rules(rules)).drop("first_notice")


def notice_documents(checked: DataFrame) -> DataFrame:
    """Valid notices with their words and word pairs, label (place of the class) and split by report date."""
    text = F.concat_ws(" ", "domain", "product_description", "reason_for_recall", "recalling_firm")
    valid = checked.where("reasons IS NULL").dropDuplicates(["notice_no"]).select(
        "notice_no", "recall_number", "domain", "report_day", "recall_class", word_tokens(text).alias("words"),
        (F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("recall_class")) - 1).cast("double").alias("label"),
    ).withColumn("terms", with_bigrams(F.col("words")))
    return time_split(valid, ["report_day", "notice_no"], F.unix_date("report_day"), TRAIN_SHARE, CALIBRATION_SHARE)


def _balanced(train: DataFrame) -> DataFrame:
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weight = F.coalesce(*[F.when(F.col("label") == y, F.lit(sum(sizes.values()) / len(sizes) / n)) for y, n in sizes.items()])
    return train.withColumn("weight", weight)


def softmax(margins, temperature: float):
    """Class probabilities from an array of margins divided by ``temperature``."""
    powers = F.transform(margins, lambda m: F.exp((m - F.array_max(margins)) / temperature))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def best_temperature(rows: DataFrame) -> float:
    """The temperature with the smallest log loss on rows with ``margins`` and ``label``; 1 without rows."""
    chance = [F.greatest(softmax(F.col("margins"), t)[F.col("label").cast("int")], F.lit(1e-15)) for t in TEMPERATURES]
    losses = rows.agg(*[-F.avg(F.log(p)) for p in chance]).first()
    return min(zip(losses, TEMPERATURES))[1] if losses[0] is not None else 1.0


def confidence_levels(calibration: DataFrame) -> list[float]:
    """Confidences that part the calibration rows into ``LEVELS`` equal shares, from 0."""
    found = calibration.agg(F.percentile_approx("confidence", [at / LEVELS for at in range(1, LEVELS)], 10_000)).first()[0]
    return sorted({0.0, *(found or [])})


def acceptance_level(accuracy: DataFrame) -> float:
    """The lowest level from which on enough predictions are right; 1 if there is none."""
    good = [row["threshold"] for row in accuracy.collect() if row["accuracy"] is not None and row["accuracy"] >= ACCURACY]
    return min(good, default=1.0)


def text_drift(rows: DataFrame) -> DataFrame:
    """Share of test words that training never saw."""
    known = rows.where("split = 'train'").select(F.explode("words").alias("word")).distinct().withColumn("known", F.lit(True))
    words = rows.where("split = 'test'").select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.join(known, "word", "left").agg(F.try_divide(F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)), F.sum("n")).alias("unseen_words"))


def product_recall_classification(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class, confidence and decision (accept or review) for every valid notice; reports are published beside it."""
    checked = checked_notices(spark, root)
    rows = stored(spark, notice_documents(checked), "notice-documents")
    train = rows.where("split = 'train'")
    counter = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=VOCABULARY, minDF=2.0).fit(train)
    idf = IDF(inputCol="counts", outputCol="features").fit(counter.transform(train))
    features = stored(spark, idf.transform(counter.transform(rows)).drop("counts", "terms", "words"), "notice-features")
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.05, standardization=False, maxIter=60).fit(
        _balanced(features.where("split = 'train'"))
    )
    scored = model.transform(features).withColumn("margins", vector_to_array("rawPrediction")).drop("features", "rawPrediction", "probability")
    temperature = best_temperature(scored.where("split = 'calibration'"))
    chances = scored.withColumn("chances", softmax(F.col("margins"), temperature))
    confidence = F.array_max("chances")
    judged = chances.where("split = 'calibration'").select(
        confidence.alias("confidence"), (F.col("prediction") == F.col("label")).alias("correct")
    )
    levels = confidence_levels(judged)
    accept = acceptance_level(selective_accuracy(judged, "confidence", "correct", levels))
    routed = chances.select(
        "notice_no", "recall_number", "domain", "split", "recall_class",
        F.array(*[F.lit(c) for c in CLASSES])[F.col("prediction").cast("int")].alias("predicted_class"), confidence.alias("confidence"),
        F.when(confidence >= accept, "accept").otherwise("review").alias("decision"),
    )
    test = routed.where("split = 'test'").withColumn("correct", F.col("recall_class") == F.col("predicted_class"))
    layers = {
        "routed": routed,
        "quarantine": checked.where("reasons IS NOT NULL"),
        "temperature": one_row(spark, {"temperature": temperature, "accepted_from": accept}),
        "class_report": classification_report(test, "recall_class", "predicted_class"),
        "reliability": reliability_table(test, "confidence", "correct"),
        "selective": selective_accuracy(test, "confidence", "correct", levels),
        "top_terms": strongest_terms(spark, model, counter.vocabulary),
        "mix_drift": categorical_psi(rows.where("split <> 'calibration'"), ["domain", "recall_class"], F.col("split") == "train"),
        "text_drift": text_drift(rows),
    }
    return publish(spark, layers, run_dir(spark, "product_recall_classification"), "routed")


def recall_term_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Which words and word pairs of recall reasons stand out in each class of recall.

    The terms are those that the reasons of at least ``TERM_NOTICES`` valid notices
    share. Each is counted wherever a notice mentions it, in the product
    description too. ``lift`` compares the share of the class among the notices that mention
    the term with its share among all: above 1, the term speaks for the class.
    """
    notices = stored(spark, checked_notices(spark, root).where("reasons IS NULL"), "valid-notices")
    reasons = notices.select("notice_no", F.explode(F.array_distinct(with_bigrams(word_tokens(F.col("reason_for_recall"))))).alias("term"))
    terms = reasons.groupBy("term").agg(F.count("*").alias("notices")).where(F.col("notices") >= TERM_NOTICES)
    texts = notices.select(F.col("notice_no").alias("id"), F.concat_ws(" __ ", "product_description", "reason_for_recall").alias("text"))
    found = term_mentions(spark, texts, terms).join(notices.select(F.col("notice_no").alias("id"), "recall_class"), "id")
    counts = found.groupBy("term", "recall_class").agg(F.count("*").alias("notices"), F.sum("mentions").alias("mentions"))
    sizes = notices.groupBy("recall_class").agg(F.count("*").alias("size"))
    shares = sizes.select("recall_class", (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("class_share"))
    share = F.col("notices") / F.sum("notices").over(Window.partitionBy("term"))
    return counts.withColumn("share", share).join(F.broadcast(shares), "recall_class").select(
        "term", "recall_class", "notices", "mentions", (F.col("share") / F.col("class_share")).alias("lift")
    )


def strongest_terms(spark: SparkSession, model, vocabulary: list[str]) -> DataFrame:
    """The terms that speak most for each class."""
    weights = model.coefficientMatrix.toArray()
    found = [(CLASSES[i], vocabulary[j], float(row[j])) for i, row in enumerate(weights) for j in (-row).argsort()[:TERMS]]
    return spark.createDataFrame(found, "recall_class string, term string, weight double")
