"""Tag suggestion: one binary text model per common training tag; suggest up to three or abstain."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.ordering import time_split
from signalworks.operators.text_features import word_tokens
from signalworks.operators.publish import one_row, publish
from signalworks.operators.stored import stored
from signalworks.plans.questions import (
    question_clean_text, question_documents, question_tag_bridge, question_tag_quarantine, question_tags,
)
from signalworks.session import run_dir

LABEL_TAGS = 12
MAX_SUGGESTIONS = 3
MIN_PROBABILITY = 0.35
TRAIN_SHARE, CAL_SHARE = 0.70, 0.15
HASH_FEATURES = 1 << 16
REG_PARAM = 0.01


def tagged_questions(spark: SparkSession, root: str) -> DataFrame:
    """The questions of the tag bridge with tokens, tag list and time split; quarantined ones take no part."""
    tags = question_tags(spark, root).filter("reasons = ''").select("question_id", "creation_date", "tag_list")
    docs = question_documents(spark, root).select("question_id", "doc")
    q = tags.join(docs, "question_id").withColumn("tokens", word_tokens(F.col("doc")))
    return time_split(q, ["creation_date", "question_id"], F.floor(F.col("creation_date") / 86400), TRAIN_SHARE, CAL_SHARE)


def label_set(train: DataFrame, k: int = LABEL_TAGS) -> list[str]:
    """The ``k`` commonest training tags, ties by tag (a bounded list)."""
    counts = train.select(F.explode("tag_list").alias("tag")).groupBy("tag").count()
    return [r["tag"] for r in counts.orderBy(F.col("count").desc(), F.col("tag").asc()).limit(k).collect()]


def score_tags(spark: SparkSession, root: str, reg_param: float = REG_PARAM) -> tuple[DataFrame, list[str]]:
    """Per-tag probabilities for every valid question (columns p_0 ... p_k-1) and the label tags."""
    q = tagged_questions(spark, root)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES).transform(q)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(tf.filter(F.col("split") == "train"))
    data = stored(spark, idf.transform(tf).drop("tf", "tokens"), "tag-features")
    labels = label_set(data.filter(F.col("split") == "train"))
    scored = data
    train_rows = data.filter(F.col("split") == "train").select("tag_list", "features").persist()
    for i, tag in enumerate(labels):
        y = F.array_contains("tag_list", F.lit(tag)).cast("double")
        train = train_rows.withColumn("y", y)
        lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg_param, standardization=False, maxIter=50,
                                probabilityCol=f"_prob{i}", rawPredictionCol=f"_raw{i}", predictionCol=f"_pred{i}")
        model = lr.fit(train)
        scored = model.transform(scored).withColumn(f"p_{i}", vector_to_array(f"_prob{i}")[1]).drop(f"_prob{i}", f"_raw{i}", f"_pred{i}")
    train_rows.unpersist()
    return scored.drop("features"), labels


def suggest(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Suggestions for every test question from per-tag probabilities, with its true tags kept for evaluation."""
    pairs = F.array(*[F.struct(F.col(f"p_{i}").alias("p"), F.lit(t).alias("tag")) for i, t in enumerate(labels)])
    ranked = F.sort_array(F.filter(pairs, lambda x: x["p"] >= MIN_PROBABILITY), asc=False)
    test = scored.filter(F.col("split") == "test")
    return test.select(
        "question_id",
        F.transform(F.slice(ranked, 1, MAX_SUGGESTIONS), lambda x: x["tag"]).alias("suggested"),
        F.array_max(F.transform(pairs, lambda x: x["p"])).alias("top_probability"),
        "tag_list",
    )


def tag_suggestions(spark: SparkSession, root: str, **params) -> tuple[DataFrame, list[str]]:
    """Suggestions for every test question, with its true tags kept for evaluation."""
    scored, labels = score_tags(spark, root, **params)
    return suggest(scored, labels), labels


def question_tag_suggester(spark: SparkSession, root: str) -> DataFrame:
    """Up to three label tags with probability >= 0.35 per test question, highest first; empty to abstain.

    Metrics per label and over all suggestions, and what a higher threshold would do, are published beside them.
    """
    scored, labels = score_tags(spark, root)
    layers = suggestion_layers(stored(spark, scored, "tag-scores"), labels)
    return publish(spark, layers, run_dir(spark, "question_tag_suggester"), "suggestions").select("question_id", "suggested", "top_probability")


def suggestion_layers(scored: DataFrame, labels: list[str]) -> dict[str, DataFrame]:
    """The suggestions and every report on them."""
    suggestions = suggest(scored, labels)
    return {
        "suggestions": suggestions.select("question_id", "suggested", "top_probability", (F.size("suggested") == 0).alias("abstained")),
        "metrics": tag_suggestion_metrics(suggestions, labels),
        "label_metrics": tag_label_metrics(scored, labels),
        "selective_policy": selective_policy(suggestions),
    }


def tag_suggestion_metrics(suggestions: DataFrame, labels: list[str]) -> DataFrame:
    """Precision of the (up to three) suggestions and recall at 3 over test questions that carry a label tag,
    with the commonest tag's share as the baseline."""
    lab = F.array(*[F.lit(t) for t in labels])
    s = suggestions.withColumn("true_labels", F.array_intersect("tag_list", lab)).filter(F.size("true_labels") > 0)
    hits = F.size(F.array_intersect("suggested", "true_labels"))
    return s.agg(
        F.try_divide(F.sum(hits), F.sum(F.size("suggested"))).cast("double").alias("precision_at_3"),
        F.avg(hits / F.lit(float(MAX_SUGGESTIONS))).alias("hits_per_3"),
        F.avg(hits / F.size("true_labels")).alias("recall_at_3"),
        F.avg(F.array_contains("tag_list", F.lit(labels[0])).cast("double")).alias("commonest_tag_share"),
        F.count(F.lit(1)).alias("questions"),
    )


def question_tag_product(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts, bridge tags, train per-tag models and publish suggestions (or abstentions) with their metrics."""
    scored, labels = score_tags(spark, root)
    layers = {
        "clean_text": question_clean_text(spark, root),
        "tag_bridge": question_tag_bridge(spark, root),
        "tag_quarantine": question_tag_quarantine(spark, root),
        "label_tags": spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "position int, tag string"),
        **suggestion_layers(stored(spark, scored, "tag-scores"), labels),
    }
    return publish(spark, layers, run_dir(spark, "question_tag_product"), "suggestions")


def tag_label_metrics(scored: DataFrame, labels: list[str], threshold: float = MIN_PROBABILITY) -> DataFrame:
    """Micro and macro F1 of the per-tag decisions at ``threshold`` and the mean Brier score over test questions."""
    test = scored.filter(F.col("split") == "test")
    aggs = []
    for i, tag in enumerate(labels):
        y, p = F.array_contains("tag_list", F.lit(tag)), F.col(f"p_{i}")
        aggs += [
            F.count_if(y & (p >= threshold)).alias(f"tp{i}"), F.count_if(~y & (p >= threshold)).alias(f"fp{i}"),
            F.count_if(y & (p < threshold)).alias(f"fn{i}"), F.avg((p - y.cast("double")) ** 2).alias(f"b{i}"),
        ]
    row = test.agg(*aggs).first()
    tp, fp, fn = ([row[f"{k}{i}"] for i in range(len(labels))] for k in ("tp", "fp", "fn"))
    f1 = [2 * a / (2 * a + b + c) if (2 * a + b + c) else 0.0 for a, b, c in zip(tp, fp, fn)]
    micro_den = 2 * sum(tp) + sum(fp) + sum(fn)
    briers = [row[f"b{i}"] for i in range(len(labels)) if row[f"b{i}"] is not None]
    return one_row(scored.sparkSession, {
        "micro_f1": 2 * sum(tp) / micro_den if micro_den else 0.0,
        "macro_f1": sum(f1) / len(f1) if f1 else 0.0,
        "brier": sum(briers) / len(briers) if briers else 0.0,
    })


def selective_policy(suggestions: DataFrame, thresholds: tuple[float, ...] = (0.35, 0.50, 0.65, 0.80)) -> DataFrame:
    """Per threshold on top_probability: share of test questions answered and precision of their suggestions."""
    s = suggestions.withColumn("_hits", F.size(F.array_intersect("suggested", "tag_list"))).withColumn("_n", F.size("suggested"))
    rows = []
    for t in thresholds:
        answered = (F.col("top_probability") >= t) & (F.col("_n") > 0)
        rows.append(F.struct(
            F.lit(t).alias("min_top_probability"),
            F.avg(answered.cast("double")).alias("coverage"),
            F.try_divide(F.sum(F.when(answered, F.col("_hits"))), F.sum(F.when(answered, F.col("_n")))).cast("double").alias("precision"),
        ))
    return s.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))
