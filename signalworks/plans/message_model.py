"""Spam triage model over redacted messages: group split, text model, calibration, thresholds, routing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, HashingTF, IDF, StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.functions.hashing import digest_bucket
from signalworks.operators.drift import numeric_psi
from signalworks.operators.evaluation import confusion_by_threshold, ranking_quality, threshold_grid
from signalworks.operators.publish import one_row, publish
from signalworks.operators.text_features import char_grams, with_bigrams, word_tokens
from signalworks.operators.stored import stored
from signalworks.plans.messages import (
    message_leakage_audit, message_normalize_dedup, message_pii_redaction, message_quarantine,
)
from signalworks.session import run_dir

BLOCK_PRECISION = 0.95
ALLOW_SPAM_SHARE = 0.01
DEFAULT_BLOCK = 0.90
DEFAULT_ALLOW = 0.10
HASH_FEATURES = 1 << 15
VOCABULARY = 1 << 15
TERMS_PER_CLASS = 15
REG_PARAM = 0.003
SHAPE_FEATURES = ["length", "token_count", "digit_ratio", "upper_ratio", "pii_tokens"]
SIGNAL_FEATURES = ["n_url", "n_email", "n_phone", "n_money", "n_caps_words"]
MIN_DOC_FREQ = 3
CHAR_WEIGHT = 0.5


def labelled_messages(spark: SparkSession, root: str) -> DataFrame:
    """Kept (first-of-group) lines with redacted text, label, split and shape features.

    The split reads the repeat group's digest, so copies of a text never land in two
    splits: prefix mod 10 gives 0-6 train, 7 calibration, 8-9 test.
    """
    groups = message_normalize_dedup(spark, root).filter("keep").select("line_no", "label", "group_hash")
    red = message_pii_redaction(spark, root)
    bucket = digest_bucket(F.col("group_hash"), 10)
    split = F.when(bucket <= 6, F.lit("train")).when(bucket == 7, F.lit("calibration")).otherwise(F.lit("test"))
    return groups.join(red, "line_no").select(
        "line_no", split.alias("split"), (F.col("label") == "spam").cast("double").alias("y"), "redacted", *SHAPE_FEATURES
    ).withColumns({
        "words": with_bigrams(word_tokens(F.col("redacted"))),
        "chars": char_grams(word_tokens(F.col("redacted"))),
        "n_url": F.regexp_count("redacted", F.lit("<URL>")).cast("double"),
        "n_email": F.regexp_count("redacted", F.lit("<EMAIL>")).cast("double"),
        "n_phone": F.regexp_count("redacted", F.lit("<PHONE>")).cast("double"),
        "n_money": F.regexp_count("redacted", F.lit("<MONEY>")).cast("double"),
        "n_caps_words": F.regexp_count("redacted", F.lit(r"\b(?!URL\b|EMAIL\b|PHONE\b|MONEY\b)[A-Z]{3,}\b")).cast("double"),
    })


def _pipeline(reg_param: float = REG_PARAM, min_doc_freq: int = MIN_DOC_FREQ, use_chars: bool = True,
              char_weight: float = CHAR_WEIGHT) -> Pipeline:
    """Word and hashed character TF-IDF (rare terms pruned) plus standardised shape and signal counts.

    The character block is scaled by ``char_weight`` before the L2 penalty,
    so its many sparse grams cannot drown the word and shape signals.
    """
    text = ["x_w", "x_cw"] if use_chars else ["x_w"]
    stages = [
        CountVectorizer(inputCol="words", outputCol="tf_w", vocabSize=VOCABULARY, minDF=float(min_doc_freq)),
        IDF(inputCol="tf_w", outputCol="x_w"),
    ]
    if use_chars:
        stages += [
            HashingTF(inputCol="chars", outputCol="tf_c", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf_c", outputCol="x_c", minDocFreq=min_doc_freq),
            ElementwiseProduct(inputCol="x_c", outputCol="x_cw", scalingVec=Vectors.dense([char_weight] * HASH_FEATURES)),
        ]
    stages += [
        VectorAssembler(inputCols=SHAPE_FEATURES + SIGNAL_FEATURES, outputCol="shape_raw"),
        StandardScaler(inputCol="shape_raw", outputCol="shape", withMean=True, withStd=True),
        VectorAssembler(inputCols=[*text, "shape"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=reg_param, maxIter=50, standardization=False),
    ]
    return Pipeline(stages=stages)


@dataclass
class SpamModel:
    scored: DataFrame
    block: float
    allow: float
    platt: tuple[float, float]
    terms: DataFrame


def strongest_terms(spark: SparkSession, model) -> DataFrame:
    """The words and word pairs that speak most for each class; a positive coefficient means spam."""
    words = model.stages[0].vocabulary
    ranked = sorted(zip((float(c) for c in model.stages[-1].coefficients.toArray()), words))
    rows = [("ham", w, c) for c, w in ranked[:TERMS_PER_CLASS] if c < 0] + [("spam", w, c) for c, w in ranked[::-1][:TERMS_PER_CLASS] if c > 0]
    return spark.createDataFrame(rows, "label string, term string, coefficient double")


def _balanced_weights(train: DataFrame) -> DataFrame:
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p")).first()
    n, p = counts["n"], counts["p"] or 0
    w_pos = n / (2.0 * p) if p else 1.0
    w_neg = n / (2.0 * (n - p)) if n - p else 1.0
    return train.withColumn("w", F.when(F.col("y") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def _smoothed(cal: DataFrame) -> DataFrame:
    """Each calibration row once per class, weighed by Platt's targets (n + 1) / (n + 2) for its own class of n rows.

    With hard targets a set that the margin separates gives an endless slope, and all scores end at 0 or 1.
    """
    sizes = cal.groupBy("y").agg(((F.count("*") + 1) / (F.count("*") + 2)).alias("own"))
    sides = F.array(
        F.struct(F.col("y").alias("target"), F.col("own").alias("share")),
        F.struct((1 - F.col("y")).alias("target"), (1 - F.col("own")).alias("share")),
    )
    return cal.join(F.broadcast(sizes), "y").select("margin", F.inline(sides))


def choose_thresholds(cal: DataFrame, score: str = "p_spam", label: str = "y") -> tuple[float, float]:
    """Block at the lowest threshold with precision >= 0.95; allow below the highest with spam share <= 0.01."""
    table = confusion_by_threshold(cal, score, label, threshold_grid())
    row = table.agg(
        F.min(F.when((F.col("tp") + F.col("fp") > 0) & (F.col("tp") >= BLOCK_PRECISION * (F.col("tp") + F.col("fp"))), F.col("threshold"))).alias("block"),
        F.max(F.when((F.col("fn") + F.col("tn") > 0) & (F.col("fn") <= ALLOW_SPAM_SHARE * (F.col("fn") + F.col("tn"))), F.col("threshold"))).alias("allow"),
    ).first()
    block = row["block"] if row["block"] is not None else DEFAULT_BLOCK
    allow = row["allow"] if row["allow"] is not None else DEFAULT_ALLOW
    if allow >= block:
        mid = (allow + block) / 2
        block, allow = round(mid + 0.01, 10), round(mid - 0.01, 10)
    return block, allow


def train_spam_model(spark: SparkSession, root: str, **params) -> SpamModel:
    data = stored(spark, labelled_messages(spark, root), "labelled-messages")
    train = _balanced_weights(data.filter(F.col("split") == "train"))
    model = _pipeline(**params).fit(train)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    scored = model.transform(data).select("line_no", "split", "y", margin.alias("margin"), *SHAPE_FEATURES)
    cal = scored.filter(F.col("split") == "calibration")
    platt_fit = LogisticRegression(featuresCol="mf", labelCol="target", weightCol="share", regParam=0.0).fit(
        VectorAssembler(inputCols=["margin"], outputCol="mf").transform(_smoothed(cal))
    )
    a, b = float(platt_fit.coefficients[0]), float(platt_fit.intercept)
    scored = scored.withColumn("p_spam", F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b)))))
    block, allow = choose_thresholds(scored.filter(F.col("split") == "calibration"))
    decision = F.when(F.col("p_spam") >= block, F.lit("block")).when(F.col("p_spam") < allow, F.lit("allow")).otherwise(F.lit("review"))
    return SpamModel(scored=scored.withColumn("decision", decision), block=block, allow=allow, platt=(a, b), terms=strongest_terms(spark, model))


def message_spam_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every kept message: split, calibrated spam probability and triage decision; the test reports are published beside it."""
    model = train_spam_model(spark, root)
    layers = {"scored": model.scored.select("line_no", "split", "p_spam", "decision"), **spam_model_report(model)}
    return publish(spark, layers, run_dir(spark, "message_spam_classifier"), "scored")


def spam_model_report(model: SpamModel) -> dict[str, DataFrame]:
    """Test ranking quality, shape-feature drift between train and test, and the strongest terms per class."""
    test = model.scored.filter(F.col("split") == "test")
    both = model.scored.filter(F.col("split").isin("train", "test"))
    return {
        "test_quality": ranking_quality(test, "p_spam", "y"),
        "shape_drift": numeric_psi(both, SHAPE_FEATURES, F.col("split") == "train", bins=10, closed="right", floor=1e-6),
        "strongest_terms": model.terms,
    }


def message_triage_product(spark: SparkSession, root: str) -> DataFrame:
    """Parse, normalise, redact, audit, train, calibrate and route; publish every layer and return the scored messages."""
    model = train_spam_model(spark, root)
    a, b = model.platt
    layers = {
        "quarantine": message_quarantine(spark, root),
        "redacted": message_pii_redaction(spark, root),
        "leakage_audit": message_leakage_audit(spark, root),
        "scored": model.scored.select("line_no", "split", "p_spam", "decision"),
        "thresholds": one_row(spark, {"block": model.block, "allow": model.allow, "platt_a": a, "platt_b": b}),
        **spam_model_report(model),
    }
    return publish(spark, layers, run_dir(spark, "message_triage_product"), "scored")
