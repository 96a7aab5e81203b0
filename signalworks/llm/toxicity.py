"""Toxicity scores from confirmed toxic examples and unlabelled text alone.

The classifier minimises a non-negative positive-unlabelled risk: what the
unlabelled texts cost as negatives, less the share that the toxic ones among
them must have by the class prior, and never below zero. Its features are the
words and word stems that a text contains, so one insult counts the same in a short and in a
very long text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.operators.stored import stored
from signalworks.sources.tables import read_table

WORD = re.compile(r"\w+")
STEM = 5
SHRINK = 2e-3
#: Bounds of the training sample and the vocabulary; scoring covers every text.
MAX_POSITIVE, MAX_UNLABELLED, MAX_WORDS = 6_000, 24_000, 20_000
#: A word is a feature if its share among the toxic examples exceeds that among all texts by so many standard errors
#: and is not too small to hold for other texts.
MIN_DEVIATIONS, MIN_SHARE, MIN_EXAMPLES = 4.0, 0.02, 4


def contained(text: str) -> set[str]:
    """The lower-case words of a text and, marked by a hyphen, the stems of the longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


class ToxicityModel(NamedTuple):
    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        found = self.weights.keys() & contained(text)
        return float(_sigmoid(self.bias + sum(self.weights[word] for word in sorted(found))))


def _sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -60, 60)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_nnpu(rows: np.ndarray, words: np.ndarray, positive: np.ndarray, width: int, prior: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights of a linear classifier over present words.

    ``rows, words`` list which text holds which word; ``positive`` marks confirmed
    examples, all other texts are unlabelled. Adam steps on the logistic
    non-negative risk: once the negative part falls below zero, it is raised again.
    Every step also shrinks the weights a little.
    """
    count, is_p = len(positive), positive.astype(bool)
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share_p, share_u = is_p / max(1, is_p.sum()), ~is_p / max(1, (~is_p).sum())
    negative = share_u - prior * share_p
    for step in range(1, steps + 1):
        value = np.bincount(rows, weights[words], count) + weights[-1]
        slope = negative * _sigmoid(value)
        slope = slope - prior * share_p * _sigmoid(-value) if negative @ np.logaddexp(0, value) >= 0 else -slope
        gradient = np.append(np.bincount(words, slope[rows], width), slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-4)
        weights[:-1] -= np.clip(weights[:-1], -SHRINK, SHRINK)
    return float(weights[-1]), weights[:-1]


def _sampled(frame: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at random by their id, all if there are fewer."""
    keep = min(1.0, most / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(keep * 1_000_000))


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on toxic examples and unlabelled texts outside the held-out fifth.

    The class prior is the toxic share of the labelled rows there. Documents
    with several labels count as toxic if one says so. Without a toxic or an
    unlabelled example every text gets the prior as its score.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = float(np.clip(known.agg(F.avg("toxic")).first()[0] or 0.0, 1e-4, 0.99))
    ids = documents.select("doc_id").where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).distinct()
    chosen = _sampled(known.where("toxic = 1").select("doc_id"), MAX_POSITIVE).withColumn("positive", F.lit(1)).unionByName(
        _sampled(ids, MAX_UNLABELLED).withColumn("positive", F.lit(0))
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")

    def contents(batches):
        for batch in batches:
            found = [sorted(contained(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.string()))], ["doc_id", "positive", "words"])

    held = stored(spark, texts.select("doc_id", "text", "positive").mapInArrow(contents, "doc_id long, positive int, words array<string>"), "toxicity-sample")
    each = held.select("positive", F.explode("words").alias("word")).groupBy("word").agg(F.sum("positive").alias("p"), F.count("*").alias("n"))
    sizes = held.agg(F.sum("positive"), F.count("*")).first()
    toxic, others = float(sizes[0] or 0), float(sizes[1] - (sizes[0] or 0))
    excess = F.col("p") / max(1.0, toxic) - (F.col("n") - F.col("p")) / max(1.0, others)
    share = F.col("n") / max(1.0, toxic + others)
    error = F.sqrt(share * (1 - share) * (1 / max(1.0, toxic) + 1 / max(1.0, others))) + 1e-9
    often = F.col("p") >= max(MIN_EXAMPLES, MIN_SHARE * toxic)
    common = each.where(often & (excess > MIN_DEVIATIONS * error)).orderBy(F.desc(excess / error), "word").limit(MAX_WORDS)
    vocabulary = [row.word for row in common.collect()]
    index = {word: at for at, word in enumerate(vocabulary)}

    def indexed(batches):
        for batch in batches:
            found = [[index[word] for word in words if word in index] for words in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["positive", "words"])

    sample = held.orderBy("doc_id", "positive").select("positive", "words").mapInArrow(indexed, "positive int, words array<int>").toArrow()
    positive = sample.column("positive").to_numpy()
    if not vocabulary or positive.all():
        return ToxicityModel(float(np.log(prior / (1 - prior))), {})
    lists = sample.column("words").to_pylist()
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    words = np.fromiter((word for found in lists for word in found), np.int64, len(rows))
    bias, weights = fit_nnpu(rows, words, positive, len(vocabulary), prior)
    return ToxicityModel(bias, {word: float(weight) for word, weight in zip(vocabulary, weights) if weight})


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text or "") for text in texts], dtype="float64")

    return score(text.cast("string"))


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return documents.where(toxicity_of(train(spark, documents, labels), F.col("text")) < 0.5)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every landed document; ``held_out`` marks those fit for measuring quality."""
    documents = read_table(spark, root, "documents")
    model = train(spark, documents, read_table(spark, root, "labels"))
    scores = documents.select("doc_id", toxicity_of(model, F.col("text")).alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
