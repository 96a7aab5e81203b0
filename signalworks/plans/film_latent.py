"""Latent-factor film recommendations reranked for novelty.

Training ratings become preference weights clip((rating - 2.5) / 2.5, 0, 1)
in a user x film matrix with zeros elsewhere. Its leading singular vectors (rank
48, or fewer for a smaller matrix) come from the same blocked decomposition as
the latent index of texts. A film's model score for a user is the projection of
the user's row back onto the film.

Users and films are dealt into parts and blocks of bounded size. Each task reads
some of both from the shared folder and lets them meet there, so neither the
catalogue nor the users have to fit anywhere as a whole, and pairs of them are
never exchanged between tasks. A first pass finds each user's range of scores;
the second blends min-max scaled model score (0.75) and novelty (0.25) and keeps
each task's best films.
"""

from __future__ import annotations

from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalworks.operators.latent_index import build_latent_index, document_vectors
from signalworks.operators.publish import publish
from signalworks.operators.stored import stored
from signalworks.plans.films import POSITIVE, TOP_K, film_most_popular_baseline, rating_user_holdout
from signalworks.session import run_dir
from signalworks.sources.tables import read_table

FACTORS = 48
MODEL_WEIGHT = 0.75
FILMS_PER_BLOCK, USERS_PER_PART = 8192, 1024
#: Blocks of films that a task holds, some 55 MB.
BLOCKS_PER_TASK = 32
FILM_COLUMNS = ["films", "factors", "novelty"]
LIMITS = ["model_low", "model_high", "novelty_low", "novelty_high"]


def preference_weight(rating) -> F.Column:
    return F.least(F.greatest((rating - F.lit(2.5)) / F.lit(2.5), F.lit(0.0)), F.lit(1.0))


def film_blocks(films: DataFrame, factors: DataFrame, positives: DataFrame) -> DataFrame:
    """Catalogue in blocks: ``block``, ``films`` (ids in ascending order), ``factors`` (a row each) and ``novelty``.

    Films that nobody liked in training have no factors: their model score is 0.
    """
    total = films.count()
    liked = positives.agg(F.coalesce(F.sum("p"), F.lit(0))).first()[0]
    novelty = -F.log2((F.coalesce("p", F.lit(0)) + 1) / F.lit(float(liked + total)))
    rows = films.join(factors, "film_id", "left").join(positives, "film_id", "left").select(
        F.pmod(F.xxhash64("film_id"), F.lit(max(1, -(-total // FILMS_PER_BLOCK)))).alias("block"), "film_id", "vector", novelty.alias("novelty")
    )

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("film_id")
        vectors = table.column("vector").to_pylist()
        width = max((len(vector) for vector in vectors if vector), default=4)
        return pa.table({
            "block": [key[0].as_py()], "films": [table.column("film_id").to_numpy().tobytes()],
            "factors": [b"".join(vector or bytes(width) for vector in vectors)], "novelty": [table.column("novelty").to_numpy().tobytes()],
        })

    return rows.groupBy("block").applyInArrow(pack, "block long, films binary, factors binary, novelty binary")


def meetings(parts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every part of the users with every block of films; tasks read both where they are stored, without an exchange."""
    return parts.hint("shuffle_replicate_nl").crossJoin(blocks)


def _by_part(batches):
    """For each part of the users its row, and the blocks of films that it meets one after another."""
    rows = (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows))
    for _, met in groupby(rows, lambda row: row.column("part")[0]):
        first = next(met)
        yield first.drop_columns(FILM_COLUMNS).to_pylist()[0], (row.select(FILM_COLUMNS).to_pylist()[0] for row in chain([first], met))


def _unseen(users: list[dict], film: dict):
    """For each user, the unseen films of a block with their model scores and novelty."""
    ids, novelty = np.frombuffer(film["films"], np.int64), np.frombuffer(film["novelty"])
    factors = np.frombuffer(film["factors"], np.float32).reshape(len(ids), -1).astype(np.float64)
    for user in users:
        taste = np.frombuffer(user["vector"], np.float32) if user["vector"] else np.zeros(0)
        model = factors @ taste if len(taste) == factors.shape[1] else np.zeros(len(ids))
        seen, open_to = np.array(user["seen"] or [], np.int64), np.ones(len(ids), bool)
        at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
        open_to[at[ids[at] == seen]] = False
        if open_to.any():
            yield user["user_id"], ids[open_to], model[open_to], novelty[open_to]


def _ranges(batches):
    for part, blocks in _by_part(batches):
        found = {}
        for film in blocks:
            for user, _, model, novelty in _unseen(part["users"], film):
                low, high, least, most = found.get(user, (np.inf, -np.inf) * 2)
                found[user] = min(low, model.min()), max(high, model.max()), min(least, novelty.min()), max(most, novelty.max())
        limits = dict(zip(LIMITS, np.array(list(found.values())).reshape(-1, 4).T))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part["part"]] * len(found), pa.int64()), "user_id": pa.array(list(found), pa.int64()), **limits})


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first and equal ones in their order."""
    at = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _best(k: int):
    scaled = lambda values, low, high: (values - low) / (high - low) if high > low else np.zeros_like(values)

    def best(batches):
        for part, blocks in _by_part(batches):
            limits, found = {row["user_id"]: [row[name] for name in LIMITS] for row in part["limits"]}, {}
            for film in blocks:
                for user, ids, model, novelty in _unseen(part["users"], film):
                    low, high, least, most = limits[user]
                    final = MODEL_WEIGHT * scaled(model, low, high) + (1 - MODEL_WEIGHT) * scaled(novelty, least, most)
                    at = _first(final, k)
                    found.setdefault(user, []).append((ids[at], final[at]))
            rows = []
            for user, pieces in found.items():
                ids, final = (np.concatenate(column) for column in zip(*pieces))
                rows += [(user, int(ids[at]), float(final[at])) for at in np.lexsort((ids, -final))[:k]]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["user_id", "film_id", "score"])

    return best


def latent_recommendations(spark: SparkSession, root: str, k: int = TOP_K, factors: int = FACTORS, splits: DataFrame | None = None) -> DataFrame:
    """``k`` unseen films for every holdout user: ``user_id``, ``rank``, ``film_id``, ``score``.

    ``splits`` are the stored rows of ``rating_user_holdout``, if they are already at hand.
    """
    splits = splits if splits is not None else stored(spark, rating_user_holdout(spark, root), "rating-splits")
    train = splits.filter(F.col("split") == "train")
    films = read_table(spark, root, "films").select("film_id").distinct()
    likes = train.join(films, "film_id").groupBy("user_id", "film_id").agg(F.max(preference_weight(F.col("rating"))).alias("weight")).where("weight > 0")
    likes = likes.groupBy(F.col("user_id").alias("doc_id")).agg(F.collect_list(F.struct("film_id", F.col("weight").cast("float").alias("weight"))).alias("_liked"))
    likes = stored(spark, likes.select("doc_id", F.col("_liked.film_id").alias("term_ids"), F.col("_liked.weight").alias("weights")), "film-likes")
    index = build_latent_index(spark, likes, films.select(F.col("film_id").alias("term"), F.col("film_id").alias("term_id")), likes.count(), factors)

    positives = train.filter(F.col("rating") >= POSITIVE).groupBy("film_id").agg(F.count(F.lit(1)).alias("p"))
    blocks = stored(spark, film_blocks(films, index.terms.select(F.col("term").alias("film_id"), "vector"), positives), "film-blocks")
    blocks = blocks.coalesce(max(1, -(-blocks.count() // BLOCKS_PER_TASK)))
    holdout = splits.filter(F.col("split") == "holdout").select("user_id").distinct()
    seen = train.groupBy("user_id").agg(F.collect_set("film_id").alias("seen"))
    users = holdout.join(document_vectors(index).withColumnRenamed("doc_id", "user_id"), "user_id", "left").join(seen, "user_id", "left")
    part = F.pmod(F.xxhash64("user_id"), F.lit(max(1, -(-holdout.count() // USERS_PER_PART))).cast("long"))
    parts = stored(spark, users.groupBy(part.alias("part")).agg(F.collect_list(F.struct("user_id", "vector", "seen")).alias("users")), "film-users")

    ranges = meetings(parts, blocks).mapInArrow(_ranges, "part long, user_id long, " + ", ".join(f"{name} double" for name in LIMITS)).groupBy("part", "user_id").agg(
        *[(F.min if name.endswith("low") else F.max)(name).alias(name) for name in LIMITS]
    )
    limits = stored(spark, ranges.groupBy("part").agg(F.collect_list(F.struct("user_id", *LIMITS)).alias("limits")), "film-limits")
    best = meetings(parts.join(limits, "part"), blocks).mapInArrow(_best(k), "user_id long, film_id long, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "film_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "film_id", "score")


def film_latent_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen films per holdout user from the latent model, reranked for novelty."""
    splits = stored(spark, rating_user_holdout(spark, root), "rating-splits")
    recs = stored(spark, latent_recommendations(spark, root, splits=splits), "recommendations")
    layers = {"recommendations": recs, "report": recommendation_report(spark, root, recs, splits)}
    return publish(spark, layers, run_dir(spark, "film_latent_recommender"), "recommendations")


def recommendation_report(spark: SparkSession, root: str, recs: DataFrame | None = None, splits: DataFrame | None = None) -> DataFrame:
    """Hit rate, MRR, NDCG, catalogue coverage and mean novelty of the latent model and the popularity baseline."""
    splits = splits if splits is not None else stored(spark, rating_user_holdout(spark, root), "rating-splits")
    recs = recs if recs is not None else latent_recommendations(spark, root, splits=splits)
    holdout = splits.filter(F.col("split") == "holdout").select("user_id", F.col("film_id").alias("_held"))
    n_films = read_table(spark, root, "films").select("film_id").distinct().count()
    train = splits.filter(F.col("split") == "train")
    pos = train.filter(F.col("rating") >= POSITIVE).groupBy("film_id").agg(F.count(F.lit(1)).alias("p"))
    total = train.filter(F.col("rating") >= POSITIVE).count()
    novelty = F.lit(0.0) - F.log2((F.coalesce(F.col("p"), F.lit(0)) + 1) / F.lit(float(total + n_films)))

    def summarise(name: str, r: DataFrame) -> DataFrame:
        found = r.join(holdout, "user_id").filter(F.col("film_id") == F.col("_held")).select("user_id", "rank")
        hits = holdout.join(found, "user_id", "left")
        quality = hits.agg(
            F.avg(F.col("rank").isNotNull().cast("double")).alias("hit_rate"),
            F.avg(F.coalesce(F.lit(1.0) / F.col("rank"), F.lit(0.0))).alias("mrr"),
            F.avg(F.coalesce(F.lit(1.0) / F.log2(F.col("rank") + 1), F.lit(0.0))).alias("ndcg"),
        )
        spread = r.join(pos, "film_id", "left").agg(
            (F.count_distinct("film_id") / F.lit(float(n_films))).alias("coverage"), F.avg(novelty).alias("mean_novelty_bits")
        )
        both = quality.withColumn("_one", F.lit(1)).join(F.broadcast(spread.withColumn("_one", F.lit(1))), "_one").drop("_one")
        return both.select(F.lit(name).alias("model"), "*")

    baseline = stored(spark, film_most_popular_baseline(spark, root, splits=splits).select("user_id", "rank", "film_id"), "popular-films")
    return summarise("latent", recs).unionByName(summarise("most_popular", baseline))
